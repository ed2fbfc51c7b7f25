"""Helpers for building small test corpora, including edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tallyforge.runtime import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = "row row_key copy size Shard slot score overlap rank fingerprint pii notices _salt a.b c`d".split()


def generate_text(seed: object, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    digit_to_letter = str.maketrans("0123456789", "aebiloruné")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digit_to_letter)
        for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, a duplicate row, and an ID with two texts."""
    duplicate_row = (first_id, generate_text("repeated", 30), "web")
    return [
        duplicate_row,
        duplicate_row,
        (first_id + 1, None, "web"),
        (first_id + 2, "", None),
        (first_id + 3, " \t\r\n", "books"),
        (first_id + 4, generate_text("long", 150_000), None),
        (first_id + 5, generate_text("one", 12), "web"),
        (first_id + 5, generate_text("other", 12), "web"),
        (first_id + 6, "Ünï 😀 ſ K\x00end", "Éditions"),
        (None, generate_text("no id", 20), "books"),
        (None, None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of (doc_id, text, source) rows with the given number of partitions."""
    return create_local_df(spark, rows, DOCUMENT_SCHEMA).repartition(num_partitions)


def make_document_rows(texts: Iterable[str | None], source: str = "web") -> list[tuple]:
    """Build one document row per text, with sequential IDs starting at 0."""
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names or types could conflict with an operator's internals."""
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select("*", *extra_columns, create_map(lit("key"), lit(1)).alias("tags"))
