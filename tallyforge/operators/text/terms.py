"""Term counts, vocabularies and TF-IDF."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    get,
    inline,
    lit,
    log2,
    posexplode,
    sort_array,
    struct,
    transform,
    unwrap_udt,
    when,
)

from tallyforge.functions import ColumnLike
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.learning.features import count_vector_stage
from tallyforge.operators.ordering import top_rows
from tallyforge.runtime import materialize


def ngram_stage(text_col: str, longest: int = 2) -> Transformer:
    """Build a stage that adds `terms`, an array of all n-grams of 1 to `longest` tokens.

    Tokens are lower-cased sequences of ASCII letters and digits.
    """
    cleaned = (
        f"LOWER(REGEXP_REPLACE(CONCAT_WS(' ', '', `{text_col}`), '[^A-Za-z0-9]+', ' '))"
    )
    tokens = f"ARRAY_REMOVE(SPLIT({cleaned}, ' '), '')"
    # The lookahead is zero-width, which allows n-grams to overlap.
    ngrams = [
        f"REGEXP_EXTRACT_ALL({cleaned}, ' (?=({' '.join(['[^ ]++'] * n)}))', 1)"
        for n in range(2, longest + 1)
    ]
    return SQLTransformer(
        statement=f"SELECT *, CONCAT({', '.join([tokens, *ngrams])}) AS terms FROM __THIS__"
    )


def frequent_terms(
    documents: DataFrame, terms: ColumnLike, num_terms: int
) -> list[str]:
    """Return the `num_terms` most frequent terms, using code point order to break ties and sort the result."""
    # With a plain explode, Catalyst adds a non-empty filter that would tokenize every document twice.
    totals = (
        documents.select(explode_outer(terms).alias("term"))
        .dropna()
        .groupBy("term")
        .count()
    )
    return sorted(
        row["term"]
        for row in totals.orderBy(desc("count"), "term").limit(num_terms).collect()
    )


def term_matrix(
    documents: DataFrame, key_col: str, vocabulary: Sequence[str]
) -> DataFrame:
    """Return one row per document and vocabulary `term` found in its `terms`, with `term_index` and `occurrences`."""
    vectors = (
        count_vector_stage(vocabulary)
        .transform(documents)
        .select(key_col, unwrap_udt("features").alias("sparse"))
    )
    entries = arrays_zip(
        col("sparse.indices").alias("term_index"),
        col("sparse.values").alias("occurrences"),
    )
    term = lit(list(vocabulary)).cast("array<string>")[col("term_index")]
    return vectors.select(key_col, inline(entries)).select(
        key_col, term.alias("term"), "term_index", col("occurrences").cast("int")
    )


def term_counts(documents: DataFrame, terms: ColumnLike, *keep: str) -> DataFrame:
    """Return one row per document and distinct `term`, with its `occurrences` and the document's `length`.

    Counts come from run-length encoding the sorted terms within each row, which avoids a shuffle.
    """

    def encode_runs(sorted_terms: Column) -> Column:
        size = F.size(sorted_terms)
        run_ends = transform(
            sorted_terms,
            lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i + 1)), i + 1),
        )
        return struct(
            sorted_terms.alias("_terms"),
            array_compact(run_ends).alias("_ends"),
            size.alias("length"),
        )

    encoded_df = documents.select(
        *keep, inline(transform(array(sort_array(terms)), encode_runs))
    )

    def to_term_count(end: Column, run_index: Column) -> Column:
        start = coalesce(get("_ends", run_index - 1), lit(0))
        return struct(
            get("_terms", start).alias("term"), (end - start).alias("occurrences")
        )

    return encoded_df.select(*keep, "length", inline(transform("_ends", to_term_count)))


def top_terms(documents: DataFrame, terms: ColumnLike, num_terms: int) -> DataFrame:
    """Return the `num_terms` most frequent terms with their `position`, `occurrences` and number of `documents`."""
    totals = (
        term_counts(documents, terms)
        .groupBy("term")
        .agg(F.sum("occurrences").alias("occurrences"), count("*").alias("documents"))
    )
    return top_rows(totals, num_terms, [desc("occurrences"), "term"])


def tfidf(documents: DataFrame, key_col: str, terms: ColumnLike) -> DataFrame:
    """Compute `occurrences`, document frequency (`documents`) and base-2 `tfidf` for each document and term."""
    distinct_terms = documents.select(
        posexplode(array_distinct(terms)).alias("place", "term")
    )
    # Each non-empty document has exactly one term at position 0, so the same pass also counts the documents.
    doc_freqs = distinct_terms.groupBy("term").agg(
        count("*").alias("documents"), count_if(col("place") == 0).alias("led")
    )
    doc_freqs = materialize(doc_freqs)
    num_docs = doc_freqs.agg(F.sum("led")).first()[0] or 0
    joined_df = lookup_join(
        term_counts(documents, terms, key_col),
        doc_freqs.drop("led"),
        "term",
        spread_by=key_col,
    )
    weight = col("occurrences") / col("length") * log2(num_docs / col("documents"))
    return joined_df.select(
        key_col, "term", "occurrences", "documents", weight.alias("tfidf")
    )
