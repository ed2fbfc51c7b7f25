"""Process documents through a narrow row index so that their texts are shuffled at most once.

Rows are identified by a hash of all their values rather than by id or position: ids may be null or duplicated, and
positions change when a task is retried. Duplicate rows are aggregated to a count before the shuffle, and heavily
duplicated rows are expanded again across multiple tasks to avoid skew.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    lpad,
    sequence,
    struct,
    unhex,
    xxhash64,
)

from tallyforge.operators.joins import lookup_join
from tallyforge.runtime import materialize

COPIES_PER_TASK = 50_000
# The composite key that uniquely identifies an entry in the row index.
ROW_ID_COLUMNS = ("row_key", "copy")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def row_key(df: DataFrame) -> Column:
    """Return a 16-byte hash that identifies a row of `df` by the values of all its columns."""
    columns = [col(_quote_identifier(name)) for name in df.columns]
    # xxhash64 skips nulls, so null flags are needed to distinguish (null, "a") from ("a", null).
    values = [
        part for column in columns for part in (column.isNull(), column.cast("string"))
    ]
    hex_hashes = [
        lpad(F.hex(xxhash64(lit(seed), *values)), 16, "0") for seed in range(2)
    ]
    return unhex(concat(*hex_hashes)).alias("row_key")


def explode_copies(num_copies: Column) -> Column:
    """Explode a row into `num_copies` rows (at least one), numbered from 0."""
    return explode(sequence(lit(0).cast("bigint"), greatest(num_copies - 1, lit(0))))


def build_row_index(df: DataFrame, **columns: Column) -> DataFrame:
    """Materialize an index with one entry per row: `row_key`, the given columns, and `copy` to number duplicates."""
    projected_df = df.select(
        row_key(df), *(column.alias(name) for name, column in columns.items())
    )
    counts_df = materialize(
        projected_df.groupBy(*projected_df.columns).agg(count("*").alias("copies"))
    )

    def explode_batches(batches_df: DataFrame) -> DataFrame:
        first_copy = col("run") * COPIES_PER_TASK
        copy_ids = sequence(
            first_copy, least(first_copy + COPIES_PER_TASK, "copies") - 1
        )
        return batches_df.select(*projected_df.columns, explode(copy_ids).alias("copy"))

    index_df = explode_batches(counts_df.withColumn("run", lit(0).cast("bigint")))
    last_batch = expr(f"(copies - 1) div {COPIES_PER_TASK}")
    overflow_df = counts_df.where(last_batch > 0).withColumn(
        "run", explode(sequence(lit(1), last_batch))
    )
    if num_partitions := overflow_df.count():
        return index_df.union(
            materialize(
                explode_batches(
                    overflow_df.repartition(num_partitions, "row_key", "run")
                )
            )
        )
    return index_df


def shuffled_order(seed: int) -> list[Column]:
    """Return tie-free, pseudo-random sort keys for a row index that depend only on the seed and the row values."""
    return [xxhash64(lit(seed), "row_key", "copy"), col("row_key"), col("copy")]


def unpack_rows(packed_df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Flatten the `row` struct and append `extra_columns`, which replace fields of the same name."""
    names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return packed_df.select(
        *(col("row")[name].alias(name) for name in names), *extra_columns
    )


def fetch_rows(
    df: DataFrame, index_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the full row of `df` for each index entry (keyed by `ROW_ID_COLUMNS`), plus its `extra_columns`."""
    distinct_df = df.select(row_key(df), struct("*").alias("row")).dropDuplicates(
        ["row_key"]
    )
    index_df = materialize(index_df.select(*ROW_ID_COLUMNS, *extra_columns))
    in_first_batch = col("copy") < COPIES_PER_TASK
    joined_df = distinct_df.join(index_df.where(in_first_batch), "row_key")
    overflow_df = index_df.where(~in_first_batch)
    if num_partitions := ceil(overflow_df.count() / COPIES_PER_TASK):
        skewed_df = materialize(
            distinct_df.join(overflow_df.select("row_key").distinct(), "row_key")
        )
        joined_df = joined_df.unionByName(
            lookup_join(
                overflow_df.repartition(num_partitions, *ROW_ID_COLUMNS),
                skewed_df,
                "row_key",
                "copy",
            )
        )
    return unpack_rows(joined_df, extra_columns)
