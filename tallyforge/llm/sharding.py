"""Split a corpus into shards stratified by source, using only DataFrame functions.

Each source's rows are randomly ordered and spaced evenly between 0 and 1. Sorting all rows by that fraction
interleaves the sources, so any contiguous range preserves their proportions. Both rankings run on range partitions of
a narrow row index, so no single task has to process a dominant source or an entire shard.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from tallyforge.llm.rows import fetch_rows, build_row_index, shuffled_order
from tallyforge.operators.ordering import with_row_number

SEED = 17

_PHASES = 2**20


def assign_shards(documents: DataFrame, num_shards: int, seed: int = SEED) -> DataFrame:
    """Add a zero-based `shard` id and `slot`, the row's zero-based, consecutive position within its shard.

    Shard sizes differ by at most one row; with fewer rows than shards, some are empty. `source` is the only required
    column, and null is treated as its own source. Duplicate rows are assigned independently. The result depends on
    the seed and the row values, not on input order or partitioning.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    index_df = build_row_index(documents, source=col("source"))
    ranked_df = with_row_number(
        index_df, "rank", shuffled_order(seed), by=["source"], total="source_rows"
    )
    # Give each source its own phase offset; otherwise all single-row sources would land in the middle shard.
    phase = (pmod(xxhash64(lit(seed), "source"), lit(_PHASES)) + 0.5) / _PHASES
    fractions_df = ranked_df.select(
        "row_key",
        "copy",
        ((col("rank") - phase) / col("source_rows")).alias("fraction"),
    )
    interleaved_df = with_row_number(
        fractions_df, "position", ["fraction", "row_key", "copy"], total="all_rows"
    )
    sharded_df = interleaved_df.withColumn(
        "shard", expr(f"int((position - 1) * {num_shards} div all_rows)")
    )
    shard_start = expr(f"(shard * all_rows + {num_shards - 1}) div {num_shards}")
    return fetch_rows(
        documents,
        sharded_df.withColumn("slot", col("position") - 1 - shard_start),
        ["shard", "slot"],
    )


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write Parquet partitioned by `shard` to a new path. Each shard's files, in name order, are sorted by `slot`."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_path)
