"""Row numbers, running totals and top-k lists that never send a whole table or group through one task.

A window sorts each of its partitions in a single task. These operators instead split the rows into evenly sized
range partitions, so a group may span several. Each partition is processed independently and then offset by the
totals of the preceding ones. Only those totals, one row per group and partition, go through a group-wide window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tallyforge.functions import ColumnLike
from tallyforge.operators.joins import lookup_join
from tallyforge.runtime import materialize

LONGEST_TOP_LIST = 10_000

_GROUP = "_group"
_SLICE = "_slice"
_ROW = "_row"
_PIECE = "_piece"


def _range_partition(
    df: DataFrame, order_by: Sequence[ColumnLike], by: Sequence[str]
) -> DataFrame:
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    id_cols = {
        _GROUP: struct(*by),
        _SLICE: spark_partition_id(),
        _ROW: monotonically_increasing_id(),
    }
    # Range bounds come from a sample. Checkpoint so that every consumer and retry sees the same partitions.
    return materialize(sorted_df.withColumns(id_cols))


def _sum_over_preceding_partitions(amount: Column) -> Column:
    preceding_window = (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(amount).over(preceding_window), lit(0))


def _sum_over_all_partitions(amount: Column) -> Column:
    return F.sum(amount).over(Window.partitionBy(_GROUP))


def _with_offsets(rows: DataFrame, offsets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join each row to the offsets for its group and partition, without shuffling `rows` if `offsets` is small."""
    join_key = struct(_GROUP, _SLICE)
    rows = rows.withColumn(_PIECE, join_key)
    offsets = offsets.withColumn(_PIECE, join_key).drop(_GROUP, _SLICE)
    if by:
        return lookup_join(rows, materialize(offsets), _PIECE, _ROW, "inner")
    # Without groups there is one offset row per partition, so it is safe to broadcast without a size check.
    return rows.join(broadcast(offsets), _PIECE)


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnLike],
    by: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Add a consecutive, 1-based row number within each `by` group. `order_by` must have no ties.

    If `total` is given, a column of that name holds the group's row count.
    """
    partitioned_df = _range_partition(df, order_by, by)
    offset = _sum_over_preceding_partitions(count("*")) - F.min(_ROW) + 1
    offsets = partitioned_df.groupBy(_GROUP, _SLICE).agg(
        offset.alias("_shift"), _sum_over_all_partitions(count("*")).alias("_total")
    )
    new_cols = [
        (col(_ROW) + col("_shift")).alias(output_col),
        *([col("_total").alias(total)] if total else []),
    ]
    return _with_offsets(partitioned_df, offsets, by).select(*df.columns, *new_cols)


def with_running_totals(
    df: DataFrame,
    amount_cols: Sequence[str],
    order_by: Sequence[ColumnLike],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `<amount>_running`, the cumulative sum including the current row, and `<amount>_total` per group.

    Amounts must not be null and `order_by` must have no ties; aggregating by the sort columns ensures both.
    """
    partitioned_df = _range_partition(df, order_by, by)
    offsets = partitioned_df.groupBy(_GROUP, _SLICE).agg(
        *(
            _sum_over_preceding_partitions(F.sum(name)).alias(f"_{name}_carried")
            for name in amount_cols
        ),
        *(
            _sum_over_all_partitions(F.sum(name)).alias(f"{name}_total")
            for name in amount_cols
        ),
    )
    running_window = (
        Window.partitionBy(_GROUP, _SLICE)
        .orderBy(_ROW)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned_df.withColumns(
        {f"_{name}_so_far": F.sum(name).over(running_window) for name in amount_cols}
    )
    return _with_offsets(local_sums, offsets, by).select(
        *df.columns,
        *(
            (col(f"_{name}_carried") + col(f"_{name}_so_far")).alias(f"{name}_running")
            for name in amount_cols
        ),
        *(f"{name}_total" for name in amount_cols),
    )


def top_rows(
    df: DataFrame, k: int, order_by: Sequence[ColumnLike], output_col: str = "position"
) -> DataFrame:
    """Return the first `k` rows sorted by `order_by`, with their row number. Each task emits at most `k` rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(output_col, row_number().over(Window.orderBy(*order_by)))
    )


def with_top_rank(
    df: DataFrame,
    output_col: str,
    k: int,
    order_by: Sequence[ColumnLike],
    keys: Sequence[str],
    among: Column | None = None,
) -> DataFrame:
    """Rank the top `k` rows that satisfy `among`, breaking ties by ascending key. Other rows get a null rank."""
    candidates = df if among is None else df.where(among)
    ranks = top_rows(candidates, k, [*order_by, *keys], output_col).select(
        *keys, output_col
    )
    return df.join(broadcast(ranks), list(keys), "left").select(*df.columns, output_col)


def paginate(
    df: DataFrame, order_by: Sequence[ColumnLike], pages: Sequence[int], page_size: int
) -> DataFrame:
    """Return the rows on the requested pages, with their `page` and overall `position`, both 1-based.

    Early pages only need a top-k query; deep pagination numbers all rows.
    """
    limit = max(pages) * page_size
    numbered_df = (
        top_rows(df, limit, order_by)
        if limit <= LONGEST_TOP_LIST
        else with_row_number(df, "position", order_by)
    )
    position = col("position").cast("bigint")
    paged_df = numbered_df.withColumns(
        {"position": position, "page": ceil(position / page_size)}
    )
    return paged_df.where(col("page").isin(*pages)).withColumn(
        "page", col("page").cast("int")
    )
