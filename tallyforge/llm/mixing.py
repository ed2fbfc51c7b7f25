"""Weighted source mixing on a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are shuffled and concatenated into a stream that repeats every epoch. The stream is split
into blocks of a fixed word count until the source's target is reached. Each schedule slot is assigned a source by
mapping its van der Corput point through the sources' cumulative shares, and a source's n-th slot gets its n-th block.
The full mix therefore meets the targets, and any contiguous range stays within a few blocks of their proportions.

Sources, documents and slots are all ranked using range partitioning, as the data may be skewed towards one source or
contain millions of sources.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
)

from tallyforge.llm.rows import (
    ROW_ID_COLUMNS,
    explode_copies,
    fetch_rows,
    build_row_index,
    shuffled_order,
)
from tallyforge.llm.texts import WHITESPACE, sanitize_text
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import with_row_number, with_running_totals
from tallyforge.runtime import materialize

BLOCK_WORDS = 1024
SEED = 29

WeightFunction = Callable[[DataFrame], DataFrame]

_POINTS_PER_CELL = 256


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name, using `default` for unlisted and null sources."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return lambda sources_df: sources_df.withColumn(
        "weight", coalesce(weight_map[col("source")], lit(default))
    )


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_row_number(sources_df, "place", [asc_nulls_last("source")])
        weights = lit([float(weight) for weight in cycle])
        return ranked_df.withColumn(
            "weight", weights[((col("place") - 1) % len(cycle)).cast("int")]
        ).drop("place")

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """Metadata for a planned mix, excluding document text.

    `targets` has one row per source: `source`, `source_size`, `weight` and `target`.
    `schedule` defines the read order, by `slot` and then `offset` within the slot's block. Each row covers `words`
    words of document `doc_id`, starting at `first_word`, in the given `epoch`. Slots are increasing but not contiguous.
    `usage` has one row per document: `doc_id`, `size`, `source`, `source_size`, `target` and `taken` (words sampled).
    """

    targets: DataFrame
    schedule: DataFrame
    usage: DataFrame


def _allocate_budget(
    index_df: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float,
    max_epochs: float,
) -> DataFrame:
    """Allocate the word budget in proportion to weight, redistributing any excess over a source's capacity."""
    sources_df = weight_fn(
        index_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    weight, capacity = col("weight"), col("most")
    capacities_df = sources_df.withColumn(
        "most", when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    )
    saturation_order = [try_divide(capacity, weight), "source"]
    cumulative_df = materialize(
        with_running_totals(
            capacities_df, ["most", "weight", "source_size"], saturation_order
        )
    )
    # Water-filling: each row computes the words per unit of weight, assuming all preceding sources are at capacity.
    # An incorrect assumption underestimates this level, so the maximum across rows is the true value.
    remaining_budget = budget_share * col("source_size_total") - (
        col("most_running") - capacity
    )
    level = try_divide(
        remaining_budget, col("weight_total") - col("weight_running") + weight
    )
    words_per_weight = cumulative_df.agg(F.max(level)).first()[0] or 0.0
    return cumulative_df.select(
        "source",
        "source_size",
        "weight",
        least(capacity, weight * words_per_weight).alias("target"),
    )


def van_der_corput(index: Column, bits: int) -> Column:
    """Return the van der Corput point of `index`, scaled by 2 ** bits, by reversing its lowest `bits` bits."""
    reversed_bits = (
        shiftleft(shiftright(index, bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    )
    return sum(reversed_bits, lit(0).cast("bigint"))


def _build_slot_schedule(quotas_df: DataFrame, block_words: int) -> DataFrame:
    """Return one row per schedule `slot`, with its assigned `stream` and the `block` index within that stream."""
    block_counts_df = quotas_df.select(
        "stream", expr(f"(quota + {block_words - 1}) div {block_words}").alias("blocks")
    )
    cumulative_df = with_running_totals(
        block_counts_df.where(col("blocks") > 0), ["blocks"], ["stream"]
    )
    ranges_df = cumulative_df.selectExpr(
        "stream", "blocks_running - blocks AS low", "blocks_running AS high"
    )
    # Bin consecutive points into cells to turn the range join into an equi-join.
    overlapping_cells = expr(
        f"explode(sequence(low div {_POINTS_PER_CELL}, (high - 1) div {_POINTS_PER_CELL}))"
    )
    cells_df = materialize(ranges_df.withColumn("cell", overlapping_cells))

    # A full period generates each point once. Points beyond the last range are dropped, so block counts are exact.
    bits = ((cells_df.agg(F.max("high")).first()[0] or 1) - 1).bit_length()
    points_df = (
        quotas_df.sparkSession.range(2**bits)
        .toDF("slot")
        .withColumn("point", van_der_corput(col("slot"), bits))
    )
    points_df = points_df.withColumn("cell", expr(f"point div {_POINTS_PER_CELL}"))
    assigned_df = lookup_join(
        points_df,
        cells_df,
        "cell",
        "slot",
        "inner",
        [expr("low <= point AND point < high")],
    )
    ranked_df = with_row_number(
        assigned_df.select("slot", "stream"), "turn", ["slot"], by=["stream"]
    )
    return ranked_df.select("slot", "stream", (col("turn") - 1).alias("block"))


def _pieces(layout_df: DataFrame, block_words: int, max_epochs: float) -> DataFrame:
    """Split documents at their stream's block boundaries, returning one segment per document, epoch and `block`."""
    start = col("epoch") * col("source_size") + col("size_running") - col("size")
    epochs_df = layout_df.withColumn(
        "epoch", explode_copies(lit(ceil(max_epochs)))
    ).withColumns({"start": start, "end": least(start + col("size"), "quota")})
    blocks = expr(
        f"explode(sequence(start div {block_words}, (end - 1) div {block_words}))"
    )
    block_start = col("block") * block_words
    segment_start = greatest("start", block_start)
    segment_columns = {
        "offset": segment_start - block_start,
        "first_word": segment_start - col("start"),
        "words": least("end", block_start + block_words) - segment_start,
    }
    return (
        epochs_df.where(col("start") < col("end"))
        .withColumn("block", blocks)
        .withColumns(segment_columns)
    )


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> MixPlan:
    """Plan a mix of `budget_share` times the total word count, capping each source at `max_epochs` epochs.

    `weight_fn` adds a non-negative `weight` column to a DataFrame of `source` and `source_size`. Words are split on
    ASCII whitespace. Each source contributes its target, rounded to whole words, so only its last block may be partial.

    Null, empty and blank texts have size 0 and are never sampled; long texts span multiple blocks. Null is treated as
    a regular source, and duplicate rows as separate documents. The plan depends only on the seed and the row values.
    """
    word_count = regexp_count(sanitize_text(), lit(f"[^{WHITESPACE}]+")).cast("bigint")
    index_df = build_row_index(
        documents, doc_id=col("doc_id"), source=col("source"), size=word_count
    )
    targets_df = _allocate_budget(index_df, weight_fn, budget_share, max_epochs)
    # Wrap the source in a struct to get a null-safe join key.
    stream = struct("source").alias("stream")
    quotas_df = targets_df.select(
        stream, "source_size", "target", F.round("target").cast("bigint").alias("quota")
    )

    cumulative_df = with_running_totals(
        index_df, ["size"], shuffled_order(seed), by=["source"]
    ).drop("size_total")
    layout_df = materialize(
        lookup_join(cumulative_df.select("*", stream), quotas_df, "stream", "row_key")
    )
    schedule_df = _pieces(layout_df, block_words, max_epochs).join(
        _build_slot_schedule(quotas_df, block_words), ["stream", "block"]
    )
    sampled_words_df = schedule_df.groupBy(*ROW_ID_COLUMNS).agg(
        F.sum("words").alias("taken")
    )
    usage_df = layout_df.join(sampled_words_df, list(ROW_ID_COLUMNS), "left").fillna(
        {"taken": 0}
    )
    return MixPlan(
        targets_df,
        schedule_df.select(
            "slot",
            "offset",
            "source",
            "doc_id",
            "epoch",
            "first_word",
            "words",
            "row_key",
        ),
        usage_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            *ROW_ID_COLUMNS,
        ),
    )


def apply_mix(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows that `plan` was built from, unchanged, each repeated as many times as it is sampled.

    Texts are never truncated: a source's final, partially sampled document is included if at least half is sampled.
    """
    num_copies = F.round(try_divide("taken", "size")).cast("bigint")
    return fetch_rows(
        documents,
        plan.usage.where(num_copies > 0).select(
            *ROW_ID_COLUMNS, explode_copies(num_copies)
        ),
    )
