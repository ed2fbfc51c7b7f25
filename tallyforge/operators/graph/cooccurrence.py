"""Co-occurrence counts for items in array columns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, size

_ITEM_BLOCK_SIZE = 256


def cooccurrence(df: DataFrame, items_col: str) -> DataFrame:
    """For each item pair `item_a < item_b`, return the number of `lists` containing both and their `weight`,
    the sum of the products of their per-list counts.

    Both are Gram matrices derived from the list-by-item counts. Each task computes them for its own batches
    and emits only the nonzero entries, so lists are never exploded into one row per pair.
    """
    lists = df.where(size(items_col) > 1).select(items_col)
    partial_counts = lists.mapInArrow(
        _compute_gram_batches, "one string, other string, lists bigint, weight bigint"
    )
    pair_keys = least("one", "other").alias("item_a"), greatest("one", "other").alias(
        "item_b"
    )
    return partial_counts.groupBy(*pair_keys).agg(
        F.sum("lists").alias("lists"), F.sum("weight").alias("weight")
    )


def _compute_gram_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _compute_gram_matrices(batch.column(0))


def _compute_gram_matrices(lists: pa.ListArray) -> Iterator[pa.RecordBatch]:
    encoded = lists.flatten().dictionary_encode()
    items = encoded.dictionary
    if len(items) > _ITEM_BLOCK_SIZE and len(lists) > 1:
        yield from _compute_gram_matrices(lists[: len(lists) // 2])
        yield from _compute_gram_matrices(lists[len(lists) // 2 :])
        return
    list_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    flat_counts = np.bincount(
        list_indices * len(items) + encoded.indices.to_numpy(),
        minlength=len(lists) * len(items),
    )
    counts = flat_counts.reshape(len(lists), len(items)).astype(float)
    indicators = np.sign(counts)
    for start in range(0, len(items), _ITEM_BLOCK_SIZE):
        block = slice(start, start + _ITEM_BLOCK_SIZE)
        list_counts = indicators[:, block].T @ indicators
        weights = counts[:, block].T @ counts
        rows, cols = nonzero = np.nonzero(np.triu(list_counts, start + 1))
        arrays = [
            items.take(rows + start),
            items.take(cols),
            list_counts[nonzero].astype(int),
            weights[nonzero].astype(int),
        ]
        yield pa.record_batch(arrays, names=["one", "other", "lists", "weight"])
