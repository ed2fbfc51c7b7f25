"""Count the distinct pages per host that contain each token n-gram.

A part is any bounded group of pages. Each part counts its n-grams with a suffix array, and Spark sums the partial
counts by 64-bit n-gram hash, so the result does not depend on how pages are assigned to parts.

Most n-grams occur on a single page and need no aggregation. Each n-gram has an anchor (a minimizer): the shorter
n-gram within it that has the smallest hash. Adjacent n-grams usually share an anchor, so there are far fewer anchors
than n-grams. Identical n-grams always do, so an n-gram can repeat only if its anchor does. Anchors are therefore
aggregated first, as a prefilter.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyforge.llm.suffixes import build_suffix_array
from tallyforge.llm.texts import (
    TokenizedTexts,
    distinct_pairs,
    splitmix64_finalize,
    lengths_to_offsets,
)

REPEAT_TOKENS = 8
ANCHOR_TOKENS = 5
HASH_COUNTS_TYPE = "part bigint, bucket bigint, keys array<bigint>, counts array<int>"
# 32 bits are enough for anchors: a collision only causes some n-grams to be counted unnecessarily.
ANCHOR_COUNTS_TYPE = "part bigint, bucket bigint, keys array<int>, counts array<int>"


class HashCounts(NamedTuple):
    """Sorted hashes and their page counts."""

    keys: np.ndarray
    counts: np.ndarray

    def pages_with(self, keys: np.ndarray) -> np.ndarray:
        """Look up the page count of each key, defaulting to 1 for missing keys."""
        indices = np.searchsorted(self.keys, keys)
        return np.where(
            np.append(self.keys, np.uint64(0))[indices] == keys,
            np.append(self.counts, 1)[indices],
            1,
        )

    def rows(
        self, part: int, num_buckets: int, key_type: type = np.int64
    ) -> Iterator[dict]:
        """Yield one row per non-empty hash range bucket, with the keys cast to `key_type`."""
        bucket_ids, starts = np.unique(
            (self.keys >> 32) * num_buckets >> 32, return_index=True
        )
        columns = self.keys.astype(key_type), self.counts.astype(np.int32)
        for bucket, keys, counts in zip(
            bucket_ids.tolist(), *(np.split(column, starts[1:]) for column in columns)
        ):
            yield {"part": part, "bucket": bucket, "keys": keys, "counts": counts}


def _sort_hash_counts(keys: np.ndarray, counts: np.ndarray) -> HashCounts:
    order = np.argsort(keys)
    return HashCounts(keys[order], counts[order])


def flatten_field(rows: pa.ListArray, name: str) -> np.ndarray:
    """Flatten the `keys` or `counts` field of lists of hash count rows into one array."""
    return rows.flatten().field(name).flatten().to_numpy()


def hash_counts_from_rows(rows: pa.ListArray) -> HashCounts:
    """Build `HashCounts` from lists of rows with distinct keys."""
    return _sort_hash_counts(
        flatten_field(rows, "keys").astype(np.uint64), flatten_field(rows, "counts")
    )


def _hash_ngrams(stream: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of `ngram_size` tokens. Each step combines the hashes of two shorter n-grams."""
    hashes, length = stream, 1
    while step := min(length, ngram_size - length):
        hashes = splitmix64_finalize(
            hashes[:-step] * 0x9E3779B97F4A7C15 + hashes[step:]
        )
        length += step
    return hashes


class TokenStream:
    """A token stream over pages (`host` hash and `blocks`): one token per word and one per block's leading markup."""

    def __init__(self, pages: pa.RecordBatch):
        self.blocks: pa.StructArray = pages["blocks"].flatten()
        self.page_of_block: np.ndarray = (
            pages["blocks"].value_parent_indices().to_numpy()
        )
        words = TokenizedTexts(self.blocks.field("text"))
        self.sizes: np.ndarray = np.diff(words.bounds) + 1
        self._hosts = pages["host"].to_numpy().view(np.uint64)
        self._owners = np.repeat(self.page_of_block, self.sizes)
        slots = self.blocks.field("slot").to_numpy().view(np.uint64)
        self._stream = (
            np.insert(words.hashes(), words.bounds[:-1], slots)
            ^ self._hosts[self._owners]
        )
        # Exclude n-grams that cross a page boundary.
        num_windows = max(len(self._stream) - REPEAT_TOKENS + 1, 0)
        self._starts = np.flatnonzero(
            self._owners[:num_windows] == self._owners[REPEAT_TOKENS - 1 :]
        )
        self._hashes = _hash_ngrams(self._stream, REPEAT_TOKENS)[self._starts]

    def _anchors(self) -> np.ndarray:
        """Return each n-gram's anchor hash, rehashed because minimum hashes would skew toward the first buckets."""
        hashes = _hash_ngrams(self._stream, ANCHOR_TOKENS)
        candidates = (
            hashes[self._starts + shift]
            for shift in range(REPEAT_TOKENS - ANCHOR_TOKENS + 1)
        )
        return splitmix64_finalize(reduce(np.minimum, candidates))

    def anchor_tally(self, page_mask: np.ndarray) -> HashCounts:
        """Count each anchor on the pages in `page_mask`, at least once per page containing one of its n-grams."""
        anchors = self._anchors()
        page_ids = self._owners[self._starts]
        is_new = (anchors != np.roll(anchors, 1)) | (np.diff(page_ids, prepend=-1) > 0)
        keys, group_ids = np.unique(anchors[is_new], return_inverse=True)
        return HashCounts(
            keys, np.bincount(group_ids, page_mask[page_ids[is_new]]).astype(np.int64)
        )

    def _count_repeats(
        self, selected: np.ndarray, page_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct hashes of `selected` n-grams and their page counts in `page_mask`, via a suffix array."""
        starts = self._starts[selected]
        covered = np.zeros(len(self._stream), bool)
        for shift in range(REPEAT_TOKENS):
            covered[starts + shift] = True
        _, ranks = build_suffix_array(
            pa.array(self._stream[covered]).dictionary_encode().indices.to_numpy(),
            REPEAT_TOKENS,
        )
        ngram_ids = ranks[np.searchsorted(np.flatnonzero(covered), starts)]
        hash_by_id = np.zeros(len(ranks), np.uint64)
        hash_by_id[ngram_ids] = self._hashes[selected]
        ngram_ids, page_ids = distinct_pairs(ngram_ids, self._owners[starts])
        distinct_ids = ngram_ids[np.diff(ngram_ids, prepend=-1) > 0]
        return (
            hash_by_id[distinct_ids],
            np.bincount(ngram_ids, page_mask[page_ids])[distinct_ids],
        )

    def tally(
        self,
        page_mask: np.ndarray,
        pass_id: int = 0,
        num_passes: int = 1,
        anchors: np.ndarray | None = None,
    ) -> HashCounts:
        """Count the pages in `page_mask` per n-gram and per host, along with the non-blank pages per host.

        Each key is assigned to exactly one of `num_passes` passes, the same one in every part. If `anchors` gives
        the 32-bit keys of the repeated anchors, n-grams with any other anchor are skipped.
        """
        selected = np.flatnonzero(self._hashes % num_passes == pass_id)
        if anchors is not None:
            selected = selected[
                np.asarray(
                    pc.is_in(
                        self._anchors()[selected].astype(np.int32), pa.array(anchors)
                    )
                )
            ]
        _, group_ids, occurrences = np.unique(
            self._hashes[selected], return_inverse=True, return_counts=True
        )
        # An n-gram with a unique hash cannot tie with another suffix, so it can skip the suffix sort.
        singletons = selected[occurrences[group_ids] == 1]
        repeated = selected[occurrences[group_ids] > 1]
        partials = [
            (
                self._hashes[singletons],
                page_mask[self._owners[self._starts[singletons]]],
            )
        ]
        partials.append(self._count_repeats(repeated, page_mask))
        hosts, host_ids = np.unique(self._hosts, return_inverse=True)
        has_blocks = np.bincount(self.page_of_block, minlength=len(page_mask)) > 0
        for keys, mask in ((hosts, page_mask), (~hosts, page_mask & has_blocks)):
            partials.append(
                (
                    keys[keys % num_passes == pass_id],
                    np.bincount(host_ids, mask)[keys % num_passes == pass_id],
                )
            )
        keys, counts = map(np.concatenate, zip(*partials))
        return _sort_hash_counts(keys, counts.astype(np.int64))

    def host_sizes(self, totals: HashCounts) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each page, its host's distinct page count and how many of those pages are non-blank."""
        return totals.pages_with(self._hosts), totals.pages_with(~self._hosts)

    def coverage(
        self, totals: HashCounts, min_coverage: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's number of tokens inside repeated n-grams, and its page frequency.

        The page frequency is the largest k such that n-grams found on at least k pages cover `min_coverage` of it.
        """
        token_freqs = np.ones(len(self._stream), np.int64)
        ngram_freqs = totals.pages_with(self._hashes)
        freq_by_start = token_freqs.copy()
        freq_by_start[self._starts] = ngram_freqs
        for shift in range(min(REPEAT_TOKENS, len(token_freqs))):
            token_freqs[shift:] = np.maximum(
                token_freqs[shift:], freq_by_start[: len(token_freqs) - shift]
            )
        block_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)
        sorted_freqs = np.sort(block_ids << 32 | token_freqs) & 0xFFFFFFFF
        block_freqs = sorted_freqs[
            lengths_to_offsets(self.sizes)[1:]
            - np.ceil(min_coverage * self.sizes).astype(np.int64)
        ]
        return (
            np.bincount(block_ids[token_freqs > 1], minlength=len(self.sizes)),
            block_freqs,
        )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    keys, counts = (
        pc.list_flatten(bucket[name]).to_numpy() for name in HashCounts._fields
    )
    _, group_ids = np.unique(keys, return_inverse=True)
    totals = np.bincount(group_ids, counts).astype(np.int32)[group_ids]
    repeated = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(
        repeated, lengths_to_offsets(pc.list_value_length(bucket["keys"]).to_numpy())
    )
    lists = (
        pa.ListArray.from_arrays(offsets, values[repeated]) for values in (keys, totals)
    )
    return pa.table(
        [bucket["part"], bucket["bucket"], *lists], bucket.column_names
    ).filter(np.diff(offsets) > 0)


def merge_hash_counts(counts_df: DataFrame, num_partitions: int) -> DataFrame:
    """Replace each row's counts with the totals across all parts, keeping only keys with a total above 1."""
    return (
        counts_df.repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, counts_df.schema)
    )
