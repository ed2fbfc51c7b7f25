"""Detect and remove benchmark contamination using one FM-index per shard of the training corpus.

Each task splits its documents into shards, indexes each shard's words, and searches the index for every benchmark
window (word n-gram). The corpus is never shuffled, so duplicates and frequent passages cannot cause partition skew.
The benchmark is sent to tasks in blocks of bounded size, with one corpus scan per block.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, octet_length, struct

from tallyforge.llm.rows import unpack_rows
from tallyforge.llm.suffixes import FMIndex
from tallyforge.llm.texts import (
    TokenizedTexts,
    chunked_udf,
    distinct_pairs,
    replace_spans,
    spans_to_indices,
    sanitize_text,
)
from tallyforge.operators.ordering import with_running_totals
from tallyforge.runtime import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2**21
BENCHMARK_BLOCK_BYTES = 2**23

_SEPARATOR, _FIRST_WORD = 1, 2
_OVERLAP_FIELDS = ("n_words", "n_hit", "item_ids", "spans")
_OVERLAP_TYPE = (
    "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, "
    "spans: array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>>"
)


class _BenchmarkWindows:
    """Sliding windows over a block of benchmark items, stored as spans of the block's tokens."""

    def __init__(self, items: pa.Table, window_words: int):
        tokens = TokenizedTexts(items["text"].combine_chunks())
        word_counts = np.diff(tokens.bounds)
        lengths = np.minimum(word_counts, window_words)
        counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
        self.vocabulary = tokens.vocabulary
        self.codes = tokens.codes
        self.starts = spans_to_indices(tokens.bounds[:-1], counts)
        self.lengths = np.repeat(lengths, counts)
        self.item_ids = np.repeat(items["item_id"].to_numpy(), counts)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more blocks. A block may exceed `block_bytes` by less than one item."""
    items = benchmark.select(
        sanitize_text("item_id").alias("item_id"), sanitize_text().alias("text")
    ).distinct()
    with_sizes = items.withColumn(
        "bytes", octet_length("item_id").cast("bigint") + octet_length("text") + 1
    )
    totals = with_running_totals(with_sizes, ["bytes"], ["item_id", "text"])
    blocks = materialize(
        totals.select(
            "item_id", "text", expr(f"bytes_running div {block_bytes}").alias("block")
        )
    )
    for block_id in sorted(blocks.agg(collect_set("block")).first()[0]) or [0]:
        yield blocks.where(col("block") == block_id).toArrow()


def _find_window_matches(
    tokens: TokenizedTexts, windows: _BenchmarkWindows
) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Return a mask of the shard's words covered by a window match, and the matched item ids per document."""
    # Append a separator to each document so that matches cannot cross document boundaries.
    index = FMIndex(
        np.insert(tokens.codes + _FIRST_WORD, tokens.bounds[1:], _SEPARATOR)
    )
    shard_codes = (
        pc.add(pc.index_in(windows.vocabulary, tokens.vocabulary), _FIRST_WORD)
        .fill_null(0)
        .to_numpy()
    )
    first_rows, counts = index.search(
        shard_codes[windows.codes], windows.starts, windows.lengths
    )

    # Identical windows share the same index rows and length, so locate each distinct n-gram only once.
    matched = np.flatnonzero(counts)
    ngram_keys = first_rows[matched] << 32 | windows.lengths[matched]
    _, unique_indices, ngram_ids = np.unique(
        ngram_keys, return_index=True, return_inverse=True
    )
    first_rows, counts, lengths = (
        values[matched[unique_indices]]
        for values in (first_rows, counts, windows.lengths)
    )
    positions = index.locate(spans_to_indices(first_rows, counts))
    doc_indices = (
        np.searchsorted(
            tokens.bounds + np.arange(len(tokens.bounds)), positions, "right"
        )
        - 1
    )

    starts = positions - doc_indices
    n_bins = len(tokens.codes) + 1
    deltas = np.bincount(starts, minlength=n_bins) - np.bincount(
        starts + np.repeat(lengths, counts), minlength=n_bins
    )
    items_by_ngram = defaultdict(set)
    items_by_doc = defaultdict(set)
    for ngram_id, item_id in zip(ngram_ids, windows.item_ids[matched], strict=True):
        items_by_ngram[ngram_id].add(item_id)
    for doc_idx, ngram_id in zip(
        *distinct_pairs(doc_indices, np.repeat(np.arange(len(counts)), counts)),
        strict=True,
    ):
        items_by_doc[doc_idx] |= items_by_ngram[ngram_id]
    return np.cumsum(deltas[:-1]) > 0, items_by_doc


def _scan_shard(
    windows: _BenchmarkWindows, texts: pa.Array, earlier_overlaps: pa.Array
) -> list[tuple]:
    """Compute each document's overlap with a benchmark block and merge it with the results of earlier blocks."""
    tokens = TokenizedTexts(texts)
    match_mask, items_by_doc = _find_window_matches(tokens, windows)
    for doc_idx, previous in enumerate(earlier_overlaps.to_pylist()):
        if previous and previous["n_hit"]:
            items_by_doc[doc_idx].update(previous["item_ids"])
            for span in previous["spans"]:
                match_mask[tokens.bounds[doc_idx] :][
                    span["first_word"] : span["end_word"]
                ] = True
    overlaps = [
        (word_count, 0, [], []) for word_count in np.diff(tokens.bounds).tolist()
    ]
    for doc_idx, item_ids in items_by_doc.items():
        doc_mask = match_mask[tokens.bounds[doc_idx] : tokens.bounds[doc_idx + 1]]
        boundaries = np.flatnonzero(np.diff(doc_mask, prepend=False, append=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        spans = list(
            zip(
                starts,
                ends,
                *tokens.character_spans(doc_idx, starts, ends),
                strict=True,
            )
        )
        overlaps[doc_idx] = (len(doc_mask), doc_mask.sum(), sorted(item_ids), spans)
    return overlaps


def _with_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    scanned = documents.select(
        struct("*").alias("row"), lit(None).cast(_OVERLAP_TYPE).alias("overlap")
    )
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        scan_udf = chunked_udf(
            partial(_scan_shard, _BenchmarkWindows(items, window_words)),
            _OVERLAP_TYPE,
            shard_bytes,
        )
        # Materialize earlier passes so that their benchmark blocks are not serialized into this pass's tasks.
        previous = materialize(scanned) if block_idx else scanned
        scanned = previous.withColumn(
            "overlap", scan_udf(sanitize_text("row.text"), "overlap")
        )
    return scanned


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Add columns describing each document's overlap with a benchmark table of `item_id` and `text`.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. Matching ignores
    ASCII case and punctuation. `n_words` is the document's word count and `n_hit` is the number of words covered by
    a window match. `item_ids` lists the matched items in lexicographic order. `spans` holds the maximal runs of
    matched words as word and code point offsets, with exclusive ends.

    Null and empty texts have no words in either input. Items that share an id are treated as one item with multiple
    texts, and a null id is treated as "". The `shard_bytes` and `block_bytes` settings trade memory for speed and do
    not affect the result; a document larger than the shard size gets its own shard.
    """
    scanned = _with_overlap(documents, benchmark, **settings)
    return unpack_rows(scanned.select("row", "overlap.*"), _OVERLAP_FIELDS)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Drop rows that contain any benchmark window, leaving the remaining rows unchanged."""
    return unpack_rows(
        _with_overlap(documents, benchmark, **settings).where(col("overlap.n_hit") == 0)
    )


def redact_contamination(
    documents: DataFrame, benchmark: DataFrame, marker: str = "", **settings: int
) -> DataFrame:
    """Run `find_contamination` and add a `clean_text` column with each matched span replaced by `marker`."""
    annotated = find_contamination(documents, benchmark, **settings)
    return annotated.withColumn(
        "clean_text", replace_spans(sanitize_text(), col("spans"), marker)
    )
