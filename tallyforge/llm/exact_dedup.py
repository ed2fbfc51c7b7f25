"""Exact deduplication by comparing full texts in Patricia tries.

Each task first pre-aggregates its documents in a trie (a map-side combine), so even a text that makes up a third of
the corpus is shuffled only a few times per task. The partial results are repartitioned by length and content hash,
and a second trie selects the canonical row for each text. A trie that exceeds its memory limit spills subtrees to
the task's output. Before the shuffle these hold partial counts; after it the input is sorted, so spilled subtrees
are complete.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
    when,
    xxhash64,
)

from tallyforge.llm.radix_trie import Entry, RadixTrie
from tallyforge.llm.rows import ROW_ID_COLUMNS, fetch_rows, build_row_index, row_key
from tallyforge.llm.texts import CHUNK_BYTES, WHITESPACE, sanitize_text
from tallyforge.operators.joins import lookup_join
from tallyforge.runtime import materialize

MAX_TRIE_BYTES = 32 * 2**20


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII spaces, tabs and line breaks from the text."""
    return regexp_replace(text, f"[{WHITESPACE}]+", "")


def _to_record_batches(
    entries: Iterable[Entry], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for entry in entries:
        buffer.append(entry)
        buffer_bytes += len(entry[0])
        if buffer_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))


def _deduplicate_with_trie(
    trie_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie, schema = RadixTrie(), None
    for batch in batches:
        schema = batch.schema
        sort_keys = zip(
            *(field.to_pylist() for field in batch["owner"].flatten()), strict=True
        )
        for content, sort_key, count in zip(
            batch["content"], sort_keys, batch["group_size"].to_pylist(), strict=True
        ):
            key = content.as_py()
            trie.insert(key, sort_key, count)
            if trie.size > trie_bytes:
                yield from _to_record_batches(trie.spill(key, trie_bytes // 2), schema)
    if schema is not None:
        yield from _to_record_batches(trie.drain(), schema)


def _mark_duplicates(
    documents: DataFrame,
    normalise: Callable[[Column], Column] = remove_whitespace,
    trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    content = normalise(sanitize_text()).cast("binary")
    doc_id = col("doc_id")
    # The row with the smallest sort key is the canonical row of its duplicate group.
    negative_length = (-length(sanitize_text())).alias("brevity")
    sort_key = struct(
        negative_length, doc_id.isNull().alias("no_id"), doc_id, row_key(documents)
    )
    candidates = documents.select(
        content.alias("content"), sort_key.alias("owner"), expr("1L AS group_size")
    )
    deduplicate = partial(_deduplicate_with_trie, trie_bytes)
    shuffled = candidates.mapInArrow(deduplicate, candidates.schema).repartition(
        length("content"), xxhash64("content")
    )
    groups = shuffled.sortWithinPartitions("content").mapInArrow(
        deduplicate, candidates.schema
    )
    duplicate_groups = groups.where(col("group_size") > 1).select(
        sha2("content", 256).alias("text_sha256"), "group_size", "owner"
    )

    row_index = build_row_index(
        documents, doc_id=doc_id, text_sha256=sha2(content, 256)
    )
    is_unique = col("group_size").isNull()
    return lookup_join(
        row_index, materialize(duplicate_groups), "text_sha256", "row_key"
    ).select(
        "doc_id",
        when(is_unique, doc_id).otherwise(col("owner.doc_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (
            is_unique | (col("owner.row_key") == col("row_key")) & (col("copy") == 0)
        ).alias("kept"),
        "text_sha256",
        *ROW_ID_COLUMNS,
    )


def find_exact_duplicates(documents: DataFrame, **settings) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the normalised text's `text_sha256` for each document.

    Texts are duplicates if they are identical after `normalise`, a column function that removes all whitespace by
    default, so null, empty and blank texts form one group. Exactly one row per group is kept, even among identical
    rows: the one with the longest original text in code points, with ties broken by smallest id (nulls last).
    `trie_bytes` limits each task's trie memory, excluding the text being inserted, and does not affect the result.
    """
    return _mark_duplicates(documents, **settings).drop(*ROW_ID_COLUMNS)


def drop_exact_duplicates(documents: DataFrame, **settings) -> DataFrame:
    """Return the original rows that `find_exact_duplicates` marks as `kept`."""
    return fetch_rows(documents, _mark_duplicates(documents, **settings).where("kept"))
