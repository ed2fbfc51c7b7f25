"""Extract the main text of web pages by detecting each host's template.

Suffix arrays find long token sequences that repeat across distinct pages of a host. Blocks covered by those repeats
are removed as template, and unique text is kept. Markup heuristics then handle what repetition cannot detect, such as
reader comments and the boilerplate of a single-page host.

Pages are parsed once and stored in parts, which exist only to bound task memory. Counts are aggregated across all
parts before any block is classified, so every page is compared with its whole host. Parts are stored in a bucketed
table and are never shuffled: per-part statistics are shuffled to the matching bucket instead.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    inline,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyforge.llm.html_blocks import BLOCKS_TYPE, Block, parse_blocks
from tallyforge.llm.repeats import (
    ANCHOR_COUNTS_TYPE,
    HASH_COUNTS_TYPE,
    HashCounts,
    TokenStream,
    flatten_field,
    merge_hash_counts,
    hash_counts_from_rows,
)
from tallyforge.llm.texts import lengths_to_offsets, sanitize_text
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.shaping import union_by_name
from tallyforge.runtime import estimate_bucket_count, materialize, materialize_bucketed

PAGES_PER_PART = 256
PART_CHARACTERS = 2**22
CHARACTERS_PER_TASK = 2**24
BUCKETS_PER_TASK = 3
# Hashes take more space than their text, so large shuffles run in passes, with only one pass's files on disk at a time.
NUM_PASSES = 4
# Fewer passes are used if each task then handles the token runs of at most this many recurring anchors per pass.
ANCHORS_PER_TASK = 2**17
# A block is template if repeats cover this fraction of it and appear on this fraction of the host's pages.
COVERAGE_THRESHOLD = 0.8
TEMPLATE_THRESHOLD = 0.7
# Outside a marked article, a slot is template if its recurring share exceeds that of the body by this much.
ROTATION_MARGIN = 0.2
# With fewer articles than this, all of them could share a line of body text by chance.
MIN_PAGES_TO_TRIM_BODY = 6
# With fewer pages than this, shared text in distinct markup could be a quotation rather than one of the host's layouts.
MIN_PAGES_PER_LAYOUT = 6

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ |reader )?(?:comments?|responses|replies)[ (\d):]*|leave a (?:comment|reply)"
)
_PART_TYPE = "packed binary, characters bigint, members array<struct<host: bigint, identity: binary, variant: binary>>"
_SLOT_SUM_FIELDS = ("pages", "tokens", "recurring", "own", "unique")
_EVIDENCE_TYPE = (
    "part bigint, reach array<int>, distinct array<bigint>, filled array<bigint>, "
    f"slots array<struct<host: bigint, slot: bigint, {', '.join(f'{name}: bigint' for name in _SLOT_SUM_FIELDS)}>>"
)

Page = list[Block]


class _SlotStats(NamedTuple):
    """Statistics for one slot (a hashed DOM path), aggregated over all distinct pages of its host."""

    pages: int
    recurring_share: float
    own: int  # number of content tokens in the slot that are not repeated on most pages
    body_slot: int  # the host's slot with the most such tokens
    body_share: float  # recurring share of the body slot
    host_varies: bool  # whether the host has any text left after template removal


def _min_template_pages(
    num_pages: int | np.ndarray, in_article: np.ndarray
) -> np.ndarray:
    return np.maximum(TEMPLATE_THRESHOLD * num_pages, np.where(in_article, 3, 2))


def _compute_evidence(
    pages: pa.RecordBatch, counted_mask: np.ndarray, totals: HashCounts
) -> dict:
    """Compute block document frequencies (`reach`), host page counts, and per-slot sums over the counted pages."""
    tokens = TokenStream(pages)
    page_indices, (num_distinct, num_nonblank) = (
        tokens.page_of_block,
        tokens.host_sizes(totals),
    )
    recurring_tokens, doc_freq = tokens.coverage(totals, COVERAGE_THRESHOLD)
    slot_ids, in_article, heading_levels, is_boilerplate = (
        tokens.blocks.field(name).to_numpy(zero_copy_only=False)
        for name in ("slot", "in_main", "heading", "furniture")
    )
    is_static = doc_freq >= _min_template_pages(num_nonblank[page_indices], in_article)
    first_on_page = np.zeros(len(slot_ids), np.int64)
    first_on_page[np.unique(page_indices << 32 | slot_ids, return_index=True)[1]] = 1
    content_tokens = tokens.sizes * ~(
        is_static | (heading_levels == 1) | is_boilerplate
    )
    is_unique = ~is_boilerplate & (in_article | ~is_static)
    metrics = (
        np.array(
            [first_on_page, tokens.sizes, recurring_tokens, content_tokens, is_unique]
        )
        * counted_mask[page_indices]
    )
    blocks = pa.table(
        [pages["host"].take(page_indices), slot_ids, *metrics],
        ["host", "slot", *_SLOT_SUM_FIELDS],
    )
    slot_sums = blocks.group_by(["host", "slot"], use_threads=False).aggregate(
        [(name, "sum") for name in _SLOT_SUM_FIELDS]
    )
    slot_sums = slot_sums.rename_columns(
        [name.removesuffix("_sum") for name in slot_sums.column_names]
    )
    return {
        "reach": doc_freq.astype(np.int32),
        "distinct": num_distinct,
        "filled": num_nonblank,
        "slots": slot_sums.to_pylist(),
    }


def _detect_layout_template(
    page: Page, doc_freq: np.ndarray, stats: _SlotStats, is_host_template: np.ndarray
) -> np.ndarray:
    """Return a mask of the blocks outside a marked article that are template among pages with the same layout."""
    slot_ids = np.array([block.slot for block in page])
    is_candidate = np.array([not block.in_main for block in page]) & ~is_host_template
    is_headline = np.array([block.heading == 1 for block in page])
    is_frequent = is_candidate & (
        doc_freq >= np.maximum(TEMPLATE_THRESHOLD * stats.pages, MIN_PAGES_PER_LAYOUT)
    )
    content_indices = np.flatnonzero(
        ~(
            is_host_template
            | is_frequent
            | is_headline
            | [block.furniture for block in page]
        )
    )
    if not len(content_indices):
        return np.zeros(len(page), bool)
    body_idx = content_indices[
        np.argmax((stats.own * (1 - stats.recurring_share))[content_indices])
    ]
    body_indices = content_indices[slot_ids[content_indices] == slot_ids[body_idx]]
    positions = np.arange(len(page))
    in_common_slot = stats.pages >= max(
        TEMPLATE_THRESHOLD * stats.pages[body_idx], MIN_PAGES_PER_LAYOUT
    )
    # Keep rare slots within the body (quotations) and text that repeats no more than the body does (near-duplicates).
    outside_body = (positions < body_indices[0]) | (positions > body_indices[-1])
    is_static = (
        is_frequent
        & (in_common_slot | outside_body)
        & (TEMPLATE_THRESHOLD * doc_freq > doc_freq[body_indices].min())
    )

    # Layouts can share a body slot, so also assign a slot to this layout if it is about as frequent as the static text.
    max_static_freq = doc_freq[is_static].max(initial=0)
    in_common_slot |= np.minimum(
        stats.pages, max_static_freq
    ) >= TEMPLATE_THRESHOLD * np.maximum(stats.pages, max_static_freq)
    is_rotating = in_common_slot & (
        stats.recurring_share >= stats.recurring_share[body_idx] + ROTATION_MARGIN
    )
    return is_static | is_rotating & is_candidate & ~is_headline


def _detect_template_blocks(
    page: Page,
    doc_freq: np.ndarray,
    slot_stats: Sequence[_SlotStats],
    num_distinct: int,
    num_nonblank: int,
) -> np.ndarray:
    """Return a mask of a page's template blocks, given its host's distinct and non-blank page counts."""
    stats = _SlotStats(*map(np.array, zip(*slot_stats)))
    if not slot_stats[0].host_varies:
        # With no unique text, the pages are duplicates of each other and repetition is not evidence of a template.
        return np.zeros(len(page), bool)
    in_article = np.array([block.in_main for block in page])
    min_pages = _min_template_pages(num_nonblank, in_article)
    is_static = doc_freq >= min_pages

    # Ads and menus can rotate: each variant is on few pages, but the slot is on most and repeats more than the body.
    is_headline_or_body = np.array(
        [block.heading == 1 or block.slot == slot_stats[0].body_slot for block in page]
    )
    min_recurring_share = np.where(
        in_article,
        COVERAGE_THRESHOLD,
        min(COVERAGE_THRESHOLD, slot_stats[0].body_share + ROTATION_MARGIN),
    )
    is_rotating = (stats.recurring_share >= min_recurring_share) & (
        stats.pages >= min_pages
    )
    too_few_pages = in_article & (num_distinct < MIN_PAGES_TO_TRIM_BODY)
    is_host_template = np.where(
        is_headline_or_body, is_static & ~too_few_pages, is_static | is_rotating
    )
    return is_host_template | _detect_layout_template(
        page, doc_freq, stats, is_host_template
    )


def _find_content_blocks(page: Page, is_template: np.ndarray) -> list[int]:
    """Return the indices of the blocks that are neither template nor boilerplate."""
    candidates = [i for i, block in enumerate(page) if not block.furniture]
    main_lengths = {i: len(page[i].text) for i in candidates if page[i].in_main}
    # A marked article that is repeated almost entirely is a near-duplicate, not a template.
    is_near_duplicate = sum(
        length for i, length in main_lengths.items() if is_template[i]
    ) >= COVERAGE_THRESHOLD * sum(main_lengths.values())
    return [
        i
        for i in candidates
        if not is_template[i] or is_near_duplicate and i in main_lengths
    ]


def _get_element_range(page: Page, block_idx: int, depth: int) -> range:
    """Return the range of blocks inside the element at `depth` that contains the given block."""
    start, end = block_idx, block_idx + 1
    while start > 0 and page[start].shared_depth >= depth:
        start -= 1
    while end < len(page) and page[end].shared_depth >= depth:
        end += 1
    return range(start, end)


def _find_headline(page: Page, content_indices: list[int]) -> int | None:
    """Return the index of the first h1, falling back to h2 and preferring the main region within each level."""
    heading_indices = (i for i in content_indices if page[i].heading in (1, 2))
    return min(
        heading_indices,
        key=lambda i: (page[i].heading, not page[i].in_main),
        default=None,
    )


def _truncate_at_comments(
    page: Page, content_indices: list[int], headline_idx: int | None
) -> list[int]:
    """Truncate the content blocks at the first comments-section heading after the start of the article."""
    body_start = next(
        (
            i
            for i in content_indices
            if i >= (headline_idx or 0) and not page[i].heading
        ),
        len(page),
    )
    heading_indices = (
        i
        for i in range(body_start, len(page))
        if page[i].heading and not page[i].furniture
    )
    end = next(
        (
            i
            for i in heading_indices
            if _COMMENTS_HEADING_PATTERN.fullmatch(page[i].text.lower())
        ),
        len(page),
    )
    return [i for i in content_indices if i < end]


def _find_body_block(
    page: Page, content_indices: list[int], headline_idx: int | None
) -> int:
    """Find the longest block of the container with the most text, boosting main, article and headline-adjacent text."""
    headline_range = range(0)
    if headline_idx is not None:
        headline_range = _get_element_range(
            page,
            headline_idx,
            page[headline_idx].article_depth or page[headline_idx].depth - 1,
        )
    scores = Counter()
    for i in content_indices:
        boost = page[i].in_main + bool(page[i].article_depth) + (i in headline_range)
        scores[page[i].container] += len(page[i].text) * 3**boost
    return max(
        content_indices,
        key=lambda i: (
            not page[i].heading,
            scores[page[i].container],
            len(page[i].text),
        ),
    )


def _build_article_text(page: Page, content_indices: list[int]) -> str:
    """Join the content blocks of the marked article, falling back to the common ancestor of the headline and body."""
    if not content_indices:
        return ""
    headline_idx = _find_headline(page, content_indices)
    content_indices = _truncate_at_comments(page, content_indices, headline_idx)
    body_idx = _find_body_block(page, content_indices, headline_idx)
    depth = page[body_idx].article_depth
    if headline_idx is not None and (not depth or page[headline_idx].article_depth):
        blocks_between = page[
            min(headline_idx, body_idx) + 1 : max(headline_idx, body_idx) + 1
        ]
        depth = min(
            [
                depth or page[body_idx].depth - 1,
                *(block.shared_depth for block in blocks_between),
            ]
        )
    # The article can continue in other elements with the same DOM path, for example after an ad.
    selected = (
        {headline_idx}
        if headline_idx is not None and page[headline_idx].heading == 1
        else set()
    )
    for i in content_indices:
        if page[i].slot == page[body_idx].slot and i not in selected:
            selected.update(_get_element_range(page, i, depth))
    candidates = (
        i
        for i in content_indices
        if i == headline_idx or page[i].in_main or not page[body_idx].in_main
    )
    return "\n".join(page[i].text for i in candidates if i in selected)


def _extract_page_texts(
    pages: pa.RecordBatch, evidence: dict, slot_stats: dict[tuple[int, int], _SlotStats]
) -> Iterator[str]:
    fields = (
        field.to_numpy(zero_copy_only=False).tolist()
        for field in pages["blocks"].flatten().flatten()
    )
    blocks = list(map(Block, *fields))
    doc_freq = np.asarray(evidence["reach"])
    offsets = lengths_to_offsets(pages["blocks"].value_lengths().to_numpy())
    host_counts = zip(
        pages["host"].to_pylist(), evidence["distinct"], evidence["filled"], strict=True
    )
    for (host, num_distinct, num_nonblank), start, end in zip(
        host_counts, offsets[:-1], offsets[1:], strict=True
    ):
        if page := blocks[start:end]:
            is_template = _detect_template_blocks(
                page,
                doc_freq[start:end],
                [slot_stats[host, block.slot] for block in page],
                num_distinct,
                num_nonblank,
            )
            yield _build_article_text(page, _find_content_blocks(page, is_template))
        else:
            yield ""


def _compute_page_fingerprints(page: Page) -> tuple[bytes, bytes]:
    """Return a content hash that ignores boilerplate and a variant hash that distinguishes pages with equal content."""
    content = "\n".join(block.text for block in page if not block.furniture)
    variant = repr([block[0 if block.furniture else 1 :] for block in page])
    return xxhash.xxh128_digest(content.encode()), xxhash.xxh64_digest(variant.encode())


def extract_host_texts(pages: Sequence[Page]) -> list[str]:
    """Extract the main text of one host's pages in memory. Pages that differ only in boilerplate are counted once."""
    fingerprints = sorted(
        ((*_compute_page_fingerprints(page), i) for i, page in enumerate(pages)),
        reverse=True,
    )
    counted_mask = np.isin(
        np.arange(len(pages)),
        list({content_hash: i for content_hash, _, i in fingerprints}.values()),
    )
    part = pa.record_batch(
        {"host": np.zeros(len(pages), np.int64), "blocks": pa.array(pages, BLOCKS_TYPE)}
    )
    evidence = _compute_evidence(
        part, counted_mask, TokenStream(part).tally(counted_mask)
    )
    slot_sums = {row["slot"]: row for row in evidence["slots"]}
    recurring_shares = {
        slot: row["recurring"] / max(row["tokens"], 1)
        for slot, row in slot_sums.items()
    }
    body_slot = max(
        slot_sums, key=lambda slot: (slot_sums[slot]["own"], -slot), default=None
    )
    host_varies = any(row["unique"] for row in slot_sums.values())
    slot_stats = {
        (0, slot): _SlotStats(
            row["pages"],
            recurring_shares[slot],
            row["own"],
            body_slot,
            recurring_shares[body_slot],
            host_varies,
        )
        for slot, row in slot_sums.items()
    }
    return list(_extract_page_texts(part, evidence, slot_stats))


def _parse_into_parts(
    pages_per_part: int, batch: pa.RecordBatch
) -> Iterator[list[dict]]:
    """Parse pages into one compressed row per part, flushing at `pages_per_part` pages or `PART_CHARACTERS` of text."""
    pages, size = [], 0
    for end, html in enumerate(batch["html"], 1):
        pages.append(parse_blocks(html.as_py()))
        size += sum(len(block.text) + 32 for block in pages[-1]) + 32
        if len(pages) >= pages_per_part or size >= PART_CHARACTERS or end == len(batch):
            part = batch.drop_columns("html").take(np.arange(end - len(pages), end))
            part, sink = (
                part.append_column("blocks", pa.array(pages, BLOCKS_TYPE)),
                pa.BufferOutputStream(),
            )
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            with pa.ipc.new_stream(sink, part.schema, options=options) as writer:
                writer.write_batch(part)
            page_keys = [
                (host, *_compute_page_fingerprints(page))
                for host, page in zip(part["host"].to_pylist(), pages, strict=True)
            ]
            yield [
                {
                    "packed": sink.getvalue().to_pybytes(),
                    "characters": size,
                    "members": page_keys,
                }
            ]
            pages, size = [], 0


def _unpack_parts(
    batch: pa.RecordBatch, *large_columns: str
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    """Yield each part's row and deserialized pages, keeping `large_columns` as single-row Arrow arrays."""
    for i in range(len(batch)):
        (row,) = batch[i : i + 1].drop_columns(large_columns).to_pylist()
        row |= {name: batch[name][i : i + 1] for name in large_columns}
        yield row, pa.ipc.open_stream(row["packed"]).read_next_batch()


def _get_counted_mask(row: dict, pages: pa.RecordBatch) -> np.ndarray:
    return np.isin(np.arange(len(pages)), row["counted"] or [])


def _count_anchors(buckets: int, batch: pa.RecordBatch) -> Iterator[list[dict]]:
    for row, pages in _unpack_parts(batch):
        yield list(
            TokenStream(pages)
            .anchor_tally(_get_counted_mask(row, pages))
            .rows(row["part"], buckets, np.int32)
        )


def _count_runs(
    buckets: int, turn: int, turns: int, batch: pa.RecordBatch
) -> Iterator[list[dict]]:
    for row, pages in _unpack_parts(batch, "anchors"):
        run_counts = TokenStream(pages).tally(
            _get_counted_mask(row, pages),
            turn,
            turns,
            flatten_field(row["anchors"], "keys"),
        )
        yield list(run_counts.rows(row["part"], buckets))


def _compute_batch_evidence(batch: pa.RecordBatch) -> Iterator[list[dict]]:
    for row, pages in _unpack_parts(batch, "totals"):
        yield [
            {"part": row["part"]}
            | _compute_evidence(
                pages,
                _get_counted_mask(row, pages),
                hash_counts_from_rows(row["totals"]),
            )
        ]


def _extract_text_batches(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, pages in _unpack_parts(batch):
            slot_stats = {
                (slot.pop("host"), slot.pop("slot")): _SlotStats(**slot)
                for slot in row["slots"] or []
            }
            texts = pa.array(
                _extract_page_texts(pages, row, slot_stats), pa.large_string()
            )
            yield pages.select(["page_id", "url"]).append_column("text", texts).cast(
                schema
            )


def _flat_map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[list[dict]]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `func` to each Arrow batch of `df` and flatten the lists of rows it yields."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, schema)
            for batch in batches
            for rows in func(batch)
        )

    return df.mapInArrow(map_batches, schema_ddl)


def _deduplicate_pages(parts_df: DataFrame) -> DataFrame:
    """Select exactly one copy of each page per host and return the selected positions per `part` as `counted`."""
    page_keys_df = parts_df.select(
        "part", posexplode("members").alias("place", "page")
    ).select("part", "place", "page.*")
    deduplicated_df = page_keys_df.groupBy("host", "identity").agg(
        F.min(struct("variant", "part", "place")).alias("first")
    )
    return materialize(
        deduplicated_df.select("first.*")
        .groupBy("part")
        .agg(collect_list("place").alias("counted"))
    )


def _join_by_part(parts_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join at most one lookup row per `part`. Each task hashes its bucket's lookup rows and streams the pages."""
    return parts_df.join(lookup_df.hint("shuffle_hash"), "part", "left")


def _collect_by_part(
    df: DataFrame, output_col: str, fields: Sequence[str], num_table_buckets: int
) -> DataFrame:
    """Collect rows into a list per `part`, co-partitioned with the parts so `_join_by_part` needs no extra shuffle."""
    return (
        df.repartition(num_table_buckets, "part")
        .groupBy("part")
        .agg(collect_list(struct(*fields)).alias(output_col))
    )


def _materialize_in_passes(
    build_pass: Callable[[int], DataFrame], turns: int
) -> DataFrame:
    """Materialize and union `turns` passes, releasing each pass's shuffle files as soon as its rows are stored."""
    materialized_dfs = []
    for df in map(build_pass, range(turns)):
        materialized_dfs.append(materialize(df))
        df.rdd.cleanShuffleDependencies(blocking=True)
    return union_by_name(materialized_dfs)


def _gather_evidence(
    parts_df: DataFrame, counted_df: DataFrame, num_tasks: int, num_table_buckets: int
) -> DataFrame:
    """Find recurring anchors, count their runs in passes over hash buckets, then score blocks in passes over parts."""
    counted_parts_df = _join_by_part(parts_df, counted_df)
    num_hash_buckets = num_tasks * BUCKETS_PER_TASK

    def aggregate_anchor_counts(_: int) -> DataFrame:
        anchor_counts_df = _flat_map_batches(
            counted_parts_df,
            partial(_count_anchors, num_hash_buckets),
            ANCHOR_COUNTS_TYPE,
        )
        return merge_hash_counts(anchor_counts_df, num_tasks).select("part", "keys")

    def aggregate_run_counts(turn: int) -> DataFrame:
        with_anchors_df = _join_by_part(
            counted_parts_df,
            _collect_by_part(anchors_df, "anchors", ["keys"], num_table_buckets),
        )
        return merge_hash_counts(
            _flat_map_batches(
                with_anchors_df,
                partial(_count_runs, num_hash_buckets, turn, num_passes),
                HASH_COUNTS_TYPE,
            ),
            num_tasks,
        )

    def compute_pass_evidence(turn: int) -> DataFrame:
        in_pass = pmod(xxhash64("part"), lit(num_passes)) == turn
        part_totals_df = _collect_by_part(
            totals_df.where(in_pass), "totals", HashCounts._fields, num_table_buckets
        )
        return _flat_map_batches(
            _join_by_part(counted_parts_df.where(in_pass), part_totals_df),
            _compute_batch_evidence,
            _EVIDENCE_TYPE,
        )

    anchors_df = _materialize_in_passes(aggregate_anchor_counts, 1)
    num_anchors = anchors_df.agg(F.sum(F.size("keys"))).first()[0] or 0
    num_passes = min(num_anchors // (num_tasks * ANCHORS_PER_TASK) + 1, NUM_PASSES)
    totals_df = _materialize_in_passes(aggregate_run_counts, num_passes)
    return _materialize_in_passes(compute_pass_evidence, num_passes)


def _aggregate_slot_stats(evidence_df: DataFrame, num_table_buckets: int) -> DataFrame:
    """Return the `slots` of each `part` with their `_SlotStats` fields aggregated over the whole host."""
    part_slots_df = evidence_df.select("part", inline("slots")).withColumn(
        "key", struct("host", "slot")
    )
    slot_sums_df = part_slots_df.groupBy("host", "slot").agg(
        *(F.sum(name).alias(name) for name in _SLOT_SUM_FIELDS)
    )
    slot_sums_df = materialize(
        slot_sums_df.withColumn(
            "recurring_share", col("recurring") / greatest("tokens", lit(1))
        )
    )
    sort_key = struct("own", -col("slot"))
    host_stats_df = slot_sums_df.groupBy("host").agg(
        max_by("slot", sort_key).alias("body_slot"),
        max_by("recurring_share", sort_key).alias("body_share"),
        (F.max("unique") > 0).alias("host_varies"),
    )
    slot_stats_df = slot_sums_df.select(
        struct("host", "slot").alias("key"), "pages", "recurring_share", "own"
    )
    joined_df = lookup_join(
        part_slots_df.select("part", "host", "slot", "key"),
        slot_stats_df,
        "key",
        "part",
    )
    joined_df = lookup_join(joined_df, materialize(host_stats_df), "host", "part")
    return _collect_by_part(
        joined_df, "slots", ["host", "slot", *_SlotStats._fields], num_table_buckets
    )


def extract_main_text(
    pages_df: DataFrame, pages_per_part: int = PAGES_PER_PART
) -> DataFrame:
    """Map each row of `page_id`, `url` and `html` to its `page_id`, `url` and article `text`, one line per block.

    Null or empty HTML and boilerplate-only pages produce empty text. Pages without a URL are treated as one host.
    Duplicate pages, including duplicate rows, are counted once and so keep their text. Pages have no length limit.
    `pages_per_part` affects task memory usage only, never the output.
    """
    pages_df = pages_df.select("page_id", "url", sanitize_text("html").alias("html"))
    with_host_df = pages_df.withColumn(
        "host", xxhash64(lower(regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1)))
    )
    parsed_df = _flat_map_batches(
        with_host_df, partial(_parse_into_parts, pages_per_part), _PART_TYPE
    )
    num_table_buckets = estimate_bucket_count(pages_df)
    # Materialize the IDs with the parts so that a later task retry cannot change them.
    parts_df = materialize_bucketed(
        parsed_df.withColumn("part", monotonically_increasing_id()),
        "part",
        num_table_buckets,
    )
    total_chars = parts_df.agg(F.sum("characters")).first()[0] or 0
    num_tasks = max(
        total_chars // CHARACTERS_PER_TASK,
        pages_df.sparkSession.sparkContext.defaultParallelism,
    )

    packed_df = parts_df.select("part", "packed")
    evidence_df = _gather_evidence(
        packed_df, _deduplicate_pages(parts_df), num_tasks, num_table_buckets
    )
    enriched_df = _join_by_part(
        _join_by_part(packed_df, evidence_df.drop("slots")),
        _aggregate_slot_stats(evidence_df, num_table_buckets),
    )
    schema = pages_df.withColumnRenamed("html", "text").schema
    return enriched_df.mapInArrow(
        partial(_extract_text_batches, to_arrow_schema(schema)), schema
    )
