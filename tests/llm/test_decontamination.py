"""Test the FM-index and benchmark contamination search against brute-force search."""

import hashlib
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tallyforge.llm.decontamination import (
    redact_contamination,
    drop_contaminated,
    find_contamination,
)
from tallyforge.llm.suffixes import FMIndex, build_suffix_array
from tallyforge.runtime import create_local_df
from tests.llm.support import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import rows_of

SYMBOLS = st.lists(st.integers(1, 3), min_size=1, max_size=200)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_overlap(rows, items):
    item_ids_by_ngram = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                "" if item_id is None else str(item_id)
            )
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, words in ((row[0], tokenize(row[1])) for row in rows):
        matched_positions, matched_item_ids = set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_item_ids)
        )


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


@settings(deadline=None, database=None)
@given(SYMBOLS, st.integers(1, 9))
def test_suffix_array_is_sorted_and_ranks_tie_only_for_equal_prefixes(symbols, depth):
    assert build_suffix_array(np.array(symbols))[0].tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )
    substrings = [symbols[i : i + depth] for i in range(len(symbols))]
    assert build_suffix_array(np.array(symbols), depth)[1].tolist() == list(
        map(sorted(substrings).index, substrings)
    )


@settings(deadline=None, database=None)
@given(SYMBOLS, st.lists(st.integers(0, 3), min_size=1, max_size=5))
def test_fm_index_locates_every_occurrence(symbols, pattern):
    index = FMIndex(np.array(symbols))
    encoded_pattern = np.array([symbol * (symbol in symbols) for symbol in pattern])
    (first,), (count,) = index.search(
        encoded_pattern, np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 250}])
def test_overlap_matches_brute_force_regardless_of_shard_and_block_size(spark, sizes):
    items = [(i, generate_text(i, 8 + i, 2)) for i in range(12)]
    items += [
        items[3],
        (3, "Two WORDS!"),
        (20, None),
        (21, "?!"),
        (None, "😀"),
        (22, generate_text("long", 400)[-90:]),
    ]
    texts = [generate_text(-i, 5 * i, 2).upper() for i in range(40)] + [
        "two",
        "words",
        "(two,\nwords) two",
    ]
    rows = make_document_rows(texts) + make_edge_case_rows()
    results = (
        find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, items), **sizes
        )
        .drop("text")
        .collect()
    )
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in results
    ]
    assert Counter(actual) == Counter(reference_overlap(rows, items))
    assert 10 < sum(row.n_hit > 0 for row in results) < len(rows) - 10


def test_adjacent_matches_merge_into_one_redacted_span(spark):
    documents_df = make_documents_df(
        spark,
        make_document_rows(
            ["É 😀: Red fox, lazy dög! Rest; red fox", "a red hen", None]
        ),
    )
    benchmark_df = make_benchmark_df(spark, [(1, "red fox"), (2, "lazy dög")])
    redacted_df = redact_contamination(documents_df, benchmark_df, "#")
    assert rows_of(redacted_df, "doc_id", "clean_text") == [
        (0, "É 😀: #! Rest; #"),
        (1, "a red hen"),
        (2, ""),
    ]
    assert rows_of(drop_contaminated(documents_df, benchmark_df)) == [
        (1, "a red hen", "web"),
        (2, None, "web"),
    ]
    assert drop_contaminated(documents_df, make_benchmark_df(spark, [])).count() == 3
