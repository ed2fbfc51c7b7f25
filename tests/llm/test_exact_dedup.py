"""Test the radix trie and exact deduplication against pure-Python reference implementations."""

import hashlib
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tallyforge.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tallyforge.llm.radix_trie import RadixTrie
from tests.llm.support import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import rows_of

KEYS = st.lists(st.text("abc", max_size=6).map(str.encode), max_size=80)


def run_trie(records, max_bytes):
    trie, entries = RadixTrie(), []
    for key, record_id in records:
        trie.insert(key, (record_id,), 1)
        if trie.size > max_bytes:
            entries += trie.spill(key, max_bytes // 2)
            assert trie.size <= max_bytes // 2
    entries += trie.drain()
    assert trie.size == 0
    return entries


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for normalized_text, members in groups.items():
        for rank, (*_, doc_id) in enumerate(sorted(members)):
            yield doc_id, min(members)[2], len(members), rank == 0, hashlib.sha256(
                normalized_text.encode()
            ).hexdigest()


@settings(deadline=None, database=None)
@given(KEYS)
def test_spill_preserves_counts_and_emits_each_key_once_for_sorted_input(keys):
    records = [(key, record_id) for record_id, key in enumerate(keys)]
    expected = sorted((key, (keys.index(key),), keys.count(key)) for key in set(keys))
    assert sorted(run_trie(records, 10**9)) == expected
    assert sorted(run_trie(sorted(records), 3000)) == expected
    assert sorted(
        key for key, _, count in run_trie(records, 3000) for _ in range(count)
    ) == sorted(keys)


@pytest.mark.parametrize("trie_bytes", [2000, 2**25])
def test_duplicate_groups_match_reference_with_skew_and_edge_cases(
    scattered, trie_bytes
):
    texts = ["a b", "ab", "a\tb", "a  b", " ab ", "A b", "a b", "abc", "a"] + [
        "hot text"
    ] * 150
    rows = (
        make_document_rows(texts + [generate_text(i % 90, 4) for i in range(200)])
        + make_edge_case_rows()
    )
    groups_df = find_exact_duplicates(
        make_documents_df(scattered, rows), trie_bytes=trie_bytes
    )
    assert Counter(rows_of(groups_df)) == Counter(reference_duplicate_groups(rows))


def test_deduplication_keeps_one_complete_row_per_text(spark):
    documents_df = make_documents_df(
        spark,
        [(2, "a b", "x")] * 2 + [(1, "ab", "y"), (None, "c", "z"), (5, "c", None)],
    )
    assert rows_of(drop_exact_duplicates(documents_df)) == [
        (2, "a b", "x"),
        (5, "c", None),
    ]
    assert drop_exact_duplicates(documents_df, normalise=lambda text: text).count() == 3
