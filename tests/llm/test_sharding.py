"""Test that shards are balanced, have contiguous slots, preserve source proportions and are reproducible."""

from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from tallyforge.llm.sharding import assign_shards, write_shards
from tests.llm.support import make_documents_df, make_edge_case_rows
from tests.support import rows_of, to_pandas

SOURCE_SIZES = {"hot": 1500, "web": 610, "books": 97, None: 200, "rare": 3}
ROWS = [
    (i, f"text {i}", source)
    for i, source in enumerate(Counter(SOURCE_SIZES).elements())
]


def assert_shards_balanced_and_contiguous(sharded_pdf, num_shards):
    counts = (
        sharded_pdf.groupby("shard").size().reindex(range(num_shards), fill_value=0)
    )
    assert counts.sum() == len(sharded_pdf) and counts.max() - counts.min() <= 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard")["slot"]
    )


def test_every_shard_preserves_source_proportions(scattered):
    sharded_pdf = to_pandas(
        assign_shards(make_documents_df(scattered, ROWS), 24), "doc_id"
    )
    assert_shards_balanced_and_contiguous(sharded_pdf, 24)
    source_counts = pd.crosstab(
        sharded_pdf["shard"], sharded_pdf["source"].fillna("null")
    )
    assert ((source_counts - source_counts.mean()).abs() < 2).all(axis=None)
    assert abs(sharded_pdf["shard"][:1500].corr(sharded_pdf["doc_id"][:1500])) < 0.1


def test_single_row_sources_are_spread_across_shards(spark):
    rows = [(i, "text", "hot" if i % 2 else f"site {i}") for i in range(2000)]
    sharded_pdf = to_pandas(assign_shards(make_documents_df(spark, rows), 4), "doc_id")
    assert (
        (sharded_pdf["source"] == "hot")
        .groupby(sharded_pdf["shard"])
        .mean()
        .between(0.45, 0.55)
        .all()
    )


def test_assignment_depends_on_seed_but_not_row_order_or_partitioning(spark):
    baseline = rows_of(assign_shards(make_documents_df(spark, ROWS), 5))
    assert (
        rows_of(assign_shards(make_documents_df(spark, ROWS[::-1], 7), 5)) == baseline
    )
    assert rows_of(assign_shards(make_documents_df(spark, ROWS), 5, seed=1)) != baseline


def test_edge_case_rows_are_assigned_once_with_more_shards_than_rows(spark):
    sharded_df = assign_shards(make_documents_df(spark, make_edge_case_rows()), 24)
    assert Counter(rows_of(sharded_df, "doc_id", "text", "source")) == Counter(
        make_edge_case_rows()
    )
    assert_shards_balanced_and_contiguous(to_pandas(sharded_df, "shard"), 24)
    with pytest.raises(ValueError):
        assign_shards(sharded_df, 0)


def test_shards_are_written_in_slot_order(scattered, tmp_path):
    write_shards(
        assign_shards(make_documents_df(scattered, ROWS), 2), f"{tmp_path}/shards"
    )
    files = sorted(Path(tmp_path, "shards", "shard=1").glob("*.parquet"))
    assert len(files) > 1 and pd.concat(map(pd.read_parquet, files))[
        "slot"
    ].tolist() == list(range(len(ROWS) // 2))
