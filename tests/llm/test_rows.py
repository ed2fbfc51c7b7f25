"""Test skew handling: copies of a heavily duplicated row are spread across tasks without changing results."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id
from tallyforge.llm.exact_dedup import find_exact_duplicates
from tallyforge.llm.rows import fetch_rows, build_row_index
from tallyforge.llm.sharding import assign_shards
from tallyforge.llm.simhash import drop_near_duplicates
from tests.llm.support import (
    make_documents_df,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of

HOT_ROW = (None, "page not found", "web")
ROWS = (
    make_document_rows(generate_text(i, 8) for i in range(200))
    + [HOT_ROW] * 103
    + [(7, None, None)] * 10
)


def max_partition_size(df):
    return max(Counter(rows_of(df.select(spark_partition_id()))).values())


def test_index_and_fetch_spread_duplicate_rows_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("tallyforge.llm.rows.COPIES_PER_TASK", 5)
    documents_df = with_conflicting_columns(make_documents_df(spark, [HOT_ROW] * 103))
    index_df = build_row_index(documents_df)
    fetched_df = fetch_rows(documents_df, index_df)
    assert rows_of(index_df, "copy") == [(copy_index,) for copy_index in range(103)]
    assert fetched_df.collect() == documents_df.collect()
    assert max_partition_size(index_df) <= 25 and max_partition_size(fetched_df) <= 25


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(find_exact_duplicates, id="exact"),
        pytest.param(drop_near_duplicates, id="near"),
        pytest.param(lambda df: assign_shards(df, 4), id="shards"),
    ],
)
def test_skew_handling_does_not_change_results(spark, monkeypatch, operator):
    documents_df = make_documents_df(spark, ROWS)
    expected = rows_of(operator(documents_df))
    monkeypatch.setattr("tallyforge.llm.rows.COPIES_PER_TASK", 10)
    assert rows_of(operator(documents_df)) == expected
