"""Tests for skew-aware and temporal joins."""

from datetime import date

import pytest
from pyspark.sql.functions import col, concat, expr, lit, spark_partition_id

from tallyforge.operators.joins import (
    asof_join,
    explode_periods_to_days,
    lookup_join,
    salted_join,
)
from tests.support import get_physical_plan, rows_of


@pytest.fixture
def facts(spark):
    """Skewed fact table: half the rows have key 1, a quarter have a null key, and some have no dimension match."""
    return spark.range(4000).withColumn(
        "key", expr("CASE WHEN id % 2 = 0 THEN 1 WHEN id % 4 = 1 THEN id % 61 END")
    )


@pytest.fixture
def dimension(spark):
    return spark.range(50).select(
        col("id").alias("key"), concat(lit("name "), "id").alias("name")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(scattered, facts, dimension, how):
    salted_df = salted_join(facts, dimension, "key", "id", how)
    assert rows_of(salted_df) == rows_of(
        facts.join(dimension, "key", how), *salted_df.columns
    )


def test_salted_join_reduces_partition_skew(scattered, facts, dimension):
    def get_max_partition_size(joined_df):
        return max(
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        )

    assert get_max_partition_size(facts.join(dimension, "key", "left")) >= 2000
    assert get_max_partition_size(salted_join(facts, dimension, "key", "id")) < 1000


@pytest.mark.parametrize(
    ("broadcast_bytes", "is_shuffled"), [(10_000, False), (1000, True)]
)
def test_lookup_join_broadcasts_only_below_size_threshold(
    scattered, facts, dimension, monkeypatch, broadcast_bytes, is_shuffled
):
    monkeypatch.setattr("tallyforge.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    assert (
        "SortMergeJoin" in get_physical_plan(lookup_join(facts, dimension, "key", "id"))
    ) == is_shuffled


def test_asof_join_matches_latest_effective_date_and_breaks_ties_by_version(spark):
    def make_date(day):
        return day and date(2024, 1, day)

    versions = [
        (1, make_date(5), 3),
        (1, make_date(5), 9),
        (1, make_date(10), 1),
        (1, None, 20),
        (None, make_date(1), 30),
    ]
    sales = [
        (1, 1, make_date(4)),
        (2, 1, make_date(5)),
        (3, 1, make_date(9)),
        (4, 1, make_date(31)),
        (5, 1, None),
        (6, None, make_date(9)),
    ]
    joined_df = asof_join(
        spark.createDataFrame(sales, "sale int, product int, day date"),
        spark.createDataFrame(versions, "product int, since date, version int"),
        "product",
        "day",
        "since",
        tie_break="version",
        spread_by="sale",
    )
    assert rows_of(joined_df, "sale", "version") == [
        (1, None),
        (2, 9),
        (3, 9),
        (4, 1),
        (5, None),
        (6, None),
    ]


def test_explode_periods_clips_to_fact_date_range(spark):
    min_date = date(2024, 2, 28)
    max_date = date(2024, 3, 1)
    periods = [
        (1, date(1900, 1, 1), date(9999, 12, 31)),
        (2, max_date, min_date),
        (3, min_date, None),
        (4, max_date, max_date),
    ]
    periods = spark.createDataFrame(periods, "id int, start date, end date")
    days_df = explode_periods_to_days(
        periods,
        "start",
        "end",
        spark.createDataFrame([(min_date,), (max_date,)], "day date"),
        "day",
    )
    assert rows_of(days_df, "id", "day") == [
        (1, min_date),
        (1, date(2024, 2, 29)),
        (1, max_date),
        (4, max_date),
    ]
