"""Tests that row numbers, running totals and quantiles match a global sort, regardless of partitioning."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import desc

from tallyforge.operators import ordering
from tallyforge.operators.keys import first_by_key, last_by_key
from tallyforge.operators.quantiles import (
    box_summary,
    column_quantiles,
    exact_quantiles,
)
from tests.support import rows_of, to_pandas


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    groups = [*rng.choice(["hot", "hot", "hot", "a", "b", None], 599), "lone"]
    return pd.DataFrame(
        {"id": rng.permutation(600), "group": groups, "amount": rng.geometric(0.1, 600)}
    )


def test_row_numbers_and_running_totals_match_pandas(scattered, rows):
    df = scattered.createDataFrame(rows)
    expected_pdf = rows.sort_values("id", ignore_index=True)
    amounts = expected_pdf.groupby("group", dropna=False).amount
    assert to_pandas(
        ordering.with_row_number(df, "n", [desc("id")]), "id"
    ).n.tolist() == list(range(600, 0, -1))
    assert to_pandas(
        ordering.with_row_number(df, "n", ["id"], by=["group"]), "id"
    ).n.equals(amounts.cumcount() + 1)
    totals_pdf = to_pandas(
        ordering.with_running_totals(df, ["amount"], ["id"], by=["group"]), "id"
    )
    assert totals_pdf.amount_running.equals(
        amounts.cumsum()
    ) and totals_pdf.amount_total.equals(amounts.transform("sum"))


def test_exact_quantiles_match_numpy(scattered, rows):
    probabilities = {
        "least": 0.0,
        "low": 0.05,
        "middle": 0.5,
        "odd": 0.777,
        "most": 1.0,
    }
    actual = to_pandas(
        exact_quantiles(
            scattered.createDataFrame(rows), "amount", probabilities, by=["group"]
        ),
        "group",
    )
    expected = [
        np.quantile(amounts, list(probabilities.values()))
        for _, amounts in rows.groupby("group", dropna=False).amount
    ]
    assert_allclose(actual[list(probabilities)], expected)


@pytest.mark.parametrize("size", [1, 2, 7, 30_000])
def test_column_quantiles_are_exact(spark, size):
    rng = np.random.default_rng(size)
    probabilities = {"least": 0.0, "q1": 0.25, "near": 0.2501, "high": 0.9}
    pdf = pd.DataFrame(
        {
            "smooth": rng.lognormal(0, 3, size),
            "tied": rng.poisson(1, size).astype(float),
        }
    )
    actual = column_quantiles(spark.createDataFrame(pdf), list(pdf), probabilities)
    assert_allclose(
        pd.DataFrame(actual), pdf.quantile(list(probabilities.values())), rtol=1e-12
    )


def test_box_summary_skips_missing_values_and_uses_inclusive_iqr_bounds(spark):
    values = [-2.0, 2.0, 2.0, 3.0, 3.0, 3.0, 4.0, 4.0, 7.0, None, float("nan")]
    (summary,) = box_summary(
        spark.createDataFrame([(None, x) for x in values], "g int, x double"),
        "x",
        ["g"],
    ).collect()
    moments = pd.Series(values).agg(["mean", "std", "skew", "kurtosis"])
    assert summary == (None, 9, -2, 2, 3, 4, 7, *map(pytest.approx, moments), 1, 0)


@pytest.mark.parametrize("longest_top_list", [5, 1000])
def test_shallow_and_deep_pagination_return_same_rows(
    scattered, monkeypatch, longest_top_list
):
    monkeypatch.setattr(ordering, "LONGEST_TOP_LIST", longest_top_list)
    pages_df = ordering.paginate(
        scattered.range(7), [desc("id")], [1, 3, 4], page_size=3
    )
    assert rows_of(pages_df, "page", "position", "id") == [
        (1, 1, 6),
        (1, 2, 5),
        (1, 3, 4),
        (3, 7, 0),
    ]


def test_first_and_last_by_key_preserve_nulls(spark):
    versions = [(None, 1, None), (None, 2, "x"), (1, 1, "y"), (1, 2, None)]
    df = spark.createDataFrame(versions, "k int, at int, v string")
    assert rows_of(first_by_key(df, ["k"], ["at"])) == [(None, 1, None), (1, 1, "y")]
    assert rows_of(last_by_key(df, ["k"], ["at"])) == [(None, 2, "x"), (1, 2, None)]
