"""Credit dashboard aggregates: totals, monthly trend and heat maps for the filtered requests."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    date_format,
    explode,
    lit,
    when,
)

from tallyforge.functions.arithmetic import percent
from tallyforge.operators.shaping import ALL, explode_variants, passes_filters
from tallyforge.plans.credit.clusters import CLUSTERED_REQUESTS
from tallyforge.plans.credit.reports import band_columns, segmentations
from tallyforge.plans.credit.requests import (
    DECISION,
    REQUEST_ID,
    REQUESTED_ON,
    is_approved,
    read_requests,
)
from tallyforge.sources.warehouse import Warehouse


class RequestFilter(NamedTuple):
    """Dashboard filter values. Bands are identified by their lower bound, and 'All' disables a filter."""

    first_day: date | None = None
    last_day: date | None = None
    employment: str = ALL
    civil_status: str = ALL
    history: str = ALL
    age: str = ALL
    score: str = ALL
    income: str = ALL
    cluster: str = ALL

    def selects(self) -> Column:
        """Return a predicate that is true for requests matching all active filters."""
        columns = [
            "tipo_empleo",
            "estado_civil",
            "historial_pagos",
            *band_columns(),
            "cluster",
        ]
        values = [
            self.employment,
            self.civil_status,
            self.history,
            self.age,
            self.score,
            self.income,
            self.cluster,
        ]
        return passes_filters(
            zip(columns, values, strict=True),
            REQUESTED_ON,
            self.first_day,
            self.last_day,
        )


SAVED_SELECTIONS = {
    "all": RequestFilter(),
    "young_temporary": RequestFilter(
        date(2023, 1, 1), date(2024, 12, 31), employment="Temporal", age="18"
    ),
    "prime": RequestFilter(
        civil_status="Casado", history="Bueno", score="750", income="100000"
    ),
}


def request_dashboard(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    employment: str = ALL,
    civil_status: str = ALL,
    history: str = ALL,
    age: str = ALL,
    score: str = ALL,
    income: str = ALL,
    cluster: str = ALL,
) -> DataFrame:
    """Count filtered requests and their decisions in total, by month and by segment, in one scan.

    If any filter is set, the result has one selection, named 'custom'; otherwise the saved selections are used.
    Filtering on `cluster` reads the assignments that `assign_clusters` published to `warehouse_dir`.
    """
    custom_filter = RequestFilter(
        first_day,
        last_day,
        employment,
        civil_status,
        history,
        age,
        score,
        income,
        cluster,
    )
    filters = (
        SAVED_SELECTIONS
        if custom_filter == RequestFilter()
        else {"custom": custom_filter}
    )
    requests = read_requests(spark, data_dir)
    if cluster != ALL:
        assignments = Warehouse(spark, warehouse_dir).read(CLUSTERED_REQUESTS)
        requests = requests.join(assignments.select(REQUEST_ID, "cluster"), REQUEST_ID)

    null_key = lit(None).cast("string")
    panels = {
        "total": {"value_a": null_key, "value_b": null_key, "banded": lit(True)},
        "month": {
            "value_a": date_format(REQUESTED_ON, "yyyy-MM"),
            "value_b": null_key,
            "banded": lit(True),
        },
        **segmentations(),
    }
    selections = array_compact(
        array(*(when(spec.selects(), name) for name, spec in filters.items()))
    )
    approved_count = count_if(is_approved())
    decision = col(DECISION)
    return (
        requests.withColumn("selection", explode(selections))
        .select("selection", decision, explode_variants("panel", panels))
        .where("banded")
        .groupBy(
            "selection",
            "panel",
            col("value_a").alias("key1"),
            col("value_b").alias("key2"),
        )
        .agg(
            count("*").alias("requests"),
            approved_count.alias("approved"),
            count_if(decision == 0).alias("rejected"),
            count_if(decision.isNull()).alias("pending"),
            percent(approved_count, count(decision), 0).alias("approval_pct"),
        )
    )
