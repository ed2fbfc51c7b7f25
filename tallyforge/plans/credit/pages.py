"""Paginate credit requests for a front end."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    desc,
    from_json,
    inline,
    sort_array,
    struct,
    to_json,
)

from tallyforge.functions.arithmetic import present
from tallyforge.operators.ordering import paginate
from tallyforge.operators.shaping import ALL, apply_filters
from tallyforge.plans.credit.requests import (
    DECISION,
    INCOME,
    REQUEST_ID,
    REQUESTED_ON,
    read_requests,
)
from tallyforge.sources.schemas import TABLES, to_ddl

DISPLAY_COLUMNS = (
    REQUESTED_ON,
    "cedula_ciudadania",
    "nombre",
    "apellido",
    INCOME,
    DECISION,
)
PAGE_ITEM_SCHEMA = {"position": "bigint"} | {
    name: TABLES["solicitudes"][name] for name in (REQUEST_ID, *DISPLAY_COLUMNS)
}


def pages_as_json(
    requests: DataFrame, pages: Sequence[int], page_size: int
) -> DataFrame:
    """Return one row per non-empty requested `page`; `body` is a JSON array of its requests by descending ID."""
    display_df = requests.select(REQUEST_ID, *DISPLAY_COLUMNS).withColumn(
        INCOME, present(INCOME)
    )
    items = sort_array(collect_list(struct(*PAGE_ITEM_SCHEMA)))
    return (
        paginate(display_df, [desc(REQUEST_ID)], pages, page_size)
        .groupBy("page")
        .agg(to_json(items).alias("body"))
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse the output of `pages_as_json` into typed rows."""
    items = from_json(
        "body", f"array<struct<{to_ddl(PAGE_ITEM_SCHEMA)}>>", {"mode": "FAILFAST"}
    )
    return pages.select("page", inline(items)).select(
        REQUEST_ID, "page", "position", *DISPLAY_COLUMNS
    )


def request_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    pages: Sequence[int] = (1, 3),
    page_size: int = 500,
    first_day: date | None = date(2022, 7, 1),
    last_day: date | None = date(2025, 5, 31),
    employment: str = "Fijo",
    civil_status: str = ALL,
    payment_history: str = ALL,
) -> DataFrame:
    """Serialize the given pages of filtered requests to JSON, then parse them back into rows as a client would."""
    filters = {
        "tipo_empleo": employment,
        "estado_civil": civil_status,
        "historial_pagos": payment_history,
    }
    filtered = apply_filters(
        read_requests(spark, data_dir), filters, REQUESTED_ON, first_day, last_day
    )
    return parse_pages(pages_as_json(filtered, pages, page_size))
