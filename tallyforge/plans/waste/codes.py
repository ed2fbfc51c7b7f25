"""Permanent codes for waste records: once assigned, a code is never changed or reused."""

import logging
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallyforge.operators.ordering import with_row_number
from tallyforge.plans.waste.changes import (
    CHANGE_ORDER,
    RECORD_ID,
    is_delete,
    is_valid,
    get_latest_changes,
    format_record_code,
)
from tallyforge.sources.tables import read_table
from tallyforge.sources.warehouse import Warehouse

CODES_TABLE = "waste_codes"
BACKLOG_END = date(2025, 1, 1)

_CODES_SCHEMA = f"{RECORD_ID} bigint, number bigint, codigo string, delivery int"

log = logging.getLogger(__name__)


def assign_record_codes(
    warehouse: Warehouse, changes_df: DataFrame, delivery_id: int
) -> DataFrame:
    """Append codes for a delivery's new records, ordered by their first valid upsert, and return all codes.

    The sequence continues from the highest stored number. The append is atomic, so a failed or replayed
    delivery causes no gaps or duplicates.
    """
    existing_df = warehouse.read(CODES_TABLE, _CODES_SCHEMA)
    max_number = existing_df.agg(F.max("number")).first()[0] or 0
    upserts_df = changes_df.where(is_valid() & ~is_delete())
    earliest_df = upserts_df.groupBy(RECORD_ID).agg(
        F.min(struct(*CHANGE_ORDER)).alias("first_change")
    )
    new_df = with_row_number(
        earliest_df.join(existing_df, RECORD_ID, "left_anti"),
        "place",
        ["first_change", RECORD_ID],
    )
    number = col("place") + max_number
    columns = (
        number.alias("number"),
        format_record_code(number),
        lit(delivery_id).alias("delivery"),
    )
    inserted_count = warehouse.append(
        CODES_TABLE, new_df.select(RECORD_ID, *columns)
    ).count()
    log.info(
        "delivery %d: %d new codes, %d records stored",
        delivery_id,
        inserted_count,
        max_number + inserted_count,
    )
    return warehouse.read(CODES_TABLE, _CODES_SCHEMA)


def issue_codes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    backlog_end: date = BACKLOG_END,
) -> DataFrame:
    """Assign each new record a permanent code in `waste_codes`, and return the codes with their live/archived state.

    Changes before `backlog_end` (midnight UTC) are processed as delivery 1, then the full log as delivery 2.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    changes_df = read_table(spark, data_dir, "waste_changes")
    assign_record_codes(
        warehouse,
        changes_df.where(
            col("changed_at") < datetime.combine(backlog_end, time(), UTC)
        ),
        1,
    )
    state = when(is_delete(), "archived").otherwise("live").alias("state")
    codes_df = assign_record_codes(warehouse, changes_df, 2).join(
        get_latest_changes(changes_df, []), RECORD_ID
    )
    return codes_df.select(RECORD_ID, "codigo", "delivery", state)
