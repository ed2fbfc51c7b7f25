"""Ingest training plans from landing files and compute completion rates."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from tallyforge.functions.parsing import parse_date, parse_id, cast_if_matches
from tallyforge.operators.keys import first_by_key
from tallyforge.plans.intake.feeds import TRAINING
from tallyforge.runtime import run_concurrently, materialize
from tallyforge.sources.keyed_table import insert_if_absent
from tallyforge.sources.landing import (
    ARRIVAL_ORDER,
    parse_feed_records,
    rejection_reason,
    find_invalid_files,
)
from tallyforge.sources.tables import read_table
from tallyforge.sources.warehouse import Warehouse

STATUSES = ("Completed", "Scheduled")
PLAN_YEARS = ("2024", "2025")

log = logging.getLogger(__name__)


def parse_training_records(files: DataFrame) -> DataFrame:
    """Parse the training files into typed records, with a rejection `reason` for each invalid one."""
    typed_columns = {
        "training_id": parse_id("training_id"),
        "employee_id": parse_id("employee_id"),
        "course_name": col("course_name"),
        "status": cast_if_matches("status", "|".join(STATUSES), "string"),
        "training_date": parse_date("training_date"),
        "plan_year": cast_if_matches("plan_year", "|".join(PLAN_YEARS), "int"),
        "duration_hours": cast_if_matches(
            "duration_hours", r"\d{1,3}(?:\.\d)?", "decimal(4,1)"
        ),
    }
    reason = rejection_reason(
        {name: value.isNotNull() for name, value in typed_columns.items()}
    )
    return parse_feed_records(files, TRAINING).withColumns(
        {**typed_columns, "reason": reason}
    )


def get_planned_courses(records: DataFrame) -> DataFrame:
    """Deduplicate valid records by training ID, keeping the first to arrive."""
    valid_records = records.where(col("reason").isNull()).select(
        *TRAINING.columns, *ARRIVAL_ORDER
    )
    return first_by_key(valid_records, ["training_id"], ARRIVAL_ORDER).select(
        *TRAINING.columns
    )


def ingest_training(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert valid records with new training IDs into `training` and return the full table.

    Invalid records are written to `invalid_training_records` with their source file and rejection reason.
    Files with missing columns are listed in `unfit_training_files`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    files = read_table(spark, data_dir, "landing_files")
    is_invalid = col("reason").isNotNull()
    records = materialize(
        parse_training_records(files).withColumn(
            "record", when(is_invalid, col("record"))
        )
    )
    invalid_records = records.where(is_invalid).select(
        "path", "line", "record", "reason"
    )
    inserted, *_ = run_concurrently(
        spark,
        [
            lambda: insert_if_absent(
                warehouse, "training", get_planned_courses(records), "training_id"
            ),
            lambda: warehouse.replace("invalid_training_records", invalid_records),
            lambda: warehouse.replace(
                "unfit_training_files", find_invalid_files(files, TRAINING)
            ),
        ],
    )
    log.info("%d new training records", inserted.count())
    return warehouse.read("training", inserted.schema)


def training_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of planned courses completed per employee and plan year."""
    courses = get_planned_courses(
        parse_training_records(read_table(spark, data_dir, "landing_files"))
    )
    total = count("*")
    completed = count_if(col("status") == "Completed")
    return courses.groupBy("employee_id", "plan_year").agg(
        total.alias("total_courses"),
        completed.alias("completed_courses"),
        ((100 * completed).cast("decimal(20,0)") / total)
        .cast("decimal(5,2)")
        .alias("completion_pct"),
    )
