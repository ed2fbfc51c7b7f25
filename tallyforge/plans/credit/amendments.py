"""Validate back-office amendments to individual credit requests and apply them as one batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, max_by, struct, when

from tallyforge.functions.arithmetic import case_when, null_as_false
from tallyforge.plans.credit.requests import (
    DEBT,
    DECISION,
    INCOME,
    REQUEST_ID,
    REQUESTED_ON,
    read_requests,
)
from tallyforge.sources.schemas import TABLES, conform_to_schema
from tallyforge.sources.tables import read_table
from tallyforge.sources.warehouse import Warehouse

AMENDMENT_SCHEMA = TABLES["credit_amendments"]
AMENDABLE_COLUMNS = (REQUESTED_ON, INCOME, DEBT, DECISION)


def _typed_value(column: str) -> Column:
    value = col("new_value").try_cast(TABLES["solicitudes"][column])
    return when(value.isin(0, 1), value) if column == DECISION else value


def _rejection_reason() -> Column:
    action = col("action")
    column = col("column_name")
    is_valid_value = case_when(
        (column == name, _typed_value(name).isNotNull()) for name in AMENDABLE_COLUMNS
    )
    return case_when(
        [
            (col("amendment_id").isNull() | col(REQUEST_ID).isNull(), "missing id"),
            (action == "delete", None),
            (~null_as_false(action == "update"), "unknown action"),
            (is_valid_value.isNull(), "column may not be changed"),
            (
                ~is_valid_value & col("new_value").isNotNull(),
                "value does not fit the column",
            ),
        ]
    )


def amend_requests(
    warehouse: Warehouse, requests: DataFrame, amendments: DataFrame
) -> DataFrame:
    """Apply field-level updates and row deletes to `requests`, and overwrite the `solicitudes` table.

    If a field has several updates, the one with the highest `amendment_id` is applied; a null `new_value` sets the
    field to null. Deletes take precedence over updates, and amendments to unknown requests are ignored. Invalid
    amendments are written to `refused_amendments` with their `reason`. Applying a batch is idempotent.
    """
    validated = conform_to_schema(
        amendments, AMENDMENT_SCHEMA, "the amendments"
    ).withColumn("reason", _rejection_reason())
    warehouse.replace("refused_amendments", validated.where(col("reason").isNotNull()))

    def get_latest_update(column: str) -> Column:
        sort_key = when(col("column_name") == column, col("amendment_id"))
        return max_by(struct(_typed_value(column).alias("value")), sort_key).alias(
            f"new_{column}"
        )

    def apply_update(column: str) -> Column:
        update = col(f"new_{column}")
        return when(update.isNull(), col(column)).otherwise(update["value"])

    patches = (
        validated.where(col("reason").isNull())
        .groupBy(REQUEST_ID)
        .agg(
            bool_or(col("action") == "delete").alias("deleted"),
            *map(get_latest_update, AMENDABLE_COLUMNS),
        )
    )
    non_deleted = requests.join(patches, REQUEST_ID, "left").where(
        ~null_as_false(col("deleted"))
    )
    patched = non_deleted.withColumns(
        {column: apply_update(column) for column in AMENDABLE_COLUMNS}
    )
    return warehouse.replace("solicitudes", patched.select(*requests.columns))


def apply_amendments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply back-office updates and deletes to the requests, and publish the rejected amendments."""
    amendments = read_table(spark, data_dir, "credit_amendments")
    return amend_requests(
        Warehouse(spark, warehouse_dir), read_requests(spark, data_dir), amendments
    )
