"""Maintain the waste register: merge changes, archive deleted records and normalize active ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, nullif, struct, trim, when

from tallyforge.functions.arithmetic import case_when
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import with_row_number
from tallyforge.operators.shaping import union_by_name
from tallyforge.plans.waste.changes import (
    CHANGE_ORDER,
    RECORD_COLUMNS,
    RECORD_ID,
    is_delete,
    is_valid,
    get_active_records,
    format_record_code,
)
from tallyforge.runtime import run_concurrently, materialize
from tallyforge.sources.keyed_table import KeyedTable, insert_if_absent
from tallyforge.sources.tables import read_table
from tallyforge.sources.warehouse import Warehouse

NAME_FIELDS = ("ciudad", "establecimiento", "residuo", "gestor")


def build_record_states(history_df: DataFrame) -> DataFrame:
    """Return each record's latest upserted values, its `versions` count, and `deleted_at` if it was later deleted.

    `history_df` must contain all valid changes for its records, without duplicates.
    """
    change_order = struct(*CHANGE_ORDER)
    latest_upsert = max_by(
        struct(*RECORD_COLUMNS, change_order.alias("set_at")), change_order
    ).alias("last")
    latest_df = (
        history_df.where(~is_delete())
        .groupBy(RECORD_ID)
        .agg(latest_upsert, count("*").alias("versions"))
    )
    records_df = materialize(latest_df.select(RECORD_ID, "last.*", "versions"))
    deletes_df = history_df.where(is_delete()).select(RECORD_ID, *CHANGE_ORDER)
    deletion_times_df = (
        lookup_join(
            deletes_df,
            records_df.select(RECORD_ID, "set_at"),
            RECORD_ID,
            spread_by="change_id",
            how="inner",
        )
        .where(change_order > col("set_at"))
        .groupBy(RECORD_ID)
        .agg(F.min("changed_at").alias("deleted_at"))
    )
    return records_df.join(deletion_times_df, RECORD_ID, "left").select(
        RECORD_ID,
        when(col("deleted_at").isNull(), "live").otherwise("archived").alias("state"),
        *RECORD_COLUMNS,
        "versions",
        col("set_at.changed_at").alias("updated_at"),
        "deleted_at",
    )


def merge_changes(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    """Merge a batch of changes into `waste_register` and `waste_archive`, and return their union.

    Only records with changes not yet in `waste_journal` are rebuilt, each from its full history. The journal
    is written last, so batches may overlap, arrive out of order, or be replayed after a failure. Invalid
    changes are quarantined in `invalid_waste_changes`.
    """
    journal_df = warehouse.read("waste_journal", batch_df.schema)
    changes_df = batch_df.distinct()
    new_changes_df, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: materialize(
                changes_df.where(is_valid()).join(journal_df, "change_id", "left_anti")
            ),
            lambda: insert_if_absent(
                warehouse,
                "invalid_waste_changes",
                changes_df.where(~is_valid()),
                "change_id",
            ),
        ],
    )
    changed_ids_df = materialize(new_changes_df.select(RECORD_ID).distinct())
    history_df = lookup_join(
        journal_df, changed_ids_df, RECORD_ID, spread_by="change_id", how="left_semi"
    )
    states_df = materialize(build_record_states(history_df.unionByName(new_changes_df)))
    active_df, deleted_df = (
        states_df.where(col("state") == state) for state in ("live", "archived")
    )

    register = KeyedTable(warehouse, "waste_register", RECORD_ID, states_df.schema)
    archive = KeyedTable(warehouse, "waste_archive", RECORD_ID, states_df.schema)
    reactivated_df = archive.rows_for(active_df)
    # This write order ensures a record is always present in at least one of the two tables.
    archive.merge(deleted_df)
    register.merge(active_df, deletes=deleted_df)
    if not reactivated_df.isEmpty():
        archive.merge(deleted_df.limit(0), deletes=reactivated_df)
    warehouse.append("waste_journal", new_changes_df)
    return register.read().unionByName(archive.read())


def merge_register(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the change log to the waste register, keeping deleted records in an archive."""
    return merge_changes(
        Warehouse(spark, warehouse_dir), read_table(spark, data_dir, "waste_changes")
    )


def normalize_register(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign gapless codes to active records and replace their name fields with lookup IDs.

    Publishes `waste_records` and one `waste_<field>` lookup table per name field. Records with a missing name get
    no code and are written to `rejected_waste_records` with the first field that failed validation.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    active_df = get_active_records(
        read_table(spark, data_dir, "waste_changes"), NAME_FIELDS
    )
    cleaned_df = active_df.withColumns(
        {field: nullif(trim(field), lit("")) for field in NAME_FIELDS}
    )
    failing_field = case_when((col(field).isNull(), field) for field in NAME_FIELDS)
    validated_df = materialize(cleaned_df.withColumn("failing_field", failing_field))
    accepted_df = validated_df.where(col("failing_field").isNull()).drop(
        "failing_field"
    )

    names_df = accepted_df.unpivot([], list(NAME_FIELDS), "field", "name").distinct()
    ids_df, numbered_df, rejected_df = run_concurrently(
        spark,
        [
            lambda: materialize(
                with_row_number(names_df, "id", ["name"], by=["field"])
            ),
            lambda: with_row_number(accepted_df, "number", [RECORD_ID]),
            lambda: warehouse.replace(
                "rejected_waste_records",
                validated_df.where(col("failing_field").isNotNull()),
            ),
        ],
    )

    def publish_lookup(field: str) -> DataFrame:
        df = ids_df.where(col("field") == field).select(
            col("id").alias(f"{field}_id"), col("name").alias(field)
        )
        return warehouse.replace(f"waste_{field}", df)

    for field, lookup_df in zip(
        NAME_FIELDS,
        run_concurrently(spark, [partial(publish_lookup, f) for f in NAME_FIELDS]),
    ):
        numbered_df = lookup_join(numbered_df, lookup_df, field, spread_by=RECORD_ID)
    code = format_record_code(col("number"))
    records_df = warehouse.replace(
        "waste_records",
        numbered_df.select(RECORD_ID, code, *(f"{f}_id" for f in NAME_FIELDS)),
    )
    combined_df = union_by_name([records_df, rejected_df.select(RECORD_ID)])
    return combined_df.select(
        RECORD_ID, col("codigo").isNotNull().alias("accepted"), *records_df.columns[1:]
    )
