"""Change data capture (CDC) helpers for the waste register's change log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from tallyforge.functions.arithmetic import null_as_false
from tallyforge.functions.text import zero_padded
from tallyforge.operators.keys import last_by_key

RECORD_ID = "registro_id"
CHANGE_ORDER = ("changed_at", "change_id")
RECORD_COLUMNS = (
    "fecha_registro",
    "ciudad",
    "establecimiento",
    "residuo",
    "tipo_residuo",
    "gestor",
    "descripcion",
    "cantidad",
    "certificado",
)


def format_record_code(number: Column) -> Column:
    """Format a record's sequence number as its `codigo`, e.g. GR-00000042."""
    return concat(lit("GR-"), zero_padded(number, 8)).alias("codigo")


def is_delete() -> Column:
    """Return whether a change is a delete."""
    return col("change_type") == "delete"


def is_valid() -> Column:
    """Return whether a change is valid: a delete, or an insert or update with a positive weight."""
    return null_as_false(
        is_delete()
        | (col("change_type").isin("insert", "update") & (col("cantidad") > 0))
    )


def get_latest_changes(changes_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each record's latest valid change by event time, not arrival order, with the given record columns."""
    valid_df = changes_df.where(is_valid()).select(
        RECORD_ID, *CHANGE_ORDER, "change_type", *columns
    )
    return last_by_key(valid_df, [RECORD_ID], CHANGE_ORDER)


def get_active_records(changes_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ID and given columns of records whose latest valid change is not a delete."""
    return (
        get_latest_changes(changes_df, columns)
        .where(~is_delete())
        .select(RECORD_ID, *columns)
    )
