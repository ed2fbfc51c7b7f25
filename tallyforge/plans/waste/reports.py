"""Reports on active records in the waste register."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_format,
    desc,
    forall,
    get,
    isnotnull,
    lit,
    when,
)

from tallyforge.functions.arithmetic import as_double, ratio
from tallyforge.operators.ordering import with_running_totals
from tallyforge.operators.shaping import ALL, apply_filters, explode_variants
from tallyforge.plans.waste.changes import get_active_records
from tallyforge.sources.tables import read_table

KG_PER_TONNE = 1000
HAZARD_CLASSES = {
    "hazardous": "Residuo Peligroso",
    "non_hazardous": "Residuo No Peligroso",
    "special": "Residuo Especial",
}


def dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    city: str = ALL,
    site: str = ALL,
    waste_type: str = ALL,
) -> DataFrame:
    """Aggregate tonnage, certificate counts and hazard class percentages overall and by month, type, city and site/type.

    Filters apply to the current version of each record, not to earlier versions.
    """
    filters = {"ciudad": city, "establecimiento": site, "tipo_residuo": waste_type}
    columns = ("fecha_registro", *filters, "cantidad", "certificado")
    active_df = get_active_records(
        read_table(spark, data_dir, "waste_changes"), columns
    )
    filtered_df = apply_filters(
        active_df, filters, "fecha_registro", first_day, last_day
    )
    type_col = col("tipo_residuo")
    weight_col = col("cantidad")
    grouping_sets = {
        "total": [],
        "month": [date_format("fecha_registro", "yyyy-MM")],
        "type": [type_col],
        "city": [col("ciudad")],
        "site_type": [col("establecimiento"), type_col],
    }
    breakdowns = {
        name: {"keys": array(*keys).cast("array<string>")}
        for name, keys in grouping_sets.items()
    }
    class_weights = {
        name: when(type_col.rlike(f"(?i){label}"), weight_col)
        for name, label in HAZARD_CLASSES.items()
    }
    return (
        filtered_df.withColumns(class_weights)
        .select("*", explode_variants("breakdown", breakdowns))
        .where(forall("keys", isnotnull))
        .groupBy(
            "breakdown", get("keys", 0).alias("key1"), get("keys", 1).alias("key2")
        )
        .agg(
            count("*").alias("records"),
            count_if(col("certificado") == "Recibido").alias("received"),
            count_if(col("certificado") == "Pendiente").alias("pending"),
            (as_double(F.sum(weight_col)) / KG_PER_TONNE).alias("tonnes"),
            *(
                (100 * ratio(F.sum(name), F.sum(weight_col), 0)).alias(f"{name}_pct")
                for name in HAZARD_CLASSES
            ),
        )
    )


def pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank waste materials by total weight, with cumulative percentages for Pareto analysis."""
    active_df = get_active_records(
        read_table(spark, data_dir, "waste_changes"), ["residuo", "cantidad"]
    )
    weights_df = (
        active_df.where(col("residuo").isNotNull())
        .groupBy("residuo")
        .agg(F.sum("cantidad").alias("kg"), lit(1).alias("kinds"))
    )
    return with_running_totals(
        weights_df, ["kg", "kinds"], [desc("kg"), "residuo"]
    ).select(
        "residuo",
        col("kinds_running").alias("position"),
        (as_double("kg") / KG_PER_TONNE).alias("tonnes"),
        (100 * ratio("kg_running", "kg_total")).alias("cumulative_pct"),
    )
