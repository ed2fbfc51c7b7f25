"""Loading, validation, imputation and encoding of credit requests."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    date_format,
    lit,
    transform,
    when,
)

from tallyforge.functions.arithmetic import as_indicator, present, recode
from tallyforge.functions.text import zero_padded
from tallyforge.operators.learning.features import (
    approximate_medians,
    category_levels,
    column_moments,
    feature_columns,
    standardised_features,
)
from tallyforge.operators.learning.training import is_test_row
from tallyforge.operators.ordering import with_row_number
from tallyforge.operators.quality import count_failures, is_missing, profile_table
from tallyforge.operators.shaping import explode_variants
from tallyforge.operators.statistics import correlation_matrix
from tallyforge.plans.credit.requests import (
    CATEGORIES,
    DEBT,
    DECISION,
    DEPENDANTS,
    HIGHEST_SCORE,
    INCOME,
    LOWEST_SCORE,
    MEASURES,
    NUMERIC_COLUMNS,
    REQUEST_ID,
    REQUESTED_ON,
    SCORE,
    read_requests,
    status_label,
)
from tallyforge.sources.csv_files import read_with_inferred_types
from tallyforge.sources.warehouse import Warehouse

# Per categorical column: (value-to-code mapping, default code for any other value).
CATEGORY_CODES = {
    "historial_pagos": ({"Bueno": 2, "Regular": 1}, 0),
    "estado_civil": ({"Casado": 0, "Soltero": 1, "Viudo": 2}, 3),
    "tipo_empleo": ({"Fijo": 0, "Autonomo": 1, "Desempleado": 2}, 3),
}
VALID_RANGES = {
    "edad": (18, 80),
    SCORE: (LOWEST_SCORE, HIGHEST_SCORE),
    DECISION: (0, 1),
}

log = logging.getLogger(__name__)


def reload_from_csv(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the `solicitudes` table from a directory of CSV files, inferring the schema from the data.

    Returns one row per column with its inferred type and its non-null count in the stored table. A missing or
    empty export fails and leaves the table unchanged.
    """
    export = read_with_inferred_types(spark, export_dir)
    stored = Warehouse(spark, warehouse_dir).replace("solicitudes", export.rows)
    log.info("%d credit requests loaded", stored.count())
    counts = stored.agg(
        count("*").alias("rows"), array(*map(count, stored.columns)).alias("values")
    )
    column_stats = {
        name: {
            "position": lit(index + 1),
            "detected_type": lit(inferred_type),
            "total_rows": col("rows"),
            "filled": col("values")[index],
        }
        for index, (name, inferred_type) in enumerate(export.types.items())
    }
    return counts.select(explode_variants("column_name", column_stats))


def preprocess(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish `processed_requests`: all request columns, plus status, zero-filled amounts and category codes."""
    amount_columns = [INCOME, DEBT, SCORE]
    encoded = {
        f"{name}_encoded": recode(name, *encoding)
        for name, encoding in CATEGORY_CODES.items()
    }
    processed = (
        read_requests(spark, data_dir)
        .fillna(0, amount_columns)
        .withColumns({"estado_solicitud": status_label(), **encoded})
    )
    stored = Warehouse(spark, warehouse_dir).replace("processed_requests", processed)
    return stored.select(REQUEST_ID, "estado_solicitud", *amount_columns, *encoded)


def daily_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each dated request a code such as RA-2025013107, with a sequence number that resets daily."""
    requests = read_requests(spark, data_dir).select(REQUEST_ID, REQUESTED_ON)
    return with_row_number(requests, "number", [REQUEST_ID], by=[REQUESTED_ON]).select(
        REQUEST_ID,
        when(col(REQUESTED_ON).isNotNull(), col("number")).alias("day_number"),
        concat(
            lit("RA-"), date_format(REQUESTED_ON, "yyyyMMdd"), zero_padded("number", 2)
        ).alias("code"),
    )


def missing_input_checks(requests: DataFrame) -> dict[tuple[str, str], Column]:
    """Build missing-value checks for the credit model inputs, in the format `count_failures` expects."""
    return {
        ("missing", name): is_missing(requests, name)
        for name in (*NUMERIC_COLUMNS, *CATEGORIES)
    }


def data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and out-of-domain values in the credit model inputs."""
    requests = read_requests(spark, data_dir)
    checks = missing_input_checks(requests)
    checks |= {
        ("domain", name): ~col(name).between(*bounds)
        for name, bounds in VALID_RANGES.items()
    }
    checks |= {
        ("domain", name): ~col(name).isin(*values)
        for name, values in CATEGORIES.items()
    }
    return count_failures(requests, checks)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the request columns: moments, quartiles, distinct counts and most frequent values."""
    return profile_table(
        read_requests(spark, data_dir),
        NUMERIC_COLUMNS,
        ["cedula_ciudadania", "apellido", *CATEGORIES],
    )


def request_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns and the decision, to identify redundant features."""
    return correlation_matrix(
        read_requests(spark, data_dir), [*NUMERIC_COLUMNS, DECISION]
    )


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute measures with the column median and dependants with 0, and count the missing values per row."""
    requests = read_requests(spark, data_dir)
    medians = approximate_medians(requests, MEASURES)
    return requests.select(
        REQUEST_ID,
        *(
            coalesce(present(name), lit(median)).alias(name)
            for name, median in medians.items()
        ),
        coalesce(DEPENDANTS, lit(0)).alias(DEPENDANTS),
        sum(is_missing(requests, name).cast("int") for name in NUMERIC_COLUMNS).alias(
            "missing"
        ),
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split requests into train and test sets, then scale and one-hot encode them, fitting on training rows only."""
    requests = read_requests(spark, data_dir).withColumn(
        "is_test", is_test_row(REQUEST_ID)
    )
    train_df = requests.where(~col("is_test"))
    scaled = feature_columns(standardised_features(column_moments(train_df, MEASURES)))
    levels = category_levels(train_df, list(CATEGORIES), drop_first=True)

    def one_hot_encode(name: str) -> Column:
        return transform(
            lit(levels[name]).cast("array<string>"),
            lambda level: as_indicator(level == col(name)),
        )

    return requests.select(
        REQUEST_ID,
        "is_test",
        array(*scaled.values()).alias("scaled"),
        concat(*map(one_hot_encode, levels)).alias("indicators"),
    )
