"""Exploratory analysis of case handling data: correlations, normality, principal components and outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from tallyforge.operators.learning.components import PCAResult, principal_components
from tallyforge.operators.learning.features import passthrough_features
from tallyforge.operators.learning.outliers import fit_robust_ellipsoid
from tallyforge.operators.quantiles import QUARTILES, column_quantiles, iqr_outlier_sign
from tallyforge.operators.shaping import drop_null_rows
from tallyforge.operators.statistics import anderson_darling, correlation_matrix
from tallyforge.plans.contact.cases import (
    CASE_ID,
    RESOLUTION_MINUTES,
    RATING,
    read_cases,
)
from tallyforge.runtime import run_concurrently, materialize
from tallyforge.sources.warehouse import Warehouse

MEASURES = (
    RESOLUTION_MINUTES,
    RATING,
    "aht",
    "talk_time",
    "hold_time",
    "wrap_up_time",
    "total_groups",
)
OUTCOMES = ("resolved_in_sla", "first_touch_resolution")
LEVELS = {"channel": ("chatbot", "email", "phone")} | dict.fromkeys(
    OUTCOMES, ("0", "1")
)
OUTLIER_QUANTILE = 0.9


def _read_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    # Skip `total_groups`: it is never null, and filtering on it would split every group history twice.
    return drop_null_rows(
        read_cases(spark, data_dir),
        *(name for name in MEASURES if name != "total_groups"),
    )


def _components(cases: DataFrame, num_components: int) -> PCAResult:
    return principal_components(
        cases,
        passthrough_features(MEASURES),
        LEVELS,
        num_components,
        RESOLUTION_MINUTES,
    )


def compute_correlations(cases: DataFrame) -> DataFrame:
    """Compute pairwise correlations across the outcome and measure columns of the given cases."""
    return correlation_matrix(cases, [*OUTCOMES, *MEASURES])


def case_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between case measures and rank the drivers of customer rating by absolute correlation."""
    matrix = compute_correlations(read_cases(spark, data_dir))
    rank_window = Window.partitionBy("variable_a").orderBy(
        F.round(F.abs("correlation"), 12).desc(), "variable_b"
    )
    is_rating_driver = (col("variable_a") == RATING) & col("correlation").isNotNull()
    return matrix.withColumn(
        "driver_rank", when(is_rating_driver, row_number().over(rank_window))
    )


def case_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each case measure for normality and recommend robust outlier detection if fewer than half pass."""
    results = anderson_darling(_read_complete_cases(spark, data_dir), MEASURES)
    global_window = Window.partitionBy()
    normal_fraction = avg(col("is_normal").cast("int")).over(global_window)
    outlier_method = when(normal_fraction < 0.5, "robust").otherwise("gaussian")
    return results.withColumnRenamed("observations", "cases").withColumn(
        "route", outlier_method
    )


def case_components(spark: SparkSession, data_dir: str, *, count: int = 3) -> DataFrame:
    """Return the PCA loadings of case handling data, flagging the dominant variable of each component."""
    loadings = _components(_read_complete_cases(spark, data_dir), count).table(spark)
    return loadings.withColumn("dominant", col("strength_rank") == 1).drop(
        "strength_rank"
    )


def case_outliers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Detect outlier cases on the first two principal components, using robust distance and IQR fences.

    The outliers are exported as CSV to `distance_outliers` and `fence_outliers`. The `outlier_ratings` table
    records how many each method found, and how many of those were rated below 3.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    cases = _read_complete_cases(spark, data_dir)
    score_cols = ["pc1", "pc2"]
    scores = materialize(
        _components(cases, len(score_cols)).scored.select(CASE_ID, RATING, *score_cols)
    )
    scores = scores.withColumn(
        "distance", fit_robust_ellipsoid(scores, score_cols).squared_distance()
    )

    quantiles = column_quantiles(
        scores, [*score_cols, "distance"], QUARTILES | {"cut": OUTLIER_QUANTILE}
    )
    signs = [
        iqr_outlier_sign(name, lit(quantiles[name]["q1"]), lit(quantiles[name]["q3"]))
        for name in score_cols
    ]
    fence = when(greatest(*signs) > 0, "Superior").when(least(*signs) < 0, "Inferior")
    flagged_df = scores.withColumns(
        {"is_outlier": col("distance") > quantiles["distance"]["cut"], "fence": fence}
    )

    conditions = {
        "distance_outliers": col("is_outlier"),
        "fence_outliers": col("fence").isNotNull(),
    }
    counts = [count_if(cond).alias(name) for name, cond in conditions.items()]
    counts += [
        count_if(cond & (col(RATING) < 3)).alias(f"{name}_rated_low")
        for name, cond in conditions.items()
    ]
    run_concurrently(
        spark,
        [
            lambda: warehouse.export_csv(
                "distance_outliers", flagged_df.where(conditions["distance_outliers"])
            ),
            lambda: warehouse.export_csv(
                "fence_outliers", flagged_df.where(conditions["fence_outliers"])
            ),
            lambda: warehouse.replace("outlier_ratings", flagged_df.agg(*counts)),
        ],
    )
    return flagged_df.drop(RATING)
