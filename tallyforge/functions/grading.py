"""Business thresholds for grading model metrics as good, acceptable or poor."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from tallyforge.functions.arithmetic import recode

GOOD = "Bueno"
ACCEPTABLE = "Aceptable"
POOR = "Pobre"


def _grade(is_good: Column, is_acceptable: Column) -> Column:
    return when(is_good, GOOD).when(is_acceptable, ACCEPTABLE).otherwise(POOR)


def grade_points(grade: Column) -> Column:
    """Map a grade to a score of 3, 2 or 1 so that dashboards can average it."""
    return recode(grade, {GOOD: 3, ACCEPTABLE: 2}, otherwise=1)


def clustering_grade(silhouette: Column, davies_bouldin: Column) -> Column:
    """Grade cluster separation."""
    return _grade(
        (silhouette >= 0.5) & (davies_bouldin <= 1),
        (silhouette >= 0.3) & (davies_bouldin <= 1.5),
    )


def classifier_grade(recall: Column, f1: Column, auc: Column) -> Column:
    """Grade a classifier for which false negatives cost more than false positives."""
    return _grade(
        (recall > 0.85) & (f1 > 0.7) & (auc > 0.8),
        (recall >= 0.7) & (f1 >= 0.5) & (auc >= 0.6),
    )


def fit_grade(r2: Column, smape: Column) -> Column:
    """Grade a model's in-sample fit."""
    return _grade((r2 >= 0.8) & (smape < 20), (r2 >= 0.5) | (smape < 30))


def forecast_grade(
    mean: Column, mae: Column, rmse: Column, smape: Column, mase: Column
) -> Column:
    """Grade forecast errors relative to the series mean."""
    return _grade(
        (mae < 0.05 * mean) & (rmse < 0.1 * mean) & (smape < 10) & (mase < 0.8),
        (mae < 0.1 * mean) & (rmse < 0.2 * mean) & (smape < 20) & (mase < 1.2),
    )
