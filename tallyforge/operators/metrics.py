"""Model evaluation metrics, computed as aggregations without collecting predictions to the driver."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from tallyforge.functions import ColumnLike, as_column
from tallyforge.functions.arithmetic import (
    as_double,
    null_as_false,
    ratio,
    has_multiple_values,
)
from tallyforge.operators.ordering import with_running_totals


def confusion_counts(actual: Column, predicted: Column) -> list[Column]:
    """Build the `tp`, `fp`, `fn` and `tn` aggregates for two boolean columns, treating null as false."""
    actual = null_as_false(actual)
    predicted = null_as_false(predicted)
    return [
        count_if(actual & predicted).alias("tp"),
        count_if(~actual & predicted).alias("fp"),
        count_if(actual & ~predicted).alias("fn"),
        count_if(~actual & ~predicted).alias("tn"),
    ]


def with_confusion_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall, specificity, negative predictive value and F1; 0 where undefined."""
    tp, fp, fn, tn = (col(name) for name in ("tp", "fp", "fn", "tn"))
    return counts.withColumns(
        {
            "accuracy": ratio(tp + tn, tp + fp + fn + tn, 0),
            "precision": ratio(tp, tp + fp, 0),
            "recall": ratio(tp, tp + fn, 0),
            "specificity": ratio(tn, tn + fp, 0),
            "npv": ratio(tn, tn + fn, 0),
            "f1": ratio(2 * tp, 2 * tp + fp + fn, 0),
        }
    )


def confusion_metrics(df: DataFrame, actual: Column, predicted: Column) -> DataFrame:
    """Return a single row with the four confusion counts and their rates."""
    return with_confusion_rates(df.agg(*confusion_counts(actual, predicted)))


def confusion_at_thresholds(
    df: DataFrame, actual: Column, score: Column, thresholds: Sequence[float]
) -> DataFrame:
    """Compute counts and rates for `score >= threshold` in one pass, one row per threshold with a 0-based `step`."""
    count_structs = [
        struct(lit(step).alias("step"), *confusion_counts(actual, score >= threshold))
        for step, threshold in enumerate(thresholds)
    ]
    return with_confusion_rates(
        df.agg(array(*count_structs).alias("rows")).select(inline("rows"))
    )


def confusion_curve(
    df: DataFrame, actual: Column, score: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion counts for `score >= threshold` at every distinct score, without binning.

    `area` is the threshold's contribution to the area under the ROC curve, with ties counted as half. It is null
    if the group is missing either class.
    """
    counts = df.groupBy(*by, as_column(score).alias("threshold")).agg(
        count_if(actual).alias("positives"), count_if(~actual).alias("negatives")
    )
    cumulative_df = with_running_totals(
        counts, ["positives", "negatives"], [desc("threshold")], by
    )
    tp = col("positives_running")
    fp = col("negatives_running")
    concordant_pairs = col("negatives") * (tp - col("positives") / 2)
    return cumulative_df.select(
        *by,
        "threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        (col("positives_total") - tp).alias("fn"),
        (col("negatives_total") - fp).alias("tn"),
        ratio(
            concordant_pairs, as_double("positives_total") * col("negatives_total")
        ).alias("area"),
    )


def classifier_metrics(
    df: DataFrame, actual: Column, score: ColumnLike, predicted: Column
) -> DataFrame:
    """Return a single row with the confusion counts, their rates and the exact ROC AUC as `auc`."""
    auc = confusion_curve(df, actual, score).agg(F.sum("area")).scalar()
    return confusion_metrics(df, actual, predicted).withColumn("auc", auc)


def multiclass_confusion_matrix(
    df: DataFrame, actual: str, predicted: str
) -> DataFrame:
    """Count `rows` per actual and predicted class, and add the overall `accuracy` to each result row."""
    accuracy = df.agg(avg((col(actual) == col(predicted)).cast("int"))).scalar()
    return (
        df.groupBy(actual, predicted)
        .agg(count("*").alias("rows"))
        .withColumn("accuracy", accuracy)
    )


def regression_metrics(actual: ColumnLike, predicted: ColumnLike) -> dict[str, Column]:
    """Build the `rmse`, `mae`, `smape` and `r2` aggregates, keyed by name. `r2` is null if `actual` is constant."""
    actual = as_column(actual)
    predicted = as_column(predicted)
    abs_error = F.abs(predicted - actual)
    metrics = {
        "rmse": sqrt(avg(abs_error * abs_error)),
        "mae": avg(abs_error),
        "smape": 100 * avg(ratio(2 * abs_error, F.abs(actual) + F.abs(predicted), 0)),
        "r2": when(
            has_multiple_values(actual),
            1 - ratio(avg(abs_error * abs_error), var_pop(actual)),
        ),
    }
    return {name: metric.alias(name) for name, metric in metrics.items()}
