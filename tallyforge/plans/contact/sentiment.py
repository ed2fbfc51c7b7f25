"""Sentiment analysis of customer comments using a lexicon and trained classifiers."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, lit, when

from tallyforge.functions.arithmetic import as_indicator, percent
from tallyforge.functions.text import (
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    compound_score,
    compound_sentiment,
    has_words,
    rating_sentiment,
    words,
)
from tallyforge.operators.learning.training import (
    is_test_row,
    positive_probability,
    stratified_split,
)
from tallyforge.operators.metrics import multiclass_confusion_matrix
from tallyforge.operators.series.forecasting import clip_forecasts, forecast_monthly
from tallyforge.operators.shaping import ALL, union_by_name
from tallyforge.operators.text.classifiers import (
    train_naive_bayes,
    train_polarity_model,
    train_tfidf_random_forest,
)
from tallyforge.plans.contact.cases import CASE_ID, RATING
from tallyforge.plans.contact.comments import COMMENT, issue_match, read_comments
from tallyforge.plans.contact.forecasts import FORECAST_MONTHS
from tallyforge.plans.contact.reports import CaseFilter, read_routed_cases
from tallyforge.runtime import run_concurrently, materialize, create_local_df
from tallyforge.sources.tables import validate_table_schemas
from tallyforge.sources.warehouse import Warehouse

MODEL_NAME = "sentiment_model"
VOCABULARY_SIZE = 200
SMOOTHING_GRID = (0.05, 0.1, 0.5, 1.0)
MIN_CONFIDENCE = 0.7


def _read_labelled_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    label = rating_sentiment("sentiment_rate").alias("label")
    return read_comments(spark, data_dir).select(CASE_ID, "month", COMMENT, label)


def weekly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score comments with a negation-aware lexicon and return the weekly sentiment distribution."""
    comments = read_comments(spark, data_dir).where(
        col("case_date").isNotNull() & has_words(COMMENT)
    )
    scored = comments.select("week_start", compound_score(COMMENT).alias("compound"))
    sentiment_counts = [
        count_if(compound_sentiment("compound") == label).alias(label.lower())
        for label in (POSITIVE, NEUTRAL, NEGATIVE)
    ]
    all_weeks_window = Window.partitionBy()
    return (
        scored.groupBy("week_start")
        .agg(count("*").alias("comments"), *sentiment_counts)
        .withColumn("positive_pct", percent("positive", "comments"))
        .withColumn("mean_weekly_pct", avg("positive_pct").over(all_weeks_window))
    )


def _has_tokens() -> Column:
    return col(COMMENT).rlike("[A-Za-z0-9]")


def _train_and_store(warehouse: Warehouse, cases: DataFrame) -> PipelineModel:
    train_df = cases.where(
        _has_tokens() & col("label").isNotNull() & ~is_test_row(CASE_ID)
    )
    model, accuracies = train_naive_bayes(
        train_df, CASE_ID, COMMENT, VOCABULARY_SIZE, SMOOTHING_GRID, fallback=NEUTRAL
    )
    tuning_results = create_local_df(
        warehouse.spark, accuracies.items(), "smoothing double, accuracy double"
    )
    warehouse.replace("sentiment_tuning", tuning_results)
    warehouse.save_model(MODEL_NAME, model)
    return model


def sentiment_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train naive Bayes on the hand-labelled comments, save it as `sentiment_model`, and classify every comment.

    Writes predictions to `comment_sentiment`, accuracy per smoothing value to `sentiment_tuning`, the test set
    confusion matrix to `sentiment_confusion`, and the sentiment distribution per issue to `sentiment_shares`,
    where rows with a null issue hold the overall distribution.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    comments = _read_labelled_cases(spark, data_dir).where(_has_tokens())
    comments = comments.withColumn("is_test", is_test_row(CASE_ID))
    model = _train_and_store(warehouse, comments)
    has_label = col("label").isNotNull()
    issue = issue_match()["category"].alias("issue")
    predictions = model.transform(comments).select(
        CASE_ID, "label", "is_test", "predicted", issue
    )
    saved_predictions = warehouse.replace("comment_sentiment", predictions)

    confusion_matrix = multiclass_confusion_matrix(
        saved_predictions.where(has_label & col("is_test")), "label", "predicted"
    )
    distribution = saved_predictions.groupingSets(
        [["predicted"], ["issue", "predicted"]], "issue", "predicted"
    ).count()
    distribution = distribution.withColumn(
        "share_pct", percent("count", F.sum("count").over(Window.partitionBy("issue")))
    )
    run_concurrently(
        spark,
        [
            lambda: warehouse.replace("sentiment_confusion", confusion_matrix),
            lambda: warehouse.replace("sentiment_shares", distribution),
        ],
    )
    return saved_predictions.drop("issue")


def followup_export(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    channel: str = ALL,
    group: str = ALL,
    issue: str = ALL,
) -> DataFrame:
    """Export cases whose comment the saved model classifies as neutral or negative to `followup_cases` as CSV.

    If no saved `sentiment_model` exists, one is first trained on the unfiltered cases.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    validate_table_schemas(spark, data_dir, "support_cases")
    model_exists = warehouse.exists(MODEL_NAME)
    model = (
        warehouse.load_model(MODEL_NAME)
        if model_exists
        else _train_and_store(warehouse, _read_labelled_cases(spark, data_dir))
    )
    cases = CaseFilter(first_day, last_day, channel, group, issue).apply(
        read_routed_cases(spark, data_dir)
    )
    non_positive_cases = model.transform(cases.where(_has_tokens())).where(
        col("predicted") != POSITIVE
    )
    export_columns = [
        CASE_ID,
        "rated_group",
        "channel",
        COMMENT,
        "predicted",
        RATING,
        "issue_classification",
    ]
    followups = materialize(
        non_positive_cases.select(
            *export_columns, issue_match()["category"].alias("predicted_issue")
        )
    )
    warehouse.export_csv("followup_cases", followups)
    return followups


def positive_trend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the monthly percentage of comments a random forest classifies as positive, with a five-month forecast.

    Comments without words get the placeholder token 'empty'. Writes the confusion matrix for a stratified
    20% test split to `positive_trend_confusion`.
    """
    terms = when(has_words(COMMENT), words(COMMENT)).otherwise(array(lit("empty")))
    cases = _read_labelled_cases(spark, data_dir)
    labelled = stratified_split(
        cases.where(col("label").isNotNull()), CASE_ID, "label"
    ).withColumn("terms", terms)
    model = train_tfidf_random_forest(
        labelled.where(~col("is_test")), CASE_ID, trees=50, fallback=NEUTRAL
    )

    positive_pct = percent(count_if(col("predicted") == POSITIVE), count("*"))
    predictions = model.transform(
        cases.where(col("month").isNotNull()).withColumn("terms", terms)
    )
    monthly = predictions.groupBy("month").agg(
        count("*").alias("comments"), positive_pct.alias("positive_pct")
    )
    confusion_matrix = multiclass_confusion_matrix(
        model.transform(labelled.where("is_test")), "label", "predicted"
    )
    warehouse = Warehouse(spark, warehouse_dir)
    history, _ = run_concurrently(
        spark,
        [
            lambda: materialize(monthly),
            lambda: warehouse.replace("positive_trend_confusion", confusion_matrix),
        ],
    )

    series = history.select(
        col("month").alias("period"), col("positive_pct").alias("value")
    )
    forecasts = clip_forecasts(
        forecast_monthly(series, [], FORECAST_MONTHS), 0.0, 100.0
    ).select(
        col("period").alias("month"),
        col("estimate").alias("positive_pct"),
        "lower",
        "upper",
    )
    trend = union_by_name([history, forecasts])
    return trend.select(
        "month", col("comments").isNull().alias("is_projection"), *trend.columns[1:]
    )


def comment_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a sentiment and signed confidence for each non-blank comment; confidence of 0.7 or less is neutral.

    Trains a logistic regression on all words of the positive and negative labelled comments, excluding `is_test` rows.
    """
    comments = _read_labelled_cases(spark, data_dir).where(
        ~col(COMMENT).rlike(r"\A\s*(?:\.\.\.\s*)?\z")
    )
    train_df = comments.where((col("label") != NEUTRAL) & ~is_test_row(CASE_ID))
    model = train_polarity_model(
        train_df.withColumn("label", as_indicator(col("label") == POSITIVE)), COMMENT
    )
    scored = model.transform(comments).select(
        CASE_ID, positive_probability().alias("positive")
    )
    positive_prob = col("positive")
    polarity = col("polarity")
    sentiment = when(polarity > MIN_CONFIDENCE, POSITIVE).when(
        polarity < -MIN_CONFIDENCE, NEGATIVE
    )
    return scored.withColumn(
        "polarity",
        when(positive_prob >= 0.5, positive_prob).otherwise(positive_prob - 1),
    ).select(
        CASE_ID,
        is_test_row(CASE_ID).alias("is_test"),
        sentiment.otherwise(NEUTRAL).alias("sentiment"),
        polarity,
    )
