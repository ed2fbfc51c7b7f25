"""Employee satisfaction: imputation of missing scores and sentiment analysis of survey responses."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, coalesce, col

from tallyforge.functions.text import NEUTRAL, best_keyword_match, rating_sentiment
from tallyforge.operators.learning.features import (
    column_moments,
    mean_imputed_features,
    vector_stages,
    vectorize,
)
from tallyforge.operators.learning.training import (
    SEED,
    repartition_deterministically,
    is_test_row,
)
from tallyforge.operators.quality import require_row_count
from tallyforge.operators.text.classifiers import train_naive_bayes
from tallyforge.plans.defaults import RUN_DATE
from tallyforge.plans.people.roster import EMPLOYEE_ID, build_employee_facts
from tallyforge.runtime import run_concurrently, materialize
from tallyforge.sources.tables import read_table
from tallyforge.sources.warehouse import Warehouse

SATISFACTION_FEATURES = (
    "salary",
    "age",
    "performance_score",
    "tenure_years",
    "avg_hours",
    "avg_overtime",
)
MIDPOINT_SCORE = 3
ANSWER_SMOOTHING = 0.1

# Keywords for each survey issue category, in priority order.
ISSUE_KEYWORDS = {
    "Balance": ("overtime", "hours", "balance"),
    "Workload": ("overworked", "stressed", "exhausted", "workload"),
    "Resources": ("resources", "support", "tools"),
    "Growth": ("growth", "opportunities", "advancement"),
    "Leadership": ("leadership", "management"),
    "Recognition": ("valued", "benefits", "compensation"),
}


def fit_satisfaction_model(facts: DataFrame) -> PipelineModel:
    """Fit a random forest to predict mean satisfaction; with no training data, predict the scale's midpoint."""
    training_facts = facts.where(
        col("avg_satisfaction").isNotNull() & ~is_test_row(EMPLOYEE_ID)
    )
    labelled = training_facts.select(
        EMPLOYEE_ID, col("avg_satisfaction").alias("label"), *SATISFACTION_FEATURES
    )
    training = repartition_deterministically(labelled, EMPLOYEE_ID)
    if training.isEmpty():
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {MIDPOINT_SCORE}D AS prediction FROM __THIS__"
                )
            ]
        )
    features = mean_imputed_features(column_moments(training, SATISFACTION_FEATURES))
    regressor = RandomForestRegressor(
        numTrees=40, minInstancesPerNode=10, featureSubsetStrategy="0.6", seed=SEED
    )
    return PipelineModel(
        [
            *vector_stages(features),
            regressor.fit(vectorize(training, features, "label")),
        ]
    )


def with_satisfaction(model: PipelineModel, facts: DataFrame) -> DataFrame:
    """Add the model's `estimate` and `satisfaction`, which is the observed mean or, if null, the rounded estimate."""
    predictions = model.transform(facts).select(
        *facts.columns, col("prediction").alias("estimate")
    )
    return predictions.withColumn(
        "satisfaction", coalesce("avg_satisfaction", bround("estimate"))
    )


def impute_satisfaction(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Impute satisfaction for employees with no survey score, using their other features."""
    facts = build_employee_facts(spark, data_dir, run_date)
    facts = materialize(
        facts.select(EMPLOYEE_ID, "avg_satisfaction", *SATISFACTION_FEATURES)
    )
    imputed = with_satisfaction(fit_satisfaction_model(facts), facts)
    return imputed.select(
        EMPLOYEE_ID,
        col("avg_satisfaction").alias("observed"),
        "estimate",
        "satisfaction",
    )


def survey_sentiment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict the sentiment of each free-text survey response and assign its main issue category.

    The model is saved as `survey_sentiment_model`, the predictions are appended to `survey_sentiment`, and
    `survey_sentiment_counts` holds their counts by sentiment and issue.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    responses = read_table(spark, data_dir, "employee_surveys").select(
        "survey_id", "response", "satisfaction_score"
    )
    responses = materialize(responses.distinct()).withColumns(
        {
            "label": rating_sentiment("satisfaction_score"),
            "is_test": is_test_row("survey_id"),
        }
    )
    training = responses.where(col("label").isNotNull() & ~col("is_test"))
    model = train_naive_bayes(
        training, "survey_id", "response", None, [ANSWER_SMOOTHING], fallback=NEUTRAL
    ).model
    issue = best_keyword_match("response", ISSUE_KEYWORDS, fallback="Others")[
        "category"
    ]
    predictions = model.transform(responses).select(
        "survey_id", "label", "is_test", "predicted", issue.alias("issue")
    )
    stored, _ = run_concurrently(
        spark,
        [
            lambda: warehouse.append_run("survey_sentiment", predictions),
            lambda: warehouse.save_model("survey_sentiment_model", model),
        ],
    )
    require_row_count(stored, responses.count(), "this run's part of survey_sentiment")
    warehouse.replace(
        "survey_sentiment_counts", stored.cube("predicted", "issue").count()
    )
    return stored.drop("run_at")
