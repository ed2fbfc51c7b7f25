"""Employee turnover prediction: model training, feature ranking and SMOTE oversampling."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from tallyforge.functions.arithmetic import as_indicator
from tallyforge.functions.grading import classifier_grade
from tallyforge.operators.learning.features import (
    Features,
    category_levels,
    column_moments,
    indicator_features,
    standardised_features,
    vector_stages,
    vectorize,
)
from tallyforge.operators.learning.importance import eliminate_features
from tallyforge.operators.learning.neighbors import generate_smote_samples
from tallyforge.operators.learning.training import (
    SEED,
    best_candidate,
    cross_validate,
    f1_score,
    fit_classifier,
    repartition_deterministically,
    assign_fold,
    is_test_row,
    positive_probability,
    with_balanced_weights,
)
from tallyforge.operators.metrics import (
    confusion_curve,
    confusion_metrics,
    with_confusion_rates,
)
from tallyforge.plans.defaults import RUN_DATE
from tallyforge.plans.people.roster import (
    EMPLOYEE_ID,
    build_employee_facts,
    has_left,
    with_imputed_hours,
)
from tallyforge.plans.people.satisfaction import (
    fit_satisfaction_model,
    with_satisfaction,
)
from tallyforge.runtime import run_concurrently, materialize, create_local_df
from tallyforge.sources.tables import read_table
from tallyforge.sources.warehouse import Warehouse

# Numeric features and their source columns. Status and termination dates are excluded to avoid target leakage.
NUMERIC_FEATURES = {
    "salary": "salary",
    "age": "age",
    "performance_score": "performance_score",
    "tenure": "tenure_years",
    "avg_hours_worked": "hours_filled",
    "avg_overtime_hours": "overtime_filled",
    "avg_satisfaction_score": "satisfaction",
}
NUM_SELECTED_FEATURES = 8
TREES = 50
TREE_DEPTHS = (2, 3)
MIN_RECALL = 0.85
HIGH_RISK, MODERATE_RISK = 0.9, 0.7


def _build_gbt_classifier(num_trees: int, max_depth: int) -> GBTClassifier:
    return GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.1,
        minInstancesPerNode=5,
        weightCol="weight",
        seed=SEED,
    )


def _prepare_model_inputs(facts: DataFrame, run_date: date) -> DataFrame:
    numeric_columns = (
        col(source).alias(name) for name, source in NUMERIC_FEATURES.items()
    )
    label = col("turnover").alias("label")
    return with_imputed_hours(facts, run_date).select(
        EMPLOYEE_ID, label, "department", *numeric_columns
    )


def _rank_features(training: DataFrame) -> tuple[Features, dict[str, int]]:
    """Return candidate features and their ranks. `training` needs deterministic partitioning and class weights."""
    candidates = standardised_features(column_moments(training, list(NUMERIC_FEATURES)))
    candidates |= indicator_features(category_levels(training, ["department"]))
    vectorized = materialize(vectorize(training, candidates, "label", "weight"))
    classifier = _build_gbt_classifier(TREES, max(TREE_DEPTHS))
    return candidates, eliminate_features(
        vectorized, list(candidates), classifier, NUM_SELECTED_FEATURES
    )


def rank_turnover_features(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank the turnover model's candidate features by recursive feature elimination, selecting the top eight."""
    facts = build_employee_facts(spark, data_dir, run_date).withColumn(
        "satisfaction", col("avg_satisfaction")
    )
    inputs = materialize(_prepare_model_inputs(facts, run_date))
    _, ranking = _rank_features(
        with_balanced_weights(repartition_deterministically(inputs, EMPLOYEE_ID))
    )
    rows = [(name, rank, rank == 1) for name, rank in ranking.items()]
    return create_local_df(spark, rows, "feature string, ranking int, selected boolean")


def fit_turnover_model(inputs: DataFrame, tree_counts: Sequence[int]) -> PipelineModel:
    """Fit a class-weighted GBT on the top eight features, tuning tree count and depth by five-fold F1."""
    training = with_balanced_weights(
        repartition_deterministically(
            inputs.where(~is_test_row(EMPLOYEE_ID)), EMPLOYEE_ID
        )
    )
    candidates, ranking = _rank_features(training)
    features = {
        name: expression
        for name, expression in candidates.items()
        if ranking[name] == 1
    }
    vectorized = materialize(
        vectorize(training, features, assign_fold(EMPLOYEE_ID), "label", "weight")
    )
    classifiers = {
        params: _build_gbt_classifier(*params)
        for params in product(tree_counts, TREE_DEPTHS)
    }
    params = best_candidate(cross_validate(vectorized, classifiers, f1_score))
    return PipelineModel(
        [
            *vector_stages(features),
            fit_classifier(classifiers[params], vectorized, len(features)),
        ]
    )


def risk_level(probability: Column) -> Column:
    """Map a turnover probability to the risk level used by the headcount view."""
    return (
        when(probability >= HIGH_RISK, "High")
        .when(probability >= MODERATE_RISK, "Moderate")
        .otherwise("No Risk")
    )


def publish_turnover(
    warehouse: Warehouse,
    facts: DataFrame,
    run_date: date,
    more_trees: Sequence[int] = (),
) -> DataFrame:
    """Retrain on the materialized `facts` and overwrite `turnover_predictions`.

    False negatives cost more than false positives, so the threshold maximizes held-out F1 subject to a recall
    of at least 85%. The models are saved as `satisfaction_model` and `turnover_model`, and the held-out
    metrics and quality grade are appended to `turnover_model_runs`.
    """
    satisfaction_model = fit_satisfaction_model(facts)
    inputs = _prepare_model_inputs(
        with_satisfaction(satisfaction_model, facts), run_date
    )
    model = fit_turnover_model(inputs, [TREES, *more_trees])
    scored = model.transform(inputs).select(
        EMPLOYEE_ID,
        col("label").alias("turnover"),
        is_test_row(EMPLOYEE_ID).alias("is_test"),
        F.round(positive_probability(), 9).alias("probability"),
    )
    scored = materialize(scored)
    is_leaver = col("turnover") == 1

    curve = with_confusion_rates(
        confusion_curve(scored.where("is_test"), is_leaver, "probability")
    )
    best_threshold = min_by(
        "threshold", when(col("recall") >= MIN_RECALL, struct(-col("f1"), "threshold"))
    )
    threshold, auc = curve.agg(
        coalesce(best_threshold, lit(0.5)), F.sum("area")
    ).first()
    is_at_risk = col("probability") >= threshold
    predictions = scored.withColumns(
        {
            "threshold": lit(threshold),
            "predicted": as_indicator(is_at_risk),
            "risk_level": risk_level(col("probability")),
        }
    )
    metrics = (
        confusion_metrics(scored.where("is_test"), is_leaver, is_at_risk)
        .withColumns({"auc": lit(auc).cast("double"), "threshold": lit(threshold)})
        .withColumn("quality", classifier_grade(col("recall"), col("f1"), col("auc")))
    )
    stored, *_ = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.replace("turnover_predictions", predictions),
            lambda: warehouse.append_run("turnover_model_runs", metrics),
            lambda: warehouse.save_model("turnover_model", model),
            lambda: warehouse.save_model("satisfaction_model", satisfaction_model),
        ],
    )
    return stored


def predict_turnover(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    more_trees: Sequence[int] = (),
) -> DataFrame:
    """Train the turnover model, tune its threshold for recall, and publish each employee's turnover risk.

    The grid search tries 50 trees, plus any tree counts in `more_trees`, at each depth.
    """
    facts = materialize(build_employee_facts(spark, data_dir, run_date))
    return publish_turnover(
        Warehouse(spark, warehouse_dir), facts, run_date, more_trees
    )


def synthetic_leavers(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Generate enough synthetic leavers with SMOTE to balance the classes."""
    numeric_columns = ["salary", "age", "performance_score", "tenure_days"]
    roster = read_table(spark, data_dir, "employees")
    employees = roster.withColumn(
        "tenure_days", datediff(lit(run_date), "hire_date")
    ).dropna(subset=numeric_columns)
    scaled_columns = {
        f"{name}_scaled": expr(z)
        for name, z in standardised_features(
            column_moments(employees, numeric_columns)
        ).items()
    }
    num_samples = employees.agg(count_if(~has_left()) - count_if(has_left())).first()[0]
    leavers = (
        employees.where(has_left())
        .select(EMPLOYEE_ID, *numeric_columns)
        .withColumns(scaled_columns)
    )
    return generate_smote_samples(
        leavers, EMPLOYEE_ID, numeric_columns, list(scaled_columns), max(num_samples, 0)
    )
