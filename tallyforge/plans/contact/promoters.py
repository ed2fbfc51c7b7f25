"""Promoter driver analysis: quartile ranges, a random forest classifier and decision tree rules."""

from collections.abc import Mapping

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from tallyforge.functions.arithmetic import case_when, as_indicator, ratio
from tallyforge.operators.joins import join_null_safe
from tallyforge.operators.learning.features import (
    Features,
    category_levels,
    indicator_features,
    passthrough_features,
    vectorize,
)
from tallyforge.operators.learning.importance import importance_table
from tallyforge.operators.learning.rules import Bound, leaf_bounds
from tallyforge.operators.learning.training import (
    SEED,
    auc_score,
    best_candidate,
    cross_validate,
    deduplicate_with_weights,
    repartition_deterministically,
    assign_fold,
    is_test_row,
    oversample,
    positive_probability,
    with_balanced_weights,
)
from tallyforge.operators.metrics import classifier_metrics
from tallyforge.operators.quantiles import QUARTILES, exact_quantiles
from tallyforge.operators.shaping import melt_numeric_columns, drop_null_rows
from tallyforge.plans.contact.cases import (
    CASE_ID,
    DETRACTOR,
    RESOLUTION_MINUTES,
    PROMOTER,
    RATING,
    has_route,
    is_promoter,
    read_cases,
)
from tallyforge.runtime import run_concurrently, materialize, create_local_df
from tallyforge.sources.warehouse import Warehouse

HANDLING_FEATURES = ("total_groups", RESOLUTION_MINUTES, "resolved_in_sla")
CONTEXT_FEATURES = ("channel", "issue_classification")
MIN_CASES = 10
RULE_DEPTHS = (2, 3, 4)

_TREE_PARAMS = {
    "maxBins": 64,
    "minWeightFractionPerNode": 0.01,
    "weightCol": "weight",
    "seed": SEED,
}
_PREDICTIONS_SCHEMA = (
    "case_id bigint, promoter int, is_test boolean, probability double, predicted int"
)
_RULES_SCHEMA = (
    "leaf int, condition string, cases bigint, promoters bigint, predicted string"
)


def _read_rated_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    complete_cases = drop_null_rows(
        read_cases(spark, data_dir), RATING, RESOLUTION_MINUTES, "resolved_in_sla"
    ).where(has_route())
    return complete_cases.select(
        CASE_ID,
        as_indicator(is_promoter()).alias("label"),
        *HANDLING_FEATURES,
        *CONTEXT_FEATURES,
    )


def promoter_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promoters' group count and resolution time quartiles per channel, and flag whether the SLA matters."""
    cases = _read_rated_cases(spark, data_dir).withColumnsRenamed(
        {"total_groups": "groups", RESOLUTION_MINUTES: "minutes"}
    )
    promoter = col("label") == 1
    sla = col("resolved_in_sla")
    measures = melt_numeric_columns(
        cases.where(promoter), ["groups", "minutes"], "measure", keep=["channel"]
    )
    ranges = (
        exact_quantiles(measures, "value", QUARTILES, by=["channel", "measure"])
        .groupBy("channel", col("observations").alias("promoters"))
        .pivot("measure", ["groups", "minutes"])
        .agg(*(F.max(name).alias(name) for name in QUARTILES))
    )
    sla_rates = cases.groupBy("channel").agg(
        ratio(count_if(promoter & (sla == 1)), count_if(promoter)).alias(
            "promoter_met"
        ),
        ratio(count_if(~promoter & (sla == 0)), count_if(~promoter), 0).alias(
            "detractor_missed"
        ),
    )
    mostly_met = col("promoter_met") > 0.5
    mostly_missed = col("detractor_missed") > 0.5
    sla_flags = {
        "recommended_sla": as_indicator(mostly_met),
        "sla_matters": mostly_met & mostly_missed,
    }
    return join_null_safe(ranges, sla_rates, ["channel"]).withColumns(sla_flags)


def _has_enough_cases(weighted_cases: DataFrame) -> bool:
    return (weighted_cases.agg(F.sum("weight")).first()[0] or 0) >= MIN_CASES


def _fit_best_model(
    candidates: Mapping[int, Estimator], weighted_cases: DataFrame, features: Features
) -> Model:
    """Fit the candidate with the best five-fold cross-validated AUC, using balanced class weights."""
    train_df = repartition_deterministically(
        vectorize(
            with_balanced_weights(weighted_cases),
            features,
            "cell",
            "fold",
            "label",
            "weight",
        ),
        "cell",
    )
    return candidates[
        best_candidate(cross_validate(train_df, candidates, auc_score))
    ].fit(train_df)


def balanced_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated cases with the minority class oversampled to equalize promoter and detractor counts.

    Intended for tools that do not support sample weights; the models in this module use weights instead.
    """
    return oversample(
        _read_rated_cases(spark, data_dir).withColumnRenamed("label", "promoter"),
        CASE_ID,
        "promoter",
    )


def promoter_forest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict promoters from group count, resolution time and SLA compliance using a random forest.

    The feature subset size is tuned by five-fold AUC. Writes test metrics to `promoter_forest_metrics` and feature
    importances to `promoter_forest_importance`. Returns an empty DataFrame if there are too few training cases.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    cases = _read_rated_cases(spark, data_dir)
    features = passthrough_features(HANDLING_FEATURES)
    weighted_cases = deduplicate_with_weights(
        cases.where(~is_test_row(CASE_ID)).select(
            assign_fold(CASE_ID), "label", *HANDLING_FEATURES
        )
    )
    if not _has_enough_cases(weighted_cases):
        return create_local_df(spark, [], _PREDICTIONS_SCHEMA)
    forests = {
        subset_size: RandomForestClassifier(
            numTrees=50,
            maxDepth=4,
            featureSubsetStrategy=str(subset_size),
            **_TREE_PARAMS,
        )
        for subset_size in range(1, len(HANDLING_FEATURES) + 1)
    }
    model = _fit_best_model(forests, weighted_cases, features)
    scored = model.transform(vectorize(cases, features, CASE_ID, "label")).select(
        CASE_ID,
        col("label").alias("promoter"),
        is_test_row(CASE_ID).alias("is_test"),
        positive_probability().alias("probability"),
    )
    is_predicted_promoter = col("probability") > 0.5
    predictions = materialize(scored).withColumn(
        "predicted", as_indicator(is_predicted_promoter)
    )
    metrics = classifier_metrics(
        predictions.where("is_test"),
        col("promoter") == 1,
        "probability",
        is_predicted_promoter,
    )
    run_concurrently(
        spark,
        [
            lambda: warehouse.replace("promoter_forest_metrics", metrics),
            lambda: warehouse.replace(
                "promoter_forest_importance",
                importance_table(spark, model, HANDLING_FEATURES),
            ),
        ],
    )
    return predictions


def promoter_rules(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract decision tree rules, as SQL conditions, that classify cases as promoters or detractors.

    Each rule is a leaf, so every case matches exactly one. Tree depth is tuned by five-fold AUC. Writes feature
    importances to `promoter_rules_importance`. Returns an empty DataFrame if there are too few cases.
    """
    weighted_cases = deduplicate_with_weights(
        _read_rated_cases(spark, data_dir).select(
            assign_fold(CASE_ID), "label", *HANDLING_FEATURES, *CONTEXT_FEATURES
        )
    )
    if not _has_enough_cases(weighted_cases):
        return create_local_df(spark, [], _RULES_SCHEMA)
    levels = category_levels(weighted_cases, CONTEXT_FEATURES)
    features = passthrough_features(HANDLING_FEATURES) | indicator_features(levels)
    trees = {
        depth: DecisionTreeClassifier(maxDepth=depth, **_TREE_PARAMS)
        for depth in RULE_DEPTHS
    }
    tree = _fit_best_model(trees, weighted_cases, features)
    Warehouse(spark, warehouse_dir).replace(
        "promoter_rules_importance", importance_table(spark, tree, list(features))
    )

    feature_specs = [(name, None) for name in HANDLING_FEATURES] + [
        (name, level) for name in levels for level in levels[name]
    ]
    conditions = [
        " AND ".join(
            _sql_predicate(*feature_specs[bound.position], bound) for bound in bounds
        )
        or "TRUE"
        for bounds in leaf_bounds(tree)
    ]
    leaf_index = case_when(
        (expr(condition), index) for index, condition in enumerate(conditions)
    )
    leaf_counts = sorted(
        weighted_cases.groupBy(leaf_index)
        .agg(F.sum("weight"), F.sum(col("weight") * col("label")))
        .collect()
    )
    total_cases = sum(case_count for _, case_count, _ in leaf_counts)
    total_promoters = sum(promoter_count for *_, promoter_count in leaf_counts)
    rules = []
    for rule_number, (index, case_count, promoter_count) in enumerate(leaf_counts, 1):
        predicted_class = (
            PROMOTER
            if promoter_count * total_cases > case_count * total_promoters
            else DETRACTOR
        )
        rules.append(
            (
                rule_number,
                conditions[index],
                case_count,
                promoter_count,
                predicted_class,
            )
        )
    return create_local_df(spark, rules, _RULES_SCHEMA)


def _sql_predicate(column: str, level: str | None, bound: Bound) -> str:
    if level is None:
        return f"{column} {'>' if bound.above else '<='} {bound.threshold!r}"
    literal = _sql_string_literal(level)
    return (
        f"{column} = {literal}"
        if bound.above
        else f"({column} IS NULL OR {column} <> {literal})"
    )


def _sql_string_literal(value: str) -> str:
    """Build a portable SQL string literal; dialects differ on quotes, backslashes and variable substitution."""
    escaped = "".join(
        f"' || CHR({ord(character)}) || '" if character in "'\\$" else character
        for character in value
    )
    return f"'{value}'" if escaped == value else f"('{escaped}')"
