"""PII detection and redaction using rule-based candidate generation and a gradient-boosted tree classifier.

Well-formed emails, IPv4 addresses, card numbers and international phone numbers are always reported. Any other
potential PII becomes a candidate row, which the classifier scores on format and context features. A holdout set is
used to calibrate the scores and select a threshold per kind. Only candidates are shuffled, never full texts.
Person names are not detected.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    get,
    inline,
    length,
    lit,
    min_by,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_substr,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tallyforge.llm.pii_candidates import (
    CANDIDATES_TYPE,
    CONTEXT_CHARACTERS,
    FORMAT_RULES,
    HEURISTIC_RULES,
    find_candidates,
)
from tallyforge.llm.pii_examples import (
    PII_KEYWORDS,
    NON_PII_KEYWORDS,
    UNITS,
    generate_labelled_sentences,
)
from tallyforge.llm.rows import ROW_ID_COLUMNS, fetch_rows, build_row_index
from tallyforge.llm.texts import chunked_udf, replace_spans, sanitize_text
from tallyforge.operators.joins import lookup_join
from tallyforge.runtime import materialize, create_local_df

PII_KINDS = [*FORMAT_RULES, *HEURISTIC_RULES]
MAX_EXAMPLES = 20_000
NUM_SYNTHETIC_EXAMPLES = 8_000
TREES, DEPTH = 16, 6
# Cost of a false negative relative to a false positive, used for threshold selection.
FALSE_NEGATIVE_COST = 4

_CANDIDATE_THRESHOLDS = [step / 20 for step in range(1, 20)]
_HOLDOUT_INTERVAL = 4


def _build_keyword_pattern(keywords: Iterable[str]) -> str:
    return rf"\b(?:{'|'.join(map(re.escape, keywords))})\b"


def _distance_from_keyword(keywords: Iterable[str]) -> Column:
    """Return the candidate's character distance from the nearest preceding keyword, or the context size if none."""
    matched_prefix = regexp_substr(
        col("before"), lit(rf"(?is)^.*{_build_keyword_pattern(keywords)}")
    )
    return coalesce(length("before") - length(matched_prefix), lit(CONTEXT_CHARACTERS))


def _build_feature_vector() -> Column:
    kind, value, before, after = (
        col(name) for name in ("kind", "value", "before", "after")
    )
    digit_run_lengths = transform(
        regexp_extract_all(value, lit("[0-9]+"), 0), lambda run: length(run)
    )
    format_features = [
        *(kind == name for name in HEURISTIC_RULES),
        col("valid"),
        *(
            regexp_count(value, lit(f"[{chars}]"))
            for chars in ("0-9", "A-Za-z", " ", "-", ".", "/:", r"(\[{@")
        ),
        *(
            size(digit_run_lengths),
            array_max(digit_run_lengths),
            get(digit_run_lengths, 0),
            try_element_at(digit_run_lengths, lit(-1)),
        ),
        *(value.startswith("0"), value.rlike(r"(?i)\bdot\b")),
    ]
    pii_distance = coalesce(
        *(
            when(kind == name, _distance_from_keyword(keywords))
            for name, keywords in PII_KEYWORDS.items()
        )
    )
    non_pii_distance = _distance_from_keyword(NON_PII_KEYWORDS)
    context_features = [
        *(pii_distance, non_pii_distance, pii_distance - non_pii_distance),
        after.rlike(rf"(?i)^ ?{_build_keyword_pattern(UNITS)}"),
        before.rlike(r"[0-9][ .:/-]?\z") | after.rlike("^[ .:/-]?[0-9]"),
    ]
    return array_to_vector(
        array(
            *(
                coalesce(feature.cast("double"), lit(0.0))
                for feature in format_features + context_features
            )
        )
    )


def _predict_margins(
    gbt_model: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    return gbt_model.transform(features_df).withColumn(
        "margin", vector_to_array(col("rawPrediction"))[1]
    )


@dataclass(frozen=True)
class PiiModel:
    """A fitted GBT classifier with its margin-to-probability calibration and per-kind decision thresholds."""

    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel
    thresholds: dict[str, float]

    def select(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that meet their redaction threshold, with an added `probability` column."""
        kind = col("kind")
        calibrated_df = self.calibration.transform(
            _predict_margins(
                self.trees, candidates.withColumn("features", _build_feature_vector())
            )
        )
        scored_df = calibrated_df.withColumn(
            "probability",
            when(kind.isin(*FORMAT_RULES), 1.0).otherwise(col("calibrated")),
        )
        min_probability = coalesce(
            *(
                when(kind == name, threshold)
                for name, threshold in self.thresholds.items()
            ),
            lit(0.5),
        )
        return scored_df.where(col("probability") >= min_probability).select(
            *candidates.columns, "probability"
        )


def _select_min_cost_thresholds(calibrated_df: DataFrame) -> dict[str, float]:
    """Select the threshold with the lowest misclassification cost per kind, breaking ties by proximity to 0.5."""
    grid_df = calibrated_df.select(
        "kind",
        "label",
        "calibrated",
        explode(lit(_CANDIDATE_THRESHOLDS)).alias("threshold"),
    )
    label = col("label")
    threshold = col("threshold")
    cost = F.sum(
        when(col("calibrated") >= threshold, 1 - label).otherwise(
            FALSE_NEGATIVE_COST * label
        )
    )
    costs_df = grid_df.groupBy("kind", "threshold").agg(cost.alias("cost"))
    best_threshold = min_by(
        threshold, struct("cost", F.abs(threshold - 0.5), threshold)
    )
    return dict(costs_df.groupBy("kind").agg(best_threshold).collect())


def train_pii_model(
    spark: SparkSession,
    examples: DataFrame | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> PiiModel:
    """Train a model on up to `max_examples` rows of `text` and `spans`, using built-in examples by default.

    `spans` lists the `kind`, `start` and `end` of all PII in the text; null means no PII. A candidate is labelled
    positive if it exactly matches one of these spans.
    """
    if examples is None:
        schema = (
            "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
        )
        examples = create_local_df(
            spark, generate_labelled_sentences(NUM_SYNTHETIC_EXAMPLES), schema
        )
    sample_df = (
        examples.select(sanitize_text().alias("text"), "spans")
        .orderBy(xxhash64("text"))
        .limit(max_examples)
    )
    candidates_df = sample_df.select(
        "text", "spans", inline(chunked_udf(find_candidates, CANDIDATES_TYPE)("text"))
    )
    kind = col("kind")
    start = col("start")
    end = col("end")
    is_pii = exists(
        "spans",
        lambda span: (span["kind"] == kind)
        & (span["start"] == start)
        & (span["end"] == end),
    )
    features_df = candidates_df.where(kind.isin(*HEURISTIC_RULES)).select(
        "kind",
        when(is_pii, 1.0).otherwise(0.0).alias("label"),
        _build_feature_vector().alias("features"),
        (pmod(xxhash64("text"), lit(_HOLDOUT_INTERVAL)) == 0).alias("held_out"),
    )
    features_df = materialize(features_df)
    gbt_model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=0).fit(
        features_df.where("NOT held_out")
    )
    holdout_df = _predict_margins(gbt_model, features_df.where("held_out"))
    calibration = IsotonicRegression(
        featuresCol="margin", predictionCol="calibrated"
    ).fit(holdout_df)
    return PiiModel(
        gbt_model,
        calibration,
        _select_min_cost_thresholds(calibration.transform(holdout_df)),
    )


def _detect_pii_spans(documents: DataFrame, model: PiiModel) -> DataFrame:
    index_df = build_row_index(
        documents,
        doc_id=col("doc_id"),
        candidates=chunked_udf(find_candidates, CANDIDATES_TYPE)(sanitize_text()),
    )
    selected_df = model.select(
        index_df.where(col("copy") == 0).select("row_key", inline("candidates"))
    )
    ranked_df = selected_df.withColumn(
        "rank", array_position(lit(PII_KINDS), col("kind"))
    )
    span_window = Window.partitionBy("row_key").orderBy("start", desc("end"), "rank")
    max_end_df = ranked_df.withColumn(
        "reach",
        F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    findings_df = max_end_df.where(
        col("kind").isin(*FORMAT_RULES) | (col("end") > coalesce("reach", lit(0)))
    )
    sorted_spans = array_sort(
        collect_list(struct("rank", "kind", "start", "end", "probability"))
    )
    spans_df = findings_df.groupBy("row_key").agg(
        transform(sorted_spans, lambda span: span.dropFields("rank")).alias("pii")
    )
    annotated_df = lookup_join(
        index_df.drop("candidates"), materialize(spans_df), "row_key", "copy"
    )
    return annotated_df.select(
        "doc_id", coalesce("pii", array()).alias("pii"), *ROW_ID_COLUMNS
    )


def find_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Return one row per document with `doc_id` and `pii`, the `kind`, `start`, `end` and `probability` per finding.

    Offsets are in code points and end-exclusive. Findings are sorted by kind (in `PII_KINDS` order), then by start.
    They may overlap, but heuristic matches fully contained in another finding are dropped. Texts are scanned in full;
    null and empty texts have no findings, and duplicate rows get identical results.
    """
    return _detect_pii_spans(documents, model).drop(*ROW_ID_COLUMNS)


def redact_pii(
    documents: DataFrame, model: PiiModel, marker: str = "[{kind}]"
) -> DataFrame:
    """Add `pii` (see `find_pii`) and `clean_text`, the text with each finding replaced by `marker`."""
    annotated_df = fetch_rows(documents, _detect_pii_spans(documents, model), ["pii"])
    return annotated_df.withColumn(
        "clean_text", replace_spans(sanitize_text(), col("pii"), marker)
    )
