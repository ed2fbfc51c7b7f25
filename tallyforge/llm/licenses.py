"""License detection with a paragraph classifier, using only DataFrame functions and Spark ML.

A multinomial logistic regression over word unigrams and bigrams assigns each paragraph a probability for every license
family, plus the "unknown" and "none" classes. Probabilities are calibrated on a holdout set, and a predicted family
is accepted only if the paragraph matches one of its templates. The fitted model is embedded in the query plan as
literals, so a scan is a single pass over the corpus in the JVM, with no join or shuffle.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_sort,
    coalesce,
    col,
    concat,
    exp,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallyforge.errors import DataError
from tallyforge.llm.license_examples import (
    NO_LICENSE,
    TEMPLATES,
    UNKNOWN,
    generate_labelled_paragraphs,
)
from tallyforge.llm.texts import sanitize_text
from tallyforge.runtime import materialize

MAX_EXAMPLES = 5_000
# Low enough to detect both licenses in a dual-license notice.
MIN_PROBABILITY = 0.2
MIN_SIMILARITY = 0.75
# English words that carry no license signal, either alone or paired with each other.
STOP_WORDS = "a an and are as at be by for from in is it of on or that the this to was with".split()

# Split paragraphs on line breaks, except after lines that end mid-sentence, as in hard-wrapped license headers.
_PARAGRAPH_BREAK_PATTERN = r"""\n(?<![\p{L}\p{N},;"')]\r?\n)"""
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_SHIFTS = (-1.0, -0.5, 0.0, 0.5, 1.0, 2.0)
_HOLDOUT_INTERVAL = 5
_LABEL_SMOOTHING = 0.01


def _nested_literal(value: list, data_type: str) -> Column:
    """Build an expression for a nested value that Spark constant-folds into a single literal."""
    return from_json(lit(json.dumps(value)), data_type)


def _create_examples_df(
    spark: SparkSession, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    records = [{"family": family, "text": text} for family, text in pairs]
    return spark.range(0, 1, 1, 1).select(
        inline(_nested_literal(records, "array<struct<family: string, text: string>>"))
    )


def _evaluate_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return `function(value)`, evaluating `value` only once even if it is referenced multiple times."""
    return transform(array(value), function)[0]


def _extract_ngrams(paragraph: Column) -> Column:
    """Return a paragraph's lowercase unigrams, then its bigrams, ignoring standalone numbers (years, versions)."""

    def append_bigrams(tokens: Column) -> Column:
        bigrams = zip_with(
            tokens,
            F.slice(tokens, 2, size(tokens)),
            lambda left, right: concat(left, lit(" "), right),
        )
        return concat(tokens, bigrams)

    normalized_text = F.replace(lower(paragraph), lit("licence"), lit("license"))
    return _evaluate_once(
        regexp_extract_all(normalized_text, lit(r"\p{L}+[0-9]*"), 0), append_bigrams
    )


def _filter_informative_ngrams(ngrams: Column) -> Column:
    stop_words_only_pattern = f"^(?:(?:{'|'.join(STOP_WORDS)})(?: |$))+$"
    return array_distinct(
        F.filter(ngrams, lambda ngram: ~ngram.rlike(stop_words_only_pattern))
    )


def _softmax(logits: Column) -> Column:
    def normalize(exps: Column) -> Column:
        return aggregate(
            exps,
            lit(0.0),
            lambda acc, x: acc + x,
            lambda total: transform(exps, lambda x: x / total),
        )

    def exponentiate(values: Column) -> Column:
        return _evaluate_once(
            array_max(values),
            lambda max_value: transform(values, lambda x: exp(x - max_value)),
        )

    return _evaluate_once(_evaluate_once(logits, exponentiate), normalize)


@dataclass(frozen=True)
class LicenseModel:
    """A fitted license classifier. `buckets` is a hash table mapping vocabulary n-grams to per-family weights."""

    families: list[str]
    intercepts: list[float]
    buckets: list[dict[str, list[float]]]
    template_grams: list[list[list[str]]]
    temperature: float = 1.0
    unknown_shift: float = 0.0

    def _weights(self, ngram: Column) -> Column:
        table = _nested_literal(self.buckets, "array<map<string, array<double>>>")
        return table[pmod(F.hash(ngram), lit(len(self.buckets)))][ngram]

    def known_grams(self, paragraph: Column) -> Column:
        """Return the paragraph's distinct in-vocabulary n-grams, used as its sparse features."""
        return array_distinct(
            F.filter(
                _extract_ngrams(paragraph),
                lambda ngram: self._weights(ngram).isNotNull(),
            )
        )

    def logits(self, ngrams: Column) -> Column:
        """Compute the uncalibrated logit for each family."""
        intercepts = _nested_literal(self.intercepts, "array<double>")
        return aggregate(
            ngrams,
            intercepts,
            lambda acc, ngram: zip_with(acc, self._weights(ngram), lambda a, b: a + b),
        )

    def probabilities(
        self, logits: Column, temperature: Column | float, unknown_shift: Column | float
    ) -> Column:
        """Compute per-family probabilities after temperature scaling and shifting the "unknown" logit."""
        unknown_index = self.families.index(UNKNOWN)
        return _softmax(
            transform(
                logits,
                lambda x, i: x / temperature
                + (i == unknown_index).cast("int") * unknown_shift,
            )
        )

    def similarity(self, ngrams: Column, family_index: Column | int) -> Column:
        """Return the highest fraction of a template's n-grams found in `ngrams`, across the family's templates."""
        templates = _nested_literal(self.template_grams, "array<array<array<string>>>")[
            family_index
        ]
        scores = transform(
            templates,
            lambda template: try_divide(
                size(array_intersect(template, ngrams)), size(template)
            ),
        )
        return coalesce(array_max(scores), lit(0.0))


def _calibrate_model(model: LicenseModel, holdout_df: DataFrame) -> LicenseModel:
    """Grid-search the temperature and "unknown" logit shift that minimize log loss on the holdout set."""
    param_grid = _nested_literal(
        list(product(_TEMPERATURES, _UNKNOWN_SHIFTS)), "array<array<double>>"
    )
    scored_df = holdout_df.select(
        "label", model.logits(model.known_grams(col("text"))).alias("logits")
    )
    params = col("setting")
    true_class_prob = model.probabilities(col("logits"), params[0], params[1])[
        col("label")
    ]
    # Apply label smoothing (Platt, 1999) so that a perfectly classified holdout set does not reward overconfidence.
    loss = _evaluate_once(
        true_class_prob,
        lambda p: -(1 - _LABEL_SMOOTHING) * log(p + 1e-12)
        - _LABEL_SMOOTHING * log(1 - p + 1e-12),
    )
    losses_df = (
        scored_df.withColumn("setting", explode(param_grid))
        .groupBy("setting")
        .agg(F.sum(loss).alias("loss"))
    )
    best = losses_df.orderBy("loss", "setting").first()
    return (
        replace(model, temperature=best.setting[0], unknown_shift=best.setting[1])
        if best
        else model
    )


def train_license_model(
    spark: SparkSession,
    examples: DataFrame | None = None,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_examples: int = MAX_EXAMPLES,
) -> LicenseModel:
    """Train the classifier on up to `max_examples` rows of `family` and `text`, using built-in examples by default.

    Valid families are "none", "unknown" and the keys of `templates`. Rows with any other or a null family are ignored.
    """
    families = sorted({NO_LICENSE, UNKNOWN, *templates})
    label = (
        (array_position(lit(families), col("family")) - 1).cast("int").alias("label")
    )
    examples = (
        _create_examples_df(spark, list(generate_labelled_paragraphs()))
        if examples is None
        else examples
    )
    labelled_df = examples.select(label, sanitize_text().alias("text")).where(
        col("label") >= 0
    )
    sample_df = labelled_df.orderBy(xxhash64("text"), "label").limit(max_examples)
    sample_df = materialize(
        sample_df.withColumn(
            "grams", _filter_informative_ngrams(_extract_ngrams(col("text")))
        )
    )
    is_holdout = pmod(xxhash64("text"), lit(_HOLDOUT_INTERVAL)) == 0
    train_df = sample_df.where(~is_holdout)

    ngram_hashes = dict(
        sorted(
            train_df.select(explode("grams"))
            .distinct()
            .select("col", F.hash("col"))
            .collect()
        )
    )
    if train_df.select("label").distinct().count() < len(families):
        raise DataError(
            "every licence family needs training examples, and so do 'none' and 'unknown'"
        )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(ngram_hashes), "grams", "features", binary=True
    )
    lr = LogisticRegression(
        family="multinomial", regParam=2e-4, standardization=False, maxIter=60, tol=1e-4
    )
    lr_model = lr.fit(vectorizer.transform(train_df))
    buckets = [{} for _ in range(2 * len(ngram_hashes))]
    for (ngram, hash_code), weights in zip(
        ngram_hashes.items(), lr_model.coefficientMatrix.toArray().T, strict=True
    ):
        buckets[hash_code % len(buckets)][ngram] = weights.round(3).tolist()

    templates_df = _create_examples_df(
        spark, [(family, text) for family, texts in templates.items() for text in texts]
    )
    template_rows = templates_df.select(
        "family", _filter_informative_ngrams(_extract_ngrams(col("text")))
    ).collect()
    template_ngrams = [[] for _ in families]
    for family, ngrams in template_rows:
        template_ngrams[families.index(family)].append(
            [ngram for ngram in ngrams if ngram in ngram_hashes]
        )
    model = LicenseModel(
        families, lr_model.interceptVector.toArray().tolist(), buckets, template_ngrams
    )
    return _calibrate_model(model, sample_df.where(is_holdout))


def _detect_notices(
    model: LicenseModel, ngrams: Column, paragraph_index: Column
) -> Column:
    """Predict a paragraph's likely license families and validate each against its templates."""
    family_names = lit(model.families)
    unknown_index = model.families.index(UNKNOWN)
    probabilities = model.probabilities(
        model.logits(ngrams), model.temperature, model.unknown_shift
    )
    predictions = transform(
        probabilities,
        lambda p, index: struct(p.alias("probability"), index.alias("index")),
    )

    def build_notice(prediction: Column) -> Column:
        predicted_family = family_names[prediction["index"]]
        similarity = model.similarity(ngrams, prediction["index"])
        family = when(similarity >= MIN_SIMILARITY, predicted_family)
        # Fall back to "unknown" if a confident prediction matches no template but the text has generic license wording.
        family = family.when(
            (prediction["probability"] > 0.5)
            & (model.similarity(ngrams, unknown_index) == 1),
            UNKNOWN,
        )
        return struct(
            paragraph_index.alias("paragraph"),
            family.alias("family"),
            predicted_family.alias("predicted"),
            prediction["probability"].alias("probability"),
            similarity.alias("similarity"),
        )

    def is_likely_license(prediction: Column) -> Column:
        threshold = when(prediction["index"] == unknown_index, 0.5).otherwise(
            MIN_PROBABILITY
        )
        return (prediction["probability"] >= threshold) & (
            prediction["index"] != model.families.index(NO_LICENSE)
        )

    return F.filter(
        transform(F.filter(predictions, is_likely_license), build_notice),
        lambda notice: notice["family"].isNotNull(),
    )


def find_licenses(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """Add `notices` (one entry per paragraph and detected family) and `licenses` (the sorted, distinct families).

    Each notice holds the zero-based `paragraph` index, the assigned `family`, the classifier's `predicted` family and
    `probability`, and the `similarity` to that family's templates. "unknown" is a license outside the listed families.

    Every paragraph of every row is classified, so duplicate rows get identical results. Null or empty texts and
    paragraphs with no in-vocabulary n-grams produce no notices.
    """
    features = transform(
        split(sanitize_text(), _PARAGRAPH_BREAK_PATTERN),
        lambda paragraph: model.known_grams(paragraph),
    )
    paragraph_notices = transform(
        features,
        lambda ngrams, i: when(size(ngrams) > 0, _detect_notices(model, ngrams, i)),
    )
    scanned_df = documents.withColumn(
        "notices", flatten(array_compact(paragraph_notices))
    )
    return scanned_df.withColumn(
        "licenses", array_sort(array_distinct("notices.family"))
    )
