"""Text classifiers. Each is a single persistable pipeline that includes its feature extraction stages."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, desc, explode

from tallyforge.functions.arithmetic import recode
from tallyforge.operators.learning.features import count_vector_stage
from tallyforge.operators.learning.training import (
    SEED,
    best_candidate,
    fit_classifier,
    repartition_deterministically,
    assign_fold,
)
from tallyforge.operators.text.terms import frequent_terms, ngram_stage
from tallyforge.runtime import materialize

FOLDS = 10
# Hashing bounds the feature count without dropping terms. Trees store rows densely, so they use fewer features.
HASHED_INPUTS, HASHED_TREE_INPUTS = 2**16, 2**8
# Maximum number of terms that get a dedicated random forest feature, free of hash collisions.
MAX_UNHASHED_TERMS = 2**8


class TunedClassifier(NamedTuple):
    """A model that adds the `predicted` column, and the cross-validated accuracy of each smoothing value tried."""

    model: PipelineModel
    accuracies: dict[float, float]


def _distinct_labels(labelled_df: DataFrame) -> list[str]:
    return sorted(
        label for (label,) in labelled_df.select("label").distinct().collect()
    )


def _class_index(classes: Sequence[str]) -> Column:
    return recode("label", {label: index for index, label in enumerate(classes)}).alias(
        "label"
    )


def _label_decoder_stage(classes: list[str]) -> Transformer:
    return IndexToString(inputCol="prediction", outputCol="predicted", labels=classes)


def _hashing_stage(
    num_features: int = HASHED_INPUTS, output_col: str = "features"
) -> Transformer:
    return HashingTF(numFeatures=num_features, inputCol="terms", outputCol=output_col)


def _constant_model(label: str) -> PipelineModel:
    return PipelineModel(
        [
            SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__"),
            _label_decoder_stage([label]),
        ]
    )


def train_naive_bayes(
    labelled_df: DataFrame,
    key_col: str,
    text_col: str,
    vocab_size: int | None,
    smoothings: Sequence[float],
    fallback: str,
) -> TunedClassifier:
    """Train multinomial naive Bayes on unigrams and bigrams to predict the low-cardinality string column `label`.

    Uses the `vocab_size` most frequent terms, or hashes all terms if it is None. Given several smoothing values,
    selects the most accurate by ten-fold cross-validation. With no labelled rows, the model predicts `fallback`.
    """
    classes = _distinct_labels(labelled_df)
    accuracies = dict.fromkeys(smoothings, math.nan)
    if not classes:
        return TunedClassifier(_constant_model(fallback), accuracies)
    tokenizer = ngram_stage(text_col)
    documents = tokenizer.transform(labelled_df.select(key_col, text_col, "label"))
    vectorizer = _hashing_stage()
    if vocab_size is not None:
        vectorizer = count_vector_stage(frequent_terms(documents, "terms", vocab_size))
    vectors = vectorizer.transform(documents).select(
        assign_fold(key_col, FOLDS), _class_index(classes), "features"
    )
    if len(smoothings) > 1:
        vectors = materialize(vectors)
        accuracies |= _cross_validate_smoothing(vectors, len(classes), smoothings)
    model = NaiveBayes(smoothing=best_candidate(accuracies)).fit(vectors)
    return TunedClassifier(
        PipelineModel([tokenizer, vectorizer, model, _label_decoder_stage(classes)]),
        accuracies,
    )


def _cross_validate_smoothing(
    vectors: DataFrame, num_classes: int, smoothings: Sequence[float]
) -> dict[float, float]:
    """Return the cross-validated accuracy of each smoothing value.

    A fold's training counts are the totals minus its own, so two passes replace one fit per fold and value.
    """
    sums = (
        vectors.groupBy("fold", "label")
        .agg(F.count("*"), Summarizer.sum(col("features")))
        .collect()
    )
    doc_counts, term_counts = np.zeros((FOLDS, num_classes)), np.zeros(
        (FOLDS, num_classes, len(sums[0][-1]))
    )
    for fold, label, count, term_sums in sums:
        doc_counts[fold, label], term_counts[fold, label] = count, term_sums.toArray()
    doc_counts, term_counts = (
        doc_counts.sum(axis=0) - doc_counts,
        term_counts.sum(axis=0) - term_counts,
    )

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = []
            for fold, rows in batch.groupby("fold"):
                counts = np.stack(rows["counts"])
                for smoothing in smoothings:
                    smoothed = term_counts[fold] + smoothing
                    log_likelihoods = (
                        counts
                        @ np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T
                    )
                    predicted = (
                        log_likelihoods + np.log(doc_counts[fold] + smoothing)
                    ).argmax(axis=1)
                    results.append(
                        (
                            float(smoothing),
                            int((predicted == rows["label"]).sum()),
                            len(rows),
                        )
                    )
            yield pd.DataFrame(results, columns=["smoothing", "right", "rows"])

    dense_df = vectors.select(
        "fold", "label", vector_to_array(col("features"), "float32").alias("counts")
    )
    scores = dense_df.mapInPandas(
        score_batches, "smoothing double, right bigint, rows bigint"
    )
    return dict(
        scores.groupBy("smoothing").agg(F.sum("right") / F.sum("rows")).collect()
    )


def train_polarity_model(labelled_df: DataFrame, text_col: str) -> PipelineModel:
    """Train logistic regression on all unigrams and bigrams to get usable probabilities for the 0/1 `label`."""
    tokenizer = ngram_stage(text_col)
    documents = tokenizer.transform(labelled_df.select(text_col, "label"))
    vectorizer = _hashing_stage()
    estimator = LogisticRegression(
        family="binomial", regParam=0.005, standardization=False, maxIter=50
    )
    vectors = materialize(vectorizer.transform(documents).select("label", "features"))
    return PipelineModel(
        [tokenizer, vectorizer, fit_classifier(estimator, vectors, HASHED_INPUTS)]
    )


def _select_terms_by_chi_squared(documents: DataFrame, num_terms: int) -> list[str]:
    """Select the terms whose class distribution differs most from the overall one, by the chi-squared statistic."""
    sizes = dict(documents.groupBy("label").count().collect())
    prior = recode(
        "label", {label: size / sum(sizes.values()) for label, size in sizes.items()}
    )
    observed = col("count")
    doc_freqs = (
        documents.withColumn("term", explode(array_distinct("terms")))
        .groupBy("term", "label")
        .count()
    )
    scores = doc_freqs.groupBy("term").agg(
        F.round(
            F.sum(observed / prior * observed) / F.sum(observed) - F.sum(observed), 6
        ).alias("score")
    )
    return sorted(
        row.term
        for row in scores.orderBy(desc("score"), "term").limit(num_terms).collect()
    )


def train_tfidf_random_forest(
    labelled_df: DataFrame, key_col: str, trees: int, fallback: str
) -> PipelineModel:
    """Train a random forest on TF-IDF weights of the array column `terms` to predict the low-cardinality `label`.

    Every term contributes to a hashed feature. The model adds a `predicted` column. With no labelled rows, it
    predicts `fallback`.
    """
    documents = repartition_deterministically(
        labelled_df.select(key_col, "terms", "label"), key_col, least_rows=5_000
    )
    classes = _distinct_labels(documents)
    if not classes:
        return _constant_model(fallback)
    count_vectorizer = count_vector_stage(
        _select_terms_by_chi_squared(documents, MAX_UNHASHED_TERMS), output="own"
    )
    assembler = VectorAssembler(inputCols=["own", "hashed"], outputCol="counts")
    vectorizer = PipelineModel(
        [count_vectorizer, _hashing_stage(HASHED_TREE_INPUTS, "hashed"), assembler]
    )
    counts = vectorizer.transform(documents).select(_class_index(classes), "counts")
    idf_model = IDF(inputCol="counts", outputCol="features").fit(counts)
    # Few terms are informative, so each split needs a large feature subset to be likely to include them.
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=12,
        featureSubsetStrategy="0.125",
        minWeightFractionPerNode=0.002,
        maxBins=4,
        maxMemoryInMB=32,
        seed=SEED,
    )
    return PipelineModel(
        [
            vectorizer,
            idf_model,
            forest.fit(idf_model.transform(counts)),
            _label_decoder_stage(classes),
        ]
    )
