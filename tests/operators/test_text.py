"""Tests for the text operators. All text is synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.sql.functions import col, concat, concat_ws, lit, split, when

from tallyforge.operators.learning.training import assign_fold
from tallyforge.operators.text.classifiers import (
    FOLDS,
    train_naive_bayes,
    train_tfidf_random_forest,
)
from tallyforge.operators.text.terms import frequent_terms, ngram_stage, term_counts
from tallyforge.runtime import materialize, create_local_df
from tests.support import rows_of


def test_term_counts_do_not_truncate_long_documents(spark):
    texts_df = create_local_df(
        spark,
        [(1, "Ha, " * 200_000 + "thé end"), (2, None), (3, "…")],
        "id int, text string",
    )
    documents_df = ngram_stage("text").transform(texts_df)
    counts = dict(rows_of(term_counts(documents_df, "terms"), "term", "occurrences"))
    assert counts == {
        "ha": 200_000,
        "ha ha": 199_999,
        "ha th": 1,
        "th": 1,
        "th end": 1,
        "end": 1,
    }
    assert frequent_terms(documents_df, "terms", 3) == ["end", "ha", "ha ha"]


def test_ngram_stage_emits_overlapping_ngrams(spark):
    (row,) = (
        ngram_stage("text", longest=3)
        .transform(create_local_df(spark, [("A b-c 4!",)], "text string"))
        .collect()
    )
    assert row.terms == ["a", "b", "c", "4", "a b", "b c", "c 4", "a b c", "b c 4"]


def test_two_pass_cross_validation_equals_one_fit_per_fold(spark):
    text_col = concat_ws(
        " ", *(concat(lit("w"), col("id") % modulus) for modulus in (4, 7, 11))
    )
    label_col = when((col("id") % 4 == 0) | (col("id") % 9 == 0), "b").otherwise("a")
    labelled_df = spark.range(0, 90, 1, 1).withColumns(
        {"text": text_col, "label": label_col}
    )
    model, accuracies = train_naive_bayes(
        labelled_df, "id", "text", 40, [0.1, 1.0], fallback="a"
    )
    label_index = (col("label") == "b").cast("int").alias("label")
    features_df = materialize(
        model.transform(labelled_df).select(
            assign_fold("id", FOLDS), label_index, "features"
        )
    )
    num_correct = 0
    for fold in range(FOLDS):
        fold_model = NaiveBayes(smoothing=0.1).fit(
            features_df.where(col("fold") != fold)
        )
        num_correct += (
            fold_model.transform(features_df.where(col("fold") == fold))
            .where("prediction = label")
            .count()
        )
    assert accuracies[0.1] == pytest.approx(num_correct / 90)


def test_classifiers_use_predictive_term_outside_1000_most_frequent(spark):
    filler_texts = [
        " ".join(f"word{word}" for word in word_ids)
        for word_ids in np.random.default_rng(0).integers(0, 200, (1000, 30))
    ]
    filler_texts[:2] = ["".join(f"word{word} " for word in range(1100)) * 130] * 2
    rows = [
        (i, text + " superb" * (i % 4 == 1), "good" if i % 4 == 1 else "bad")
        for i, text in enumerate(filler_texts)
    ]
    labelled_df = create_local_df(spark, rows, "id bigint, text string, label string")
    bayes_model = train_naive_bayes(
        labelled_df, "id", "text", None, [0.1], fallback="bad"
    ).model
    test_df = create_local_df(spark, [("word1",), ("word1 superb",)], "text string")
    assert rows_of(bayes_model.transform(test_df), "text", "predicted") == [
        ("word1", "bad"),
        ("word1 superb", "good"),
    ]
    tokenized_df = labelled_df.withColumn("terms", split("text", " "))
    forest_model = train_tfidf_random_forest(
        tokenized_df.where("id < 800"), "id", 50, fallback="bad"
    )
    assert (
        forest_model.transform(tokenized_df)
        .where("id >= 800 AND predicted != label")
        .count()
        < 10
    )
