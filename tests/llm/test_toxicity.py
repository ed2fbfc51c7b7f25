"""Test the factorization machine toxicity classifier on feature interactions, edge cases and missing labels."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from tallyforge.llm.factorization import FactorizationMachine, SparseRows
from tallyforge.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tallyforge.runtime import create_local_df
from tests.llm.support import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import rows_of, to_pandas

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_factorization_machine_counts_each_pairwise_interaction_once():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(-1.0, rng.normal(size=6), rng.normal(size=(3, 6)))
    features = [(0, 0.5), (2, 1.0), (5, 2.0)]
    rows = SparseRows(np.array([0, 0, 3, 3]), *map(np.array, zip(*features)))
    interaction_term = sum(
        model.factors[:, i] @ model.factors[:, j] * x * y
        for (i, x), (j, y) in combinations(features, 2)
    )
    log_odds = (
        np.array(
            [0, sum(model.weights[i] * x for i, x in features) + interaction_term, 0]
        )
        - 1
    )
    assert model.predict(rows) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_learns_interactions_that_a_linear_model_cannot(spark):
    # Each word is equally frequent in toxic and clean texts, so only word pairs separate the classes.
    label_by_pair = {
        "vermin neighbours": 1,
        "crush rivals": 1,
        "vermin rivals": 0,
        "crush neighbours": 0,
    }
    sampled_pairs = random.Random(0).choices(list(label_by_pair), k=1200)
    documents_df = make_documents_df(
        spark,
        make_document_rows(
            f"{generate_text(i, 12, 60)} {pair}" for i, pair in enumerate(sampled_pairs)
        ),
    )
    labels = np.array([label_by_pair[pair] for pair in sampled_pairs])
    train_labels_df = create_local_df(
        spark, enumerate(labels[:900].tolist()), LABEL_SCHEMA
    )

    def held_out_accuracy(num_factors):
        scores_pdf = to_pandas(
            score_toxicity(
                documents_df,
                train_toxicity(documents_df, train_labels_df, factors=num_factors),
            ),
            "doc_id",
        )
        return ((scores_pdf["score"] >= THRESHOLD) == labels)[900:].mean()

    assert held_out_accuracy(4) > 0.97 and held_out_accuracy(0) < 0.65


def test_handles_edge_case_documents_and_labels(spark):
    rows = (
        make_document_rows(
            generate_text(i, 20) + " “ÍDIOTA”" * (i % 4 == 0) for i in range(200)
        )
        + make_edge_case_rows()
    )
    rows += [(500, f"{generate_text(500, 100_000)} ídiotas", None)]
    labels = [(i, int(i % 4 == 0)) for i in range(160)] + [
        (0, 0),
        (None, 1),
        (161, None),
        (777, 1),
        (9001, 0),
    ]
    documents_df = make_documents_df(spark, rows)
    model = train_toxicity(
        documents_df,
        create_local_df(
            spark, labels + [(9000, 0), (9004, 0), (9005, 0)], LABEL_SCHEMA
        ),
    )
    assert all(
        0 <= score <= 1
        for score, in rows_of(score_toxicity(documents_df, model), "score")
    )
    clean_rows = [row for row in rows if "diota" not in (row[1] or "").lower()]
    assert rows_of(drop_toxic(documents_df, model)) == rows_of(
        make_documents_df(spark, clean_rows)
    )


def test_model_trained_without_labels_drops_no_documents(spark):
    documents_df = make_documents_df(spark, make_edge_case_rows())
    assert drop_toxic(
        documents_df,
        train_toxicity(documents_df, create_local_df(spark, [], LABEL_SCHEMA)),
    ).count() == len(make_edge_case_rows())
