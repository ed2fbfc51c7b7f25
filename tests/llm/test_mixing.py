"""Tests for data mixing: per-source token targets, the schedule and the output rows."""

import re
from collections import Counter
from itertools import cycle

import numpy as np
import pandas as pd
import pytest
from tallyforge.llm.mixing import apply_mix, weights_by_name, plan_mix, cyclic_weights
from tests.llm.support import make_documents_df, generate_text
from tests.support import rows_of, to_pandas

SOURCES = ["hot"] * 6 + ["a", "B", "web", "web", "😀", "～", None]
ROWS = [(i, generate_text(i, i % 90), SOURCES[i % len(SOURCES)]) for i in range(900)]


def count_tokens(text):
    return len(re.findall(r"[^ \t-\r]+", text or ""))


def reference_targets(rows):
    token_counts = Counter()
    for _, text, source in rows:
        token_counts[source] += count_tokens(text)
    weights = dict(
        zip(
            sorted(token_counts, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    targets = {}
    while True:
        tokens_per_weight = (1.5 * token_counts.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * tokens_per_weight > 2 * token_counts[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * tokens_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * token_counts[source]
            del weights[source]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(
        make_documents_df(spark, ROWS),
        cyclic_weights((5, 2, 1)),
        1.5,
        2,
        block_words=32,
    )


def test_every_schedule_prefix_preserves_source_proportions(mix):
    schedule_pdf = to_pandas(mix.schedule, "slot", "offset").fillna({"source": "null"})
    assert (
        schedule_pdf.groupby("slot")["words"].cumsum() - schedule_pdf["words"]
    ).equals(schedule_pdf["offset"])
    slots = schedule_pdf.groupby(["slot", "source"], as_index=False)["words"].sum()
    assert (
        slots["slot"].is_unique
        and (slots["words"][slots.duplicated("source", keep="last")] == 32).all()
    )
    one_hot = pd.get_dummies(slots["source"])
    assert (
        np.abs(
            one_hot.cumsum() - np.outer(np.arange(1, len(one_hot) + 1), one_hot.mean())
        ).max(axis=None)
        < 5
    )


def test_plan_is_independent_of_row_order_and_partitioning(spark, mix):
    repartitioned_mix = plan_mix(
        make_documents_df(spark, ROWS[::-1], 7),
        cyclic_weights((5, 2, 1)),
        1.5,
        2,
        block_words=32,
    )
    assert rows_of(repartitioned_mix.schedule) == rows_of(mix.schedule)


def test_mixed_rows_are_intact_and_within_half_a_document_of_each_target(spark, mix):
    mixed_rows = rows_of(apply_mix(make_documents_df(spark, ROWS), mix))
    assert set(mixed_rows) <= set(ROWS) and set(Counter(mixed_rows).values()) == {1, 2}
    for source, target in reference_targets(ROWS).items():
        assert sum(
            count_tokens(row[1]) for row in mixed_rows if row[2] == source
        ) == pytest.approx(target, abs=45)


def test_weights_by_name_excludes_unlisted_sources(spark):
    rows = [
        (1, "a " * 100, "web"),
        (2, "b " * 10, "books"),
        (3, "c " * 90, "spam"),
        (4, "d " * 40, None),
    ]
    mix_plan = plan_mix(
        make_documents_df(spark, rows),
        weights_by_name({"web": 1, "books": 3}),
        budget_share=0.25,
    )
    assert rows_of(mix_plan.usage, "doc_id", "taken") == [
        (1, 50),
        (2, 10),
        (3, 0),
        (4, 0),
    ]
