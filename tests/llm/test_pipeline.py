"""Test the corpus pipeline stages on edge-case input."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of, to_pandas

STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize("name", STAGES)
def test_stage_preserves_schema_and_row_values_on_edge_cases(spark, sample_dir, name):
    input_df = with_conflicting_columns(
        make_documents_df(
            spark,
            make_document_rows(generate_text(i, 40) for i in range(30))
            + make_edge_case_rows(),
        )
    )
    output_df = STAGES[name](spark, input_df, sample_dir)
    if name == "sharding":
        assert output_df.columns[-2:] == ["shard", "slot"]
        input_df, output_df = input_df.drop("shard", "slot"), output_df.drop(
            "shard", "slot"
        )
    input_counts, output_counts = (
        Counter(map(repr, df.collect())) for df in (input_df, output_df)
    )
    assert output_df.dtypes == input_df.dtypes and set(output_counts) <= set(
        input_counts
    )
    if name == "near_dedup":
        assert output_counts.total() == len(output_counts) == input_counts.total() - 4
    elif name != "mixing":
        assert output_counts == input_counts
