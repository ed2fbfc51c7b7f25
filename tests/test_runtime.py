"""Tests for the shared checkpoint directory, concurrent actions and retries."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyforge import runtime


def test_checkpoints_are_written_to_configured_dir(spark):
    shared_dir = Path(spark.conf.get(runtime.CHECKPOINT_DIR_KEY))
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    materialized_df = runtime.materialize(spark.range(3))
    assert (
        set(shared_dir.glob("*/rdd-*")) - checkpoints_before
        and materialized_df.count() == 3
    )
    assert Path(runtime.make_unique_path(spark, "scratch")).parent == shared_dir


def test_materialize_bucketed_writes_to_shared_dir_and_leaves_catalog_unchanged(spark):
    tables_before = spark.catalog.listTables()
    bucketed_df = runtime.materialize_bucketed(spark.range(10), "id", 3)
    assert spark.catalog.listTables() == tables_before and sorted(
        row.id for row in bucketed_df.collect()
    ) == list(range(10))
    assert all(
        spark.conf.get(runtime.CHECKPOINT_DIR_KEY) in path
        for path in bucketed_df.inputFiles()
    )


def test_bucket_count_scales_with_input_size(spark):
    rows_per_bucket = runtime.BUCKET_BYTES // 8
    counts = [
        runtime.estimate_bucket_count(spark.range(0, size * rows_per_bucket, 1, 2))
        for size in (0, 1, 20, 10**6)
    ]
    assert counts == [1, 2, 20, 2 * runtime.MAX_BUCKETS_PER_SPLIT]


def test_shared_dir_has_no_local_fallback_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(session)


def test_spread_repartitions_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    many_partitions_df = spark.range(0, 100, 1, 3 * parallelism)
    assert runtime.spread(many_partitions_df, "id") is many_partitions_df
    assert (
        runtime.spread(spark.range(0, 100, 1, 1), "id").rdd.getNumPartitions()
        == parallelism
    )


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    other_action = Mock()
    with pytest.raises(KeyError):
        runtime.run_concurrently(
            spark, [lambda: {}["absent"], lambda: other_action(spark.range(5).count())]
        )
    other_action.assert_called_once_with(5)


def test_retries_io_errors_but_not_programming_errors():
    assert (
        runtime.run_with_retries(
            Mock(side_effect=[OSError, OSError, "done"]), attempts=3, pause_seconds=0
        )
        == "done"
    )
    for failures in ([OSError] * 3, [KeyError]):
        with pytest.raises(failures[0]):
            runtime.run_with_retries(
                Mock(side_effect=[*failures, "done"]), attempts=3, pause_seconds=0
            )
