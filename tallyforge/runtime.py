"""Spark runtime utilities: shared storage, reliable checkpoints and concurrent actions."""

import logging
import tempfile
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 10
BUCKET_BYTES = 8 * 2**20
MAX_BUCKETS_PER_SPLIT = 16

Result = TypeVar("Result")

log = logging.getLogger(__name__)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyforge-"))
    return configured_dir or sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_iteration(df: DataFrame) -> DataFrame:
    """Checkpoint the state of an iterative algorithm and reset its size estimate.

    A checkpoint inherits the estimate and every join multiplies it, so its digit count grows exponentially
    across iterations, until query planning takes longer than execution.
    """
    spark, jdf = df.sparkSession, materialize(df)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate one bucket per `BUCKET_BYTES` scanned, capped per input split as Spark's size estimate is unreliable."""
    spark = df.sparkSession
    num_splits = df.rdd.getNumPartitions()
    buckets_by_size = (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        // BUCKET_BYTES
    )
    num_buckets = max(
        min(buckets_by_size, MAX_BUCKETS_PER_SPLIT * num_splits), num_splits, 1
    )
    return min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def materialize_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize `df` as Parquet bucketed by `key`, so a join on that key only shuffles the other side.

    Spark only supports bucketing for tables. An external table is used, so its files stay readable after it is dropped.
    """
    spark = df.sparkSession
    table_name = f"tallyforge_{uuid.uuid4().hex}"
    df.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=make_unique_path(spark, "buckets")
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def cached(stored: DataFrame) -> Iterator[None]:
    """Temporarily cache a materialized DataFrame in columnar format, preserving partitioning and row order."""
    stored.persist()
    try:
        yield
    finally:
        stored.unpersist()


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with too few partitions across all cores, ahead of expensive per-row work.

    Text compresses so well that a few files can take minutes to parse. Large scans are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, key)
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions on up to `max_workers` threads and return their results in order.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_with_retries(
    action: Callable[[], Result], attempts: int, pause_seconds: float = 1.0
) -> Result:
    """Run an idempotent action, retrying with linear backoff on Spark or storage errors."""
    for attempt in range(1, attempts):
        try:
            return action()
        except (OSError, Py4JJavaError, PySparkException) as error:
            log.warning("attempt %d of %d failed: %s", attempt, attempts, error)
            time.sleep(pause_seconds * attempt)
    return action()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation from a few rows of metrics or model parameters. Reading it triggers no Spark job."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
