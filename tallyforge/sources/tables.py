"""Readers for raw tables, stored under one directory as `<name>.parquet` files or directories."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.sources.files import escape_glob
from tallyforge.sources.schemas import TABLES, to_ddl, require_types


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(f"{data_dir}/{name}.parquet")


def validate_table_schemas(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Raise `SchemaError` if a table's files do not have the declared columns and types."""
    for name in names:
        require_types(
            spark.read.parquet(f"{data_dir}/{name}.parquet"), TABLES[name], name
        )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a raw table as a file stream, oldest files first."""
    # The file source treats a plain path as a directory, whereas a glob can also match a single file.
    pattern = f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    reader = spark.readStream.schema(to_ddl(TABLES[name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, files over a week older than the newest are ignored. Raise the limit so late files are still read.
    return reader.option("maxFileAge", "36500d").parquet(pattern)
