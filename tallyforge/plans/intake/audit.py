"""Data quality audit of landing files before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, inline, size, struct, when

from tallyforge.functions.arithmetic import case_when
from tallyforge.functions.parsing import split_csv_line
from tallyforge.plans.intake.feeds import FEEDS
from tallyforge.sources.landing import content_lines, file_name, header_line
from tallyforge.sources.tables import read_table


def audit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's feed, missing columns, and total and malformed record counts.

    Files that match no feed are listed with nulls. Each file is validated within its own row, without a shuffle.
    """
    feed_name = case_when((feed.claims(file_name()), feed.name) for feed in FEEDS)
    header = header_line()
    metadata = struct(
        feed_name.alias("feed"),
        header.alias("header"),
        size(split_csv_line(header)).alias("width"),
    )
    files = read_table(spark, data_dir, "landing_files").select(
        "path", "content", inline(array(metadata))
    )

    missing_columns = case_when(
        (
            col("feed") == feed.name,
            feed.missing_columns(feed.column_names(col("header"))),
        )
        for feed in FEEDS
    )
    records = F.filter(content_lines(), lambda line, index: (index > 0) & (line != ""))
    malformed = F.filter(
        "lines", lambda line: size(split_csv_line(line)) != col("width")
    )
    return files.withColumn("lines", when(col("feed").isNotNull(), records)).select(
        "path",
        "feed",
        missing_columns.alias("missing_columns"),
        array_size("lines").cast("bigint").alias("records"),
        array_size(malformed).cast("bigint").alias("malformed"),
    )
