"""Parse CSV files that sites upload to the landing zone, represented as rows of `path`, `arrived_at` and `content`.

Each file has its own header, so columns are resolved by name per file. `from_csv` reads by position and can
neither do that nor count a record's fields.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    explode,
    floor,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    try_validate_utf8,
)

from tallyforge.functions.arithmetic import case_when, null_as_false
from tallyforge.functions.parsing import (
    split_csv_line,
    unquote_csv_field,
    null_if_token,
)

ARRIVAL_ORDER = ("arrived_at", "path", "line")
LINES_PER_BLOCK = 10_000


@dataclass(frozen=True)
class Feed:
    """A landing zone feed, defined by its file name pattern and required columns."""

    name: str
    name_pattern: str
    columns: tuple[str, ...]
    any_header_case: bool = False

    def claims(self, name: Column) -> Column:
        """Return whether a file name matches the feed's pattern."""
        return name.rlike(rf"(?is)\A(?:{self.name_pattern})\.csv\z")

    def column_names(self, header: Column) -> Column:
        """Parse the column names from a header line, lowercasing them if `any_header_case` is set."""
        return transform(
            split_csv_line(lower(header) if self.any_header_case else header),
            unquote_csv_field,
        )

    def missing_columns(self, header_names: Column) -> Column:
        """Return the required columns missing from `header_names`, in declaration order."""
        return array_except(lit(list(self.columns)), header_names)


def read_landing_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Read a landing directory recursively, one row per file. Content that is not valid UTF-8 becomes null."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    content = try_validate_utf8(col("content").cast("string"))
    return files_df.select(
        "path", col("modificationTime").alias("arrived_at"), content.alias("content")
    )


def file_name() -> Column:
    """Extract the file name from `path`."""
    return substring_index("path", "/", -1)


def header_line() -> Column:
    """Return the first line of `content`, or an empty string if the file has no text."""
    return regexp_replace(
        substring_index(coalesce("content", lit("")), "\n", 1), r"\r\z", ""
    )


def content_lines() -> Column:
    """Split `content` into lines, including the header."""
    return split(replace(coalesce("content", lit("")), lit("\r\n"), lit("\n")), "\n")


def _with_header_columns(files_df: DataFrame, feed: Feed) -> DataFrame:
    return (
        files_df.where(feed.claims(file_name()))
        .withColumn("names", feed.column_names(header_line()))
        .withColumn("missing_columns", feed.missing_columns(col("names")))
    )


def find_invalid_files(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's files that fail header validation, with their missing columns."""
    invalid_df = _with_header_columns(files_df, feed).where(size("missing_columns") > 0)
    return invalid_df.select("path", "arrived_at", "missing_columns")


def parse_feed_records(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's valid files into one row per record, with the feed's columns as trimmed strings or null.

    `arrived_at`, `path`, `line` and the raw `record` provide lineage. `well_formed` is false if the record's
    field count differs from the header's.
    """
    valid_df = _with_header_columns(files_df, feed).where(size("missing_columns") == 0)
    column_indices = array(
        *(array_position("names", name).cast("int") - 1 for name in feed.columns)
    )
    layout_df = valid_df.withColumns({"places": column_indices, "width": size("names")})
    lines_df = layout_df.select(
        "arrived_at",
        "path",
        "places",
        "width",
        posexplode(content_lines()).alias("index", "record"),
    )
    # Parsing a line costs far more than shuffling it, so repartition large files into blocks of lines.
    block_id = floor(col("index") / LINES_PER_BLOCK)
    records_df = lines_df.where((col("index") > 0) & (col("record") != "")).repartition(
        "path", block_id
    )
    fields = transform(
        split_csv_line("record"), lambda field: null_if_token(unquote_csv_field(field))
    )
    # A generator is evaluated once per row. As a plain projection, the split would be inlined into every filter
    # that Catalyst pushes down.
    return records_df.withColumn("fields", explode(array(fields))).select(
        "arrived_at",
        "path",
        (col("index") + 1).alias("line"),
        "record",
        (size("fields") == col("width")).alias("well_formed"),
        *(
            get("fields", get("places", index)).alias(name)
            for index, name in enumerate(feed.columns)
        ),
    )


def rejection_reason(rules: Mapping[str, Column]) -> Column:
    """Return a record's rejection reason: 'field count' or the first column that fails its validation rule."""
    violations = [(~null_as_false(rule), name) for name, rule in rules.items()]
    return case_when([(~col("well_formed"), "field count"), *violations])
