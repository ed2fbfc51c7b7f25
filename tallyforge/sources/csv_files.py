"""Read and write CSV files with headers: lossless exports, deliveries with a declared schema, and type inference.

A multiline CSV file is not splittable, so it is read by a single task. Spark writes one file per partition, and
large multiline deliveries should likewise be split into many files.
"""

import csv
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    replace,
    when,
)
from pyspark.sql.types import StructType

from tallyforge.errors import DataError, SchemaError
from tallyforge.functions.parsing import NULL_TOKENS, null_if_token, parse_date
from tallyforge.operators.joins import lookup_join
from tallyforge.runtime import create_local_df
from tallyforge.sources.files import escape_glob, read_first_lines, glob_paths
from tallyforge.sources.schemas import Columns, to_ddl

SOURCE_ORDER = ("source_file", "source_offset", "source_row")

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Bit flags for the types a string can be parsed as. An integer is exact if it round-trips through bigint.
_EXACT, _INTEGER, _FLOAT, _DATE = 1, 2, 4, 8
_FLOAT_PATTERN = r"\A(?:[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?|NaN|-?Infinity)\z"


class InferredTable(NamedTuple):
    """A typed DataFrame and each column's inferred type: 'integer', 'float', 'date' or 'string'."""

    rows: DataFrame
    types: dict[str, str]


def write_csv(
    df: DataFrame, directory: str, null_value: str = "", empty_value: str = '""'
) -> None:
    """Write RFC 4180 CSV to a new directory. By default, null is an empty field and an empty string is `""`."""
    df.write.options(**_CSV_OPTIONS, nullValue=null_value, emptyValue=empty_value).csv(
        directory
    )


def _build_csv_reader(spark: SparkSession, multi_line: bool = True) -> DataFrameReader:
    return spark.read.options(**_CSV_OPTIONS, multiLine=multi_line)


def read_export(spark: SparkSession, directory: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv` losslessly."""
    # Spark reads an unquoted empty field as null regardless of `nullValue`, so a sentinel that matches no value
    # keeps quoted empty strings distinct from null.
    return (
        _build_csv_reader(spark)
        .options(nullValue=uuid.uuid4().hex, mode="FAILFAST")
        .schema(schema)
        .csv(directory)
    )


def read_delivery(
    spark: SparkSession,
    directory: str,
    keyword: str,
    columns: Columns,
    null_tokens: Sequence[str] = NULL_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Read the CSV files in `directory` whose names contain `keyword` (case-insensitive), parsing each once.

    A large file may be a directory of Spark part files; unless `multi_line` is set, it is also split across
    tasks. Files may have different column orders and extra columns, but a missing declared column raises
    `SchemaError`. Values that cannot be cast to their declared type become null. Sort by `SOURCE_ORDER` to
    restore the original row order.
    """
    name_glob = "".join(
        f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in f"*{keyword}*.csv"
    )
    pattern = f"{escape_glob(directory)}/{name_glob}"
    files = spark.read.text(pattern).inputFiles() if glob_paths(spark, pattern) else []
    layouts = {
        file: _get_column_indices(file, header, columns)
        for file, header in read_first_lines(spark, files).items()
    }
    if not layouts:
        return create_local_df(
            spark,
            [],
            to_ddl(columns | dict(zip(SOURCE_ORDER, ("string", "bigint", "bigint")))),
        )

    fields = [
        f"field_{position}" for position in range(max(map(max, layouts.values())) + 1)
    ]
    # An unused field triggers column pruning, so the parser selects by position and short rows are not malformed.
    reader = _build_csv_reader(spark, multi_line).schema(
        to_ddl(dict.fromkeys([*fields, "unread"], "string"))
    )
    raw_df = reader.csv(pattern).select(
        array(*fields).alias("fields"),
        _file_name(col("_metadata.file_path")),
        col("_metadata.file_block_start").alias("source_offset"),
        # A split is always scanned in the same order, so row IDs are stable across task retries.
        monotonically_increasing_id().alias("source_row"),
    )
    layouts_df = create_local_df(
        spark, layouts.items(), "file string, positions array<int>"
    )
    joined_df = lookup_join(
        raw_df,
        layouts_df.select(_file_name(col("file")), "positions"),
        "source_file",
        "fields",
    )
    positions = coalesce(
        "positions", raise_error(concat(lit("no header was read from "), "source_file"))
    )
    typed_cols = [
        null_if_token(col("fields")[positions[index]], null_tokens)
        .try_cast(data_type)
        .alias(name)
        for index, (name, data_type) in enumerate(columns.items())
    ]
    return joined_df.select(*typed_cols, *SOURCE_ORDER)


def _get_column_indices(file: str, header: str, columns: Columns) -> list[int]:
    header_names = [name.strip() for name in next(csv.reader([header]))]
    missing = [name for name in columns if name not in header_names]
    if missing:
        raise SchemaError(f"{file} lacks columns: {', '.join(missing)}")
    return [header_names.index(name) for name in columns]


def _file_name(uri: Column) -> Column:
    """Normalize a URI with no host, which Spark reports as "file:///a" in listings but "file:/a" in scans."""
    return replace(uri, lit(":///"), lit(":/")).alias("source_file")


def read_with_inferred_types(spark: SparkSession, directory: str) -> InferredTable:
    """Read CSV files with the same header, inferring the narrowest type that fits all values in each column.

    Integer columns with leading zeros or too many digits for a bigint are treated as identifiers and kept as strings.
    """
    if not glob_paths(spark, f"{escape_glob(directory)}/*.csv"):
        raise FileNotFoundError(f"no CSV export in {directory}")
    raw_df = (
        _build_csv_reader(spark)
        .options(enforceSchema=False, pathGlobFilter="*.csv")
        .csv(directory)
    )
    cells_df = raw_df.select(
        posexplode(array(*(raw_df[name] for name in raw_df.columns))).alias(
            "position", "cell"
        )
    )
    type_masks = dict(
        cells_df.groupBy("position")
        .agg(bit_and(_compatible_type_mask(col("cell"))))
        .collect()
    )
    if not type_masks:
        raise DataError(f"the CSV export in {directory} is empty")
    column_types = {
        name: _select_narrowest_type(type_masks[index] or 0)
        for index, name in enumerate(raw_df.columns)
    }
    typed_df = raw_df.select(
        *(
            raw_df[name].cast(spark_type)
            for name, (_, spark_type) in column_types.items()
        )
    )
    return InferredTable(
        typed_df,
        {name: inferred_type for name, (inferred_type, _) in column_types.items()},
    )


def _compatible_type_mask(text: Column) -> Column:
    return (
        when(text.rlike(r"\A(?:0|-?[1-9]\d{0,17})\z"), _EXACT | _INTEGER | _FLOAT)
        .when(text.rlike(r"\A-?\d+\z"), _INTEGER | _FLOAT)
        .when(text.rlike(_FLOAT_PATTERN), _FLOAT)
        .when(parse_date(text).isNotNull(), _DATE)
        .when(text.isNotNull(), 0)
    )


def _select_narrowest_type(type_mask: int) -> tuple[str, str]:
    if type_mask & _INTEGER:
        return "integer", "bigint" if type_mask & _EXACT else "string"
    if type_mask & _FLOAT:
        return "float", "double"
    return ("date", "date") if type_mask & _DATE else ("string", "string")
