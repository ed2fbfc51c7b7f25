"""Helpers for building test tables and comparing Spark output with expected results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import permutations
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tallyforge.sources.schemas import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _to_arrow_array(values: list, data_type: str) -> pa.Array:
    if data_type.startswith("decimal"):
        precision, scale = map(
            int, data_type.removeprefix("decimal(").removesuffix(")").split(",")
        )
        strings = pa.array([None if value is None else str(value) for value in values])
        return strings.cast(pa.decimal128(precision, scale))
    column = (
        pa.array(values).cast(pa.timestamp("us"))
        if data_type == "timestamp"
        else pa.array(values)
    )
    return column.cast(_ARROW_TYPES[data_type])


def add_table_file(data_dir: Path | str, table: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet part file to a raw table. Omitted columns are null; dates may be given as strings."""
    rows, table_dir = list(rows), Path(data_dir, f"{table}.parquet")
    assert all(set(row) <= set(TABLES[table]) for row in rows)
    table_dir.mkdir(parents=True, exist_ok=True)
    columns = {
        name: _to_arrow_array([row.get(name) for row in rows], dtype)
        for name, dtype in TABLES[table].items()
    }
    pq.write_table(
        pa.table(columns),
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_tables(data_dir: Path | str, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to `data_dir` and return its path. Tables not passed in are written empty."""
    for name in TABLES:
        add_table_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def to_records(table: Sequence[tuple]) -> list[dict]:
    """Convert tuples to dicts, using the first tuple as the header."""
    return [dict(zip(table[0], row, strict=True)) for row in table[1:]]


def write_files(output_dir: Path, contents_by_name: Mapping[str, str]) -> str:
    """Create `output_dir`, write the given text files to it and return its path."""
    output_dir.mkdir()
    for name, text in contents_by_name.items():
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def make_landing_row(path: str, minute: int, *lines: str) -> dict:
    """Build a `landing_files` row."""
    return {
        "path": path,
        "arrived_at": f"2024-01-01 00:{minute:02d}:00",
        "content": "\n".join(lines),
    }


def make_waste_change(minute: int, record_id: int, kind: str, **values: object) -> dict:
    """Build a `waste_changes` row, using `minute` for both the change ID and the timestamp."""
    ordering_fields = {
        "change_id": minute,
        "changed_at": f"2024-01-01 00:{minute:02d}:00",
    }
    return {
        **ordering_fields,
        "registro_id": record_id,
        "change_type": kind,
        "cantidad": 1,
        **values,
    }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with every raw table registered as a view."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def rewrite_table(
    data_dir: str, output_dir: Path, table: str, **column_exprs: str
) -> str:
    """Copy the raw tables to `output_dir`, sorting `table` descending and overriding columns with SQL expressions."""
    connection = connect_duckdb(data_dir)
    output_dir.mkdir()
    for name, columns in TABLES.items():
        select_list = ", ".join(
            f"{column_exprs.get(column, column)} AS {column}" for column in columns
        )
        query = (
            f"SELECT {select_list} FROM {name} ORDER BY 1 DESC"
            if name == table
            else f"FROM {name}"
        )
        connection.sql(query).write_parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def query_duckdb(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query against the raw tables, returning dates as `datetime.date`."""
    return connect_duckdb(data_dir).sql(sql).df(date_as_object=True)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    """Assert that `df` has exactly the expected rows, within numeric tolerance. `expected` must be sorted."""

    def approx_if_numeric(value: object) -> object:
        return pytest.approx(value) if isinstance(value, int | float) else value

    actual = rows_of(df)
    assert actual == [tuple(map(approx_if_numeric, row)) for row in expected], actual


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows match a DuckDB query, ignoring row order and floating-point rounding."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    mismatches = [
        pair
        for pair in zip(_sorted_rows(actual), _sorted_rows(expected))
        if not _values_match(*pair)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, from_arrow_type(field.type, True).simpleString())
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_correlations(correlation_df: DataFrame, pdf: pd.DataFrame) -> None:
    """Assert that correlations and pairwise non-null counts match pandas for every pair of distinct columns."""
    rows = correlation_df.collect()
    expected = pdf.corr()
    non_null = pdf.notna().astype(int)
    assert sorted(row[:2] for row in rows) == sorted(permutations(pdf.columns, 2))
    for a, b, pair_count, correlation, *_ in rows:
        assert pair_count == non_null[a] @ non_null[b] and _values_match(
            correlation, expected[a][b]
        )


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC from ranks, as the fraction of correctly ordered positive-negative pairs."""
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def z_scores(pdf: pd.DataFrame, fill_first: bool = True) -> np.ndarray:
    """Standardise columns and set missing values to 0. `fill_first` imputes before computing the standard deviation."""
    centred = pdf.astype(float) - pdf.astype(float).mean()
    return (
        (centred / (centred.fillna(0) if fill_first else centred).std(ddof=0))
        .fillna(0)
        .to_numpy()
    )


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between two sets of points."""
    return ((points[:, None] - other_points[None]) ** 2).sum(axis=2)


def nearest_centroid_agreement(points: np.ndarray, labels: pd.Series) -> float:
    """Return the fraction of points assigned to the cluster with the nearest centroid."""
    centroids = pd.DataFrame(points).groupby(labels.to_numpy()).mean()
    return (
        centroids.index[squared_distances(points, centroids.to_numpy()).argmin(axis=1)]
        == labels
    ).mean()


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a formatted string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
