"""Data quality checks, pre-publication validation and table profiling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    btrim,
    coalesce,
    col,
    collect_list,
    countDistinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnan,
    lit,
    percentile_approx,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from tallyforge.errors import DataError
from tallyforge.functions.arithmetic import null_as_false, percent
from tallyforge.operators.shaping import melt_numeric_columns, union_by_name
from tallyforge.runtime import materialize, create_local_df

QUARTILE_ACCURACY = 1000
DISTINCT_SKETCH_BITS = 16


def is_missing(df: DataFrame, name: str) -> Column:
    """Return a boolean column that is true where the named column is null or NaN."""
    is_float = isinstance(df.schema[name].dataType, DoubleType | FloatType)
    return col(name).isNull() | isnan(name) if is_float else col(name).isNull()


def count_failures(
    df: DataFrame, checks: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Count the rows that fail each check in a single pass. `checks` is keyed by `(check_name, column_name)`."""
    results = [
        struct(
            lit(check).alias("check_name"),
            lit(column).alias("column_name"),
            count_if(failure_condition).alias("failures"),
        )
        for (check, column), failure_condition in checks.items()
    ]
    counts_df = df.agg(F.count("*").alias("rows"), array(*results).alias("results"))
    return (
        counts_df.select("rows", inline("results"))
        .withColumns(
            {
                "failure_pct": percent("failures", "rows", 0),
                "passed": col("failures") == 0,
            }
        )
        .drop("rows")
    )


def enforce_rules(df: DataFrame, rules: Mapping[str, Column], dataset_name: str) -> int:
    """Raise `DataError` if any rule is false or null for any row; otherwise return the row count."""
    row_count, *failures = df.agg(
        F.count("*"), *(count_if(~null_as_false(rule)) for rule in rules.values())
    ).first()
    violations = [
        f"{name} ({count} rows)" for name, count in zip(rules, failures) if count
    ]
    if violations:
        raise DataError(f"{dataset_name} breaks its rules: {'; '.join(violations)}")
    return row_count


def require_row_count(df: DataFrame, expected: int, dataset_name: str) -> None:
    """Raise `DataError` if the row count differs from `expected`."""
    actual = df.count()
    if actual != expected:
        raise DataError(
            f"{dataset_name} has {actual} rows where {expected} were expected"
        )


def has_min_distinct_rows(df: DataFrame, min_count: int) -> bool:
    """Return whether the DataFrame has at least `min_count` distinct rows.

    An approximate count runs first, so the exact count and its shuffle are only needed at low cardinality.
    """
    approx_count = df.agg(approx_count_distinct(xxhash64(*df.columns))).first()[0]
    return approx_count > 4 * min_count or df.distinct().count() >= min_count


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's `data_type`, `total_rows`, and `missing`, `blank` and `zero` counts in a single pass."""

    def build_column_stats(field: StructField) -> Column:
        value = df[field.name]
        zero_count = lit(0).cast("bigint")
        is_string = isinstance(field.dataType, StringType)
        is_numeric = isinstance(field.dataType, NumericType)
        return struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("total_rows"),
            count_if(is_missing(df, field.name)).alias("missing"),
            (
                count_if(btrim(value, lit(" \t\r\n")) == "")
                if is_string
                else zero_count
            ).alias("blank"),
            (count_if(value == 0) if is_numeric else zero_count).alias("zero"),
        )

    return df.agg(array(*map(build_column_stats, df.schema)).alias("columns")).select(
        inline("columns")
    )


def quality_report(df: DataFrame) -> DataFrame:
    """Extend `count_missing_values` with percentages and exact distinct counts.

    `position` ranks the columns by missing count, highest first.
    """
    string_df = df.select(*(df[name].cast("string") for name in df.columns))
    grouped = string_df.unpivot([], None, "column_name", "value").groupBy("column_name")
    counts_df = count_missing_values(df)
    rank_window = Window.orderBy(desc("missing"), "column_name")
    return counts_df.join(
        grouped.agg(countDistinct("value").alias("distinct")), "column_name", "left"
    ).select(
        "column_name",
        "data_type",
        row_number().over(rank_window).alias("position"),
        *counts_df.columns[2:],
        coalesce("distinct", lit(0)).alias("distinct_values"),
        *(
            percent(name, "total_rows", 0).alias(f"{name}_pct")
            for name in ("missing", "blank", "zero")
        ),
    )


def profile_table(
    df: DataFrame, numeric_cols: Sequence[str], text_cols: Sequence[str], top_n: int = 5
) -> DataFrame:
    """Return moments and approximate quartiles per numeric column, and the most frequent values per text column."""
    names_df = create_local_df(
        df.sparkSession,
        [(name,) for name in (*numeric_cols, *text_cols)],
        "column_name string",
    )
    profiles_df = union_by_name(
        [_profile_numbers(df, numeric_cols), _profile_texts(df, text_cols, top_n)]
    )
    return names_df.join(profiles_df, "column_name", "left").fillna(
        0, ["present", "distinct_values"]
    )


def _profile_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values_df = melt_numeric_columns(df, columns, "column_name").where(
        col("value").isNotNull()
    )
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
    approx_distinct = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("value"), DISTINCT_SKETCH_BITS)
    )
    return values_df.groupBy("column_name").agg(
        F.count("*").alias("present"),
        approx_distinct.alias("distinct_values"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("sd"),
        F.min("value").alias("minimum"),
        *(quartiles[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))),
        F.max("value").alias("maximum"),
    )


def _profile_texts(df: DataFrame, columns: Sequence[str], top_n: int) -> DataFrame:
    values_df = df.unpivot([], list(columns), "column_name", "value").where(
        col("value").isNotNull()
    )
    counts_df = materialize(values_df.groupBy("column_name", "value").count())
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("count").alias("present"), F.count("*").alias("distinct_values")
    )
    # Spark pushes the row_number limit below the shuffle, so each task emits at most `top_n` rows per column.
    rank = row_number().over(
        Window.partitionBy("column_name").orderBy(desc("count"), "value")
    )
    top_entries = sort_array(collect_list(struct("place", "value", "count")))
    top_values_df = (
        counts_df.withColumn("place", rank)
        .where(col("place") <= top_n)
        .groupBy("column_name")
        .agg(
            top_entries["value"].alias("top_values"),
            top_entries["count"].alias("top_counts"),
        )
    )
    return totals_df.join(top_values_df, "column_name")
