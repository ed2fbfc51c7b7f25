"""Feature engineering as SQL expressions with the fitted means, scales and categories inlined as literals.

Fitting takes one aggregation for all numeric columns and one for all categorical columns. The transform is a
plain projection that handles nulls, NaN and unseen categories, and is saved with the model as a single stage.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    expr,
    lit,
    percentile_approx,
    stddev_pop,
)
from pyspark.sql.types import IntegralType

from tallyforge.functions import ColumnLike
from tallyforge.functions.arithmetic import present

MEDIAN_ACCURACY = 10_000

# Maps each feature name to the SQL expression that computes it as a double.
Features = dict[str, str]
# Maps each categorical column name to its distinct values as strings.
Levels = Mapping[str, Sequence[str]]


class Moments(NamedTuple):
    """Mean, population standard deviation and range of a column's finite values; None if it has none."""

    mean: float | None
    sd: float | None
    minimum: float | None
    maximum: float | None


def sql_double(value: float) -> str:
    """Format `value` as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def _finite_or_null_sql(name: str) -> str:
    return f"IF(ABS(DOUBLE(`{name}`)) < DOUBLE('inf'), DOUBLE(`{name}`), NULL)"


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column in a single pass."""
    finite_df = df.selectExpr(
        *(f"{_finite_or_null_sql(name)} AS `{name}`" for name in columns)
    )
    row = finite_df.agg(
        *(array(avg(c), stddev_pop(c), F.min(c), F.max(c)) for c in columns)
    ).first()
    return {name: Moments(*stats) for name, stats in zip(columns, row)}


def approximate_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Compute each column's approximate median in a single pass: an observed value within 0.01% rank error."""
    row = df.agg(
        *(percentile_approx(present(name), 0.5, MEDIAN_ACCURACY) for name in columns)
    ).first()
    return dict(zip(columns, row))


def category_levels(
    df: DataFrame, columns: Sequence[str], drop_first: bool = False
) -> Levels:
    """Return each column's sorted distinct non-null values as strings, optionally dropping the first."""
    strings_df = df.select(*(df[name].cast("string") for name in columns))
    level_rows = (
        strings_df.unpivot([], None, "name", "level").dropna().distinct().collect()
    )
    sort_keys = {
        name: int if isinstance(df.schema[name].dataType, IntegralType) else str
        for name in columns
    }
    levels = {
        name: [level for column, level in level_rows if column == name]
        for name in columns
    }
    return {
        name: sorted(levels[name], key=sort_keys[name])[drop_first:] for name in columns
    }


def passthrough_features(columns: Sequence[str]) -> Features:
    """Pass numeric columns through as doubles. The columns must have no missing values."""
    return {name: f"DOUBLE(`{name}`)" for name in columns}


def imputed_features(fill_values: Mapping[str, float | None]) -> Features:
    """Impute missing numeric values with each column's fill value, or with 0 if that is None."""
    return {
        name: f"COALESCE({_finite_or_null_sql(name)}, {sql_double(fill or 0)})"
        for name, fill in fill_values.items()
    }


def mean_imputed_features(moments: Mapping[str, Moments]) -> Features:
    """Impute missing numeric values with the column mean."""
    return imputed_features({name: stats.mean for name, stats in moments.items()})


def standardised_features(moments: Mapping[str, Moments]) -> Features:
    """Standardise numeric columns to z-scores. Missing values and constant columns map to 0."""

    def z_score(name: str, stats: Moments) -> str:
        if stats.minimum == stats.maximum:
            return "0D"
        return f"COALESCE(({_finite_or_null_sql(name)} - {sql_double(stats.mean)}) / {sql_double(stats.sd)}, 0D)"

    return {name: z_score(name, stats) for name, stats in moments.items()}


def indicator_names(levels: Levels) -> list[str]:
    """Return the feature name `<column>_<level>` for every level."""
    return [f"{name}_{level}" for name, values in levels.items() for level in values]


def indicator_features(levels: Levels) -> Features:
    """One-hot encode columns with up to a few hundred levels. Null and unseen values encode as all zeros."""
    # Levels come from the data, so they are hex-encoded to prevent SQL injection.
    conditions = (
        f"STRING(`{name}`) = STRING(X'{level.encode().hex()}')"
        for name in levels
        for level in levels[name]
    )
    return {
        name: f"IF({condition}, 1D, 0D)"
        for name, condition in zip(indicator_names(levels), conditions)
    }


def with_sparse_indicators(df: DataFrame, levels: Levels) -> DataFrame:
    """One-hot encode columns of any cardinality into a single sparse vector column, `indicators`."""
    row_levels = array(
        *(concat(lit(f"{name}_"), col(name).cast("string")) for name in levels)
    )
    vectorizer = count_vector_stage(indicator_names(levels), "_levels", "indicators")
    return vectorizer.transform(
        df.withColumn("_levels", row_levels.cast("array<string>"))
    ).drop("_levels")


def count_vector_stage(
    vocabulary: Sequence[str], terms: str = "terms", output: str = "features"
) -> Transformer:
    """Build a pipeline stage that counts vocabulary terms in an array column."""
    # Spark ML rejects an empty vocabulary, so fall back to the empty string, which no row contains.
    return CountVectorizerModel.from_vocabulary(
        list(vocabulary) or [""], inputCol=terms, outputCol=output
    )


def feature_columns(features: Features) -> dict[str, Column]:
    """Convert the features to a name-to-column mapping for `withColumns`."""
    return {name: expr(expression) for name, expression in features.items()}


def vector_stages(features: Features) -> list[Transformer]:
    """Build pipeline stages that compute the features from raw rows and add the vector column `features`."""
    names = [f"_input_{index}" for index in range(len(features))]
    projection = ", ".join(
        f"{expression} AS {name}" for name, expression in zip(names, features.values())
    )
    return [
        SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__"),
        VectorAssembler(inputCols=names, outputCol="features"),
    ]


def vectorize(df: DataFrame, features: Features, *keep_cols: ColumnLike) -> DataFrame:
    """Select `keep_cols` and the vector column `features`, as `vector_stages` would compute it."""
    vector = array_to_vector(expr(f"ARRAY({', '.join(features.values())})"))
    return df.select(
        *keep_cols,
        vector.alias("features", metadata={"ml_attr": {"num_attrs": len(features)}}),
    )
