"""Skew-aware joins and join types that Spark does not provide."""

from collections.abc import Callable, Sequence
from operator import eq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    explode,
    greatest,
    lead,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StringType

from tallyforge.functions.dates import day_sequence
from tallyforge.operators.keys import last_by_key
from tallyforge.runtime import materialize

BROADCAST_BYTES = 32 * 2**20
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 500_000

_BYTES_PER_FIELD = 16


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the DataFrame's in-memory size from its values rather than from query plan estimates."""
    row_bytes = lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType) or not isinstance(
            field.dataType, AtomicType
        ):
            row_bytes += coalesce(octet_length(df[field.name].cast("string")), lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    conditions: Sequence[Column] = (),
    equal: Callable[[Column, Column], Column] = eq,
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [equal(col(key), col(alias)) for key, alias in aliases.items()]
    return left.join(
        right.withColumnsRenamed(aliases), [*key_conditions, *conditions], how
    ).drop(*aliases.values())


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    conditions: Sequence[Column] = (),
    most_bytes: int | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension of any size that has few rows per key.

    The dimension is broadcast if its size is at most `BROADCAST_BYTES`; otherwise hot keys are salted by the
    facts' `spread_by` column. The dimension is read twice, so it should be stored or materialized. Matches must
    also satisfy `conditions`. Iterative callers can pass an upper bound as `most_bytes` to skip measuring the size.
    """
    if (
        measure_size_bytes(dimension) if most_bytes is None else most_bytes
    ) <= BROADCAST_BYTES:
        return _join(facts, broadcast(dimension), [key], how, conditions)
    return salted_join(facts, dimension, key, spread_by, how, conditions)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    conditions: Sequence[Column] = (),
) -> DataFrame:
    """Run a shuffle join that salts each hot key, including null, into buckets of about `ROWS_PER_SALT` fact rows.

    Only dimension rows with hot keys are replicated. At most `MAX_HOT_KEYS` keys are salted, which bounds the
    broadcast key list; any other key has too small a share of the rows to matter and is joined as usual.
    """
    salt_counts = facts.groupBy(col(key).alias("_hot")).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("_salts")
    )
    hot_keys = broadcast(
        materialize(
            salt_counts.where(col("_salts") > 1)
            .orderBy(desc("_salts"))
            .limit(MAX_HOT_KEYS)
        )
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt_count(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, col(key).eqNullSafe(col("_hot")), "left")

    salted_facts = add_salt_count(facts).select(
        *facts.columns, pmod(xxhash64(spread_by), num_salts).alias("_salt")
    )
    exploded_salts = explode(sequence(lit(0).cast("bigint"), num_salts - 1))
    salted_dimension = add_salt_count(dimension).select(
        *dimension.columns, exploded_salts.alias("_salt")
    )
    return _join(salted_facts, salted_dimension, [key, "_salt"], how, conditions).drop(
        "_salt"
    )


def add_salt_column(
    facts: DataFrame, salt_col: str, key: str, spread_by: str, rows_per_salt: int
) -> DataFrame:
    """Add a salt column that splits each hot key into buckets of about `rows_per_salt` rows; other keys get 0.

    Rows with the same key and `spread_by` value get the same salt. At most `MAX_HOT_KEYS` keys are salted.
    """
    salt_counts = facts.groupBy(col(key).alias("_hot")).agg(
        ceil(count("*") / rows_per_salt).alias("_pieces")
    )
    hot_keys = broadcast(
        materialize(
            salt_counts.where(col("_pieces") > 1)
            .orderBy(desc("_pieces"))
            .limit(MAX_HOT_KEYS)
        )
    )
    salt = pmod(xxhash64(spread_by), coalesce("_pieces", lit(1))).alias(salt_col)
    return facts.join(hot_keys, col(key).eqNullSafe(col("_hot")), "left").select(
        *facts.columns, salt
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join in which null keys match each other, as they do in `groupBy`."""
    return _join(left, right, keys, how, equal=equal_null)


def asof_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_date_col: str,
    valid_from_col: str,
    tie_break: str,
    spread_by: str,
) -> DataFrame:
    """Left join each fact row to the latest version of its key on or before its date.

    Versions with the same date are deduplicated by keeping the highest `tie_break`. They are then converted to
    disjoint periods, at most one per key and day, so facts are never sorted by date and each matches at most once.
    """
    valid_versions = versions.where(
        col(key).isNotNull() & col(valid_from_col).isNotNull()
    )
    next_start = lead(valid_from_col).over(
        Window.partitionBy(key).orderBy(valid_from_col)
    )
    periods = materialize(
        last_by_key(valid_versions, [key, valid_from_col], [tie_break]).withColumn(
            "_until", next_start
        )
    )
    fact_date = col(fact_date_col)
    valid_until = col("_until")
    range_conditions = [
        col(valid_from_col) <= fact_date,
        valid_until.isNull() | (fact_date < valid_until),
    ]
    return lookup_join(
        facts, periods, key, spread_by, conditions=range_conditions
    ).drop("_until")


def explode_periods_to_days(
    periods: DataFrame, start_col: str, end_col: str, facts: DataFrame, date_col: str
) -> DataFrame:
    """Explode each period into one row per day in `date_col`, turning a range join into an equi-join.

    Periods are clipped to the facts' date range, so an end date in the year 9999 adds no extra cost.
    """
    date_range = facts.agg(
        struct(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    ).scalar()
    min_date = col("_span.first")
    max_date = col("_span.last")
    days = when(
        min_date.isNotNull(),
        day_sequence(greatest(start_col, min_date), least(end_col, max_date)),
    )
    valid_periods = periods.where(col(start_col) <= col(end_col))
    return valid_periods.withColumn("_span", date_range).select(
        *periods.columns, explode(days).alias(date_col)
    )
