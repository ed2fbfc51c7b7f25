"""Warehouse tables with a unique key: insert-only loads, and tables that support upserts and deletes."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, width_bucket
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tallyforge.operators.keys import last_by_key
from tallyforge.runtime import materialize
from tallyforge.sources.warehouse import Warehouse

MERGES_BETWEEN_REWRITES = 16
NUM_KEY_RANGES = 32

_VERSION, _DELETED = "_version", "_deleted"


def build_key_range_filter(rows: DataFrame, key: str) -> Column:
    """Build a filter on a few ranges that cover all keys in `rows`, suitable for Parquet predicate pushdown."""
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    ranges = [(min_key, max_key)]
    if isinstance(min_key, int) and min_key < max_key:
        bucket = width_bucket(col(key), lit(min_key), lit(max_key), NUM_KEY_RANGES)
        ranges = [
            row[1:]
            for row in rows.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        ]
    return reduce(or_, (col(key).between(*bounds) for bounds in ranges))


def insert_if_absent(
    warehouse: Warehouse, name: str, rows: DataFrame, key: str, label: str = ""
) -> DataFrame:
    """Append and return the rows whose keys are not yet in the table. This operation is idempotent.

    Keys in `rows` must be unique. Files are sorted by key, so only the ranges covering the incoming keys are read. As
    appends accumulate, the table is compacted by key range, less often as its history grows.
    """
    if warehouse.exists(name):
        rows = materialize(rows)
        existing_keys_df = (
            warehouse.read(name, rows.schema)
            .select(key)
            .where(build_key_range_filter(rows, key))
        )
        rows = rows.join(existing_keys_df, key, "left_anti").select(*rows.columns)
    inserted_df = warehouse.append(name, rows.sortWithinPartitions(key), label)
    if len(warehouse.current_folders(name)) > max(
        MERGES_BETWEEN_REWRITES, warehouse.version(name) // 8
    ):
        warehouse.replace(
            name,
            warehouse.read(name, rows.schema)
            .repartitionByRange(key)
            .sortWithinPartitions(key),
        )
    return inserted_df


class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by a non-null key.

    Each merge writes only the changed rows as a delta, which overrides earlier rows at read time. The table
    is periodically compacted to keep reads fast.
    """

    def __init__(self, warehouse: Warehouse, name: str, key: str, schema: StructType):
        self.warehouse = warehouse
        self.name = name
        self.key = key
        self.schema = schema

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._current().select(*self.schema.names)

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in `keys`."""
        return self.read().join(keys.select(self.key), self.key, "left_semi")

    def merge(
        self, upserts: DataFrame, deletes: DataFrame | None = None, label: str = ""
    ) -> None:
        """Apply `upserts` and `deletes` atomically. Each key may appear at most once across both."""
        changes_df = upserts.to(self.schema).withColumn(_DELETED, lit(False))
        if deletes is not None:
            tombstones_df = deletes.select(self.key, lit(True).alias(_DELETED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        version = lit(self.warehouse.version(self.name) + 1).cast("bigint")
        self.warehouse.append(
            self.name, changes_df.withColumn(_VERSION, version), label
        )
        if len(self.warehouse.current_folders(self.name)) > MERGES_BETWEEN_REWRITES:
            self.warehouse.replace(self.name, self._current(), label)

    def _current(self) -> DataFrame:
        """Apply deltas to the base. Only deltas are deduplicated, so the base is not shuffled while they are small."""
        metadata_fields = [
            StructField(_DELETED, BooleanType()),
            StructField(_VERSION, LongType()),
        ]
        schema = StructType([*self.schema.fields, *metadata_fields])
        paths = self.warehouse.current_folders(self.name)
        base_df, delta_df = (
            self.warehouse.read_folders(subset, schema)
            for subset in (paths[:1], paths[1:])
        )
        unchanged_df = base_df.join(delta_df.select(self.key), self.key, "left_anti")
        return unchanged_df.unionByName(
            last_by_key(delta_df, [self.key], [_VERSION])
        ).where(~col(_DELETED))
