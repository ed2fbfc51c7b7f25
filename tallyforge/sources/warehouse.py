"""Versioned storage for the tables, exports and models that jobs publish.

Each write goes to a new versioned directory under the table's path and becomes visible only once its commit
marker exists. Readers therefore never see a partial write and the previous version stays readable, which
plain `overwrite` and `append` do not guarantee. Nothing is renamed or deleted, so writes are also atomic on
object stores. Concurrent writes to the same table are not supported.
"""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyforge.runtime import make_unique_path, create_local_df
from tallyforge.sources.csv_files import write_csv
from tallyforge.sources.files import create_marker, escape_glob, glob_paths

_COMMIT_MARKER = "_COMPLETE"
_WHOLE, _ADDED = "whole", "added"


class _Write(NamedTuple):
    folder: str
    number: int
    kind: str
    label: str


class Warehouse:
    """Named tables under one root directory, which defaults to a unique path in the shared directory."""

    def __init__(self, spark: SparkSession, root_dir: str | None = None):
        self.spark = spark
        self.folder = (
            str(root_dir).rstrip("/")
            if root_dir
            else make_unique_path(spark, "warehouse")
        )
        self.run_at = datetime.now(UTC)

    def replace(self, name: str, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with `df` and return the rows read back from storage."""
        return self.read_folders(
            [self._write(name, _WHOLE, df.write.parquet, label)], df.schema
        )

    def append(self, name: str, df: DataFrame, label: str = "") -> DataFrame:
        """Atomically append `df` and read back only the new rows. `label` tags the commit for `has_label`."""
        return self.read_folders(
            [self._write(name, _ADDED, df.write.parquet, label)], df.schema
        )

    def append_run(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to a history table, adding this run's timestamp as `run_at`."""
        return self.append(name, df.withColumn("run_at", lit(self.run_at)))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the table. If a schema is given, a missing table yields an empty DataFrame."""
        if schema is None:
            return self.spark.read.parquet(*self._existing_folders(name))
        return self.read_folders(self.current_folders(name), schema)

    def read_folders(self, paths: list[str], schema: StructType | str) -> DataFrame:
        """Read the given table directories, or return an empty DataFrame if `paths` is empty."""
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def export_csv(self, name: str, df: DataFrame) -> str:
        """Overwrite an export with `df` as UTF-8 CSV files with headers and return the output directory."""
        return self._write(name, _WHOLE, lambda path: write_csv(df, path))

    def save_model(self, name: str, model: PipelineModel) -> None:
        """Save a model, superseding any previous version."""
        self._write(name, _WHOLE, model.save)

    def load_model(self, name: str) -> PipelineModel:
        """Load the latest version of the named model."""
        return PipelineModel.load(self._existing_folders(name)[-1])

    def exists(self, name: str) -> bool:
        """Return whether any write has been committed under this name."""
        return bool(self._writes(name))

    def has_label(self, name: str, label: str) -> bool:
        """Return whether a commit has this label, so that a replayed batch can be skipped."""
        return any(commit.label == label for commit in self._writes(name))

    def version(self, name: str) -> int:
        """Return the table's latest committed version, or 0 if it has no commits."""
        return max((commit.number for commit in self._writes(name)), default=0)

    def current_folders(self, name: str) -> list[str]:
        """Return the directories in the table's current snapshot, excluding superseded versions."""
        commits = self._writes(name)
        base_version = max(
            (commit.number for commit in commits if commit.kind == _WHOLE), default=0
        )
        return [commit.folder for commit in commits if commit.number >= base_version]

    def _existing_folders(self, name: str) -> list[str]:
        paths = self.current_folders(name)
        if not paths:
            raise FileNotFoundError(f"{self.folder} holds no {name}")
        return paths

    def _writes(self, name: str) -> list[_Write]:
        commits = []
        for marker in glob_paths(
            self.spark, f"{escape_glob(self.folder)}/{name}/*/{_COMMIT_MARKER}"
        ):
            path = marker.removesuffix(f"/{_COMMIT_MARKER}")
            version, mode, _attempt_id, *label = path.rpartition("/")[2].split("-", 3)
            commits.append(_Write(path, int(version), mode, "".join(label)))
        return commits

    def _write(
        self, name: str, mode: str, write_fn: Callable[[str], None], label: str = ""
    ) -> str:
        name_parts = (
            f"{self.version(name) + 1:08d}",
            mode,
            uuid.uuid4().hex[:8],
            label,
        )
        path = f"{self.folder}/{name}/{'-'.join(filter(None, name_parts))}"
        write_fn(path)
        create_marker(self.spark, f"{path}/{_COMMIT_MARKER}")
        return path
