"""Append-only, directory-based commit logs that make interrupted jobs safe to rerun.

Each commit is a numbered subdirectory that is written once and then finalized with a marker file.
Readers ignore subdirectories without a marker, and nothing is ever overwritten or deleted.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from swaymeter.sources import files
from swaymeter.sources.tables import create_small_dataframe

COMMIT_MARKER = "_COMPLETE"


class Commits:
    """A log of the completed commits in a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def paths(self) -> dict[int, str]:
        """Map each completed commit's ID to its directory, in ascending ID order."""
        marker_paths = files.find(self.spark, self.folder, f"*/{COMMIT_MARKER}")
        commit_dirs = [
            marker_path.removesuffix(f"/{COMMIT_MARKER}")
            for marker_path in marker_paths
        ]
        return {
            int(commit_dir.rsplit("/", 1)[1].split("-")[0]): commit_dir
            for commit_dir in commit_dirs
        }

    def latest(self) -> str | None:
        return next(reversed(self.paths().values()), None)

    def add(
        self, write_fn: Callable[[str], object], commit_id: int | None = None
    ) -> str:
        """Write ``commit_id`` (default: the next ID) with ``write_fn`` unless already committed; return its path."""
        committed_paths = self.paths()
        if commit_id in committed_paths:
            return committed_paths[commit_id]
        commit_id = (
            max(committed_paths, default=-1) + 1 if commit_id is None else commit_id
        )
        path = f"{self.folder}/{commit_id:010d}-{uuid4().hex[:8]}"
        write_fn(path)
        files.write_text(self.spark, f"{path}/{COMMIT_MARKER}", "")
        return path


class AppendTable:
    """A small append-only Parquet table that commits each batch ID exactly once."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.schema = spark, schema
        self.commits = Commits(spark, folder)

    def append(self, batch_id: int | None, batch_df: DataFrame) -> None:
        """Append a batch, skipping the write if ``batch_id`` is already committed."""
        self.commits.add(batch_df.write.parquet, batch_id)

    def read(self) -> DataFrame:
        if paths := self.commits.paths().values():
            return self.spark.read.schema(self.schema).parquet(*paths)
        return create_small_dataframe(self.spark, [], self.schema)
