"""Scratch storage for intermediate results, kept in a shared directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from swaymeter.sources.files import ManagedFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
# Each session's original cleanup setting, with one entry per active ``releasing_shuffles`` context.
_pending_releases: dict[SparkSession, list[str]] = {}
_pending_releases_lock = Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be left unset only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="swaymeter-"))
    return configured_dir or sc.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return ManagedFolder(spark, _scope.get() or shared_folder(spark)).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the ``with`` block on exit."""
    scratch_dir = ManagedFolder(spark, shared_folder(spark))
    token = _scope.set(scratch_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the ``with`` block as soon as the query finishes.

    Otherwise they remain until the driver runs garbage collection. Safe to use concurrently from multiple threads.
    """
    with _pending_releases_lock:
        saved_values = _pending_releases.setdefault(spark, [])
        saved_values.append(
            saved_values[0] if saved_values else spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _pending_releases_lock:
            original_value = saved_values.pop()
            if not saved_values:
                del _pending_releases[spark]
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_value)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics. Joins broadcast the
    result only if it is small, and otherwise use a shuffle in which Spark can split skewed keys.
    """
    spark = df.sparkSession
    path = new_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_max(df: DataFrame, count: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the maximum of the column named by ``count``, or 0 if empty."""
    materialized_df = materialize(df)
    max_row = materialized_df.select(count).orderBy(desc(count)).first()
    return materialized_df, max_row[0] if max_row else 0


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning and row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
