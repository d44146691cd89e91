"""Helpers for building small test tables and comparing results."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime, timedelta
from hashlib import md5
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from swaymeter.sources.tables import create_small_dataframe

START_TIME = datetime(2017, 7, 14, 2, 40, tzinfo=UTC)
START_EPOCH_SECONDS = int(START_TIME.timestamp())


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def shuffle_key(*parts: object) -> str:
    return md5(":".join(map(str, (42, *parts))).encode()).hexdigest()


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, converting timestamps to seconds since ``START_TIME``."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    timestamp_flags = [pa.types.is_timestamp(column.type) for column in table.columns]
    columns = [
        (column.cast("int64") if is_timestamp else column).to_pylist()
        for column, is_timestamp in zip(table.columns, timestamp_flags)
    ]

    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (1, float(f"{value:.7g}") if abs(value) > 1e-9 else 0.0)
        return (
            (0, 0)
            if value is None
            else (1, repr(value) if isinstance(value, list) else value)
        )

    def convert_timestamp(value: object, is_timestamp: bool) -> object:
        return (
            (value - START_EPOCH_SECONDS * 10**6) / 10**6
            if is_timestamp and value is not None
            else value
        )

    rows = sorted(
        zip(*columns, strict=True), key=lambda row: [sort_key(value) for value in row]
    )
    return [tuple(map(convert_timestamp, row, timestamp_flags)) for row in rows]


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Floating-point values use a tolerance of 1e-9."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for field, actual_values, expected_values in zip(
        actual.schema,
        zip(*collect_sorted_rows(actual)),
        zip(*collect_sorted_rows(expected)),
    ):
        if pa.types.is_floating(field.type):
            assert [value is None for value in actual_values] == [
                value is None for value in expected_values
            ], field.name
            np.testing.assert_allclose(
                np.array(actual_values, float),
                np.array(expected_values, float),
                1e-9,
                1e-9,
                err_msg=field.name,
            )
        else:
            assert actual_values == expected_values, field.name


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(statement).to_arrow_table()


def read_report(report_dir: str | Path) -> pd.DataFrame:
    part_files = sorted(Path(str(report_dir).removeprefix("file:")).glob("part-*.csv"))
    return pd.concat(map(pd.read_csv, part_files), ignore_index=True)


def make_synthetic_features(
    spark, n: int = 600, ring: bool = False, seed: int = 0
) -> DataFrame:
    """Build features with a known decision boundary, mixed scales, a constant column, duplicates and invalid rows."""
    rng = np.random.default_rng(seed)
    a, b, noise, large = rng.normal(size=(4, n))
    labels = (
        a * a + b * b > 2 if ring else a + b + 0.2 * rng.normal(size=n) > 0.7
    ).astype(int)
    rows = [
        (
            i,
            f"P{i % 7}",
            at(10 * i),
            a[i],
            b[i],
            noise[i],
            1e4 * large[i],
            1.5,
            labels[i],
        )
        for i in range(n)
    ]
    rows += [(n + i, *rows[0][1:]) for i in range(10)]
    rows += [
        (-1, "P0", at(0), np.nan, 0, 0, 0, 0, 1),
        (-2, "P0", at(0), None, 0, 0, 0, 0, 0),
    ]
    rows += [
        (-3, "P0", at(0), 0, np.inf, 0, 0, 0, 1),
        (-4, "P0", at(0), 0, 0, 0, 0, 0, None),
    ]
    feature_schema = "a double, b double, noise double, large double, constant double"
    return create_small_dataframe(
        spark,
        rows,
        f"window_id bigint, pid string, window_start timestamp, {feature_schema}, label int",
    )


def collect_arrays(windows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect window IDs, features and labels as NumPy arrays, sorted by window ID."""
    table = (
        windows.select("window_id", "features", "label").toArrow().sort_by("window_id")
    )
    return tuple(np.array(column.to_pylist()) for column in table.columns)


def mean_recall(scored: DataFrame) -> float:
    pdf = scored.select("label", "prediction").toArrow().to_pandas()
    return (pdf.label == pdf.prediction).groupby(pdf.label).mean().mean()


def compute_permutation_importances(
    predict, ids: np.ndarray, features: np.ndarray, labels: np.ndarray, repeats: int
) -> list:
    """Compute the mean accuracy drop for each feature by fully materialising every permuted table."""
    losses = np.zeros(features.shape[1])
    for repeat in range(1, repeats + 1):
        order = np.argsort([shuffle_key(repeat, window_id) for window_id in ids])
        for feature in range(features.shape[1]):
            permuted = features.copy()
            permuted[order, feature] = features[np.roll(order, -1), feature]
            losses[feature] -= np.mean(predict(permuted) == labels) / repeats
    return list(losses + np.mean(predict(features) == labels))


@contextmanager
def shuffle_files_left(spark) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the sizes of the shuffle files the ``with`` block left on disk."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files, sizes = list_shuffle_files(), []
    yield sizes
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            sizes.append(file.stat().st_size)
