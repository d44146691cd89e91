"""Statistics and spectra of array columns that hold one short series per row.

Null elements are ignored. The values are not detrended, tapered, padded or resampled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from swaymeter.functions.arrays import to_lists
from swaymeter.study import STATISTICS

# Bins within a relative tolerance of 1e-9 of the peak power are tied; the lowest is the dominant frequency.
MAGNITUDE_TIE_RATIO = (1 - 1e-9) ** 0.5

_STATISTICS_TYPE = StructType(
    [
        StructField(name, IntegerType() if name == "dominant_freq" else DoubleType())
        for name in STATISTICS
    ]
)


def series_statistics(series: Column) -> Column:
    """Compute a struct of the study's eleven statistics, or null for a series with fewer than two values."""
    return arrow_udf(_statistics, _STATISTICS_TYPE)(series)


def magnitude_spectrum(series: Column) -> Column:
    """Compute the FFT magnitudes of bins 0 to n // 2 for a series of n values."""
    return arrow_udf(_spectra, ArrayType(DoubleType()))(series)


def _flatten_non_null(series: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened non-null values and the non-null count of each series."""
    values = series.flatten()
    row_idx = np.repeat(np.arange(len(series)), series.value_lengths().fill_null(0))
    is_valid = values.is_valid().to_numpy(zero_copy_only=False)
    return values.drop_null().to_numpy(), np.bincount(
        row_idx[is_valid], minlength=len(series)
    )


def _group_by_length(
    values: np.ndarray, lengths: np.ndarray, shortest: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of at least ``shortest``, yield the row indices and a matrix with one series per row."""
    offsets = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths >= shortest]):
        row_idx = np.flatnonzero(lengths == length)
        yield row_idx, values[offsets[row_idx, None] + np.arange(length)]


def _describe(matrix: np.ndarray) -> dict[str, np.ndarray]:
    n = matrix.shape[1]
    minimum = matrix.min(axis=1)
    maximum = matrix.max(axis=1)
    mean = matrix.mean(axis=1)
    value_range = maximum - minimum
    # Scale deviations by the range to avoid overflow or underflow in the higher moments.
    deviation = (matrix - mean[:, None]) / value_range[:, None]
    squared = deviation * deviation
    m2 = squared.mean(axis=1)
    m3 = (squared * deviation).mean(axis=1)
    m4 = (squared * squared).mean(axis=1)
    has_variance = value_range > 0
    std = np.where(has_variance, value_range * np.sqrt(m2 * n / (n - 1)), 0.0)
    magnitudes = np.abs(np.fft.rfft(matrix))
    return {
        "mean": mean,
        "std": std,
        "var": std * std,
        "median": np.median(matrix, axis=1),
        "min": minimum,
        "max": maximum,
        "range": value_range,
        "skew": np.where(has_variance, m3 / m2**1.5, 0.0),
        "kurtosis": np.where(has_variance, m4 / m2**2 - 3, 0.0),
        "dominant_freq": np.argmax(
            magnitudes >= MAGNITUDE_TIE_RATIO * magnitudes.max(axis=1, keepdims=True),
            axis=1,
        ),
        # By Parseval's theorem this is the sum of the squared magnitudes of all n bins.
        "spectral_energy": n * (matrix * matrix).sum(axis=1),
    }


def _statistics(series: pa.Array) -> pa.Array:
    values, lengths = _flatten_non_null(series)
    columns = {
        name: np.zeros(len(series), np.int32 if name == "dominant_freq" else float)
        for name in STATISTICS
    }
    with np.errstate(all="ignore"):
        for row_idx, matrix in _group_by_length(values, lengths, shortest=2):
            for name, statistic in _describe(matrix).items():
                columns[name][row_idx] = statistic
    return pa.StructArray.from_arrays(
        list(columns.values()), list(columns), mask=pa.array(lengths < 2)
    )


def _spectra(series: pa.Array) -> pa.Array:
    values, lengths = _flatten_non_null(series)
    n_bins = np.where(lengths > 0, lengths // 2 + 1, 0)
    offsets = np.cumsum(n_bins) - n_bins
    flat_magnitudes = np.empty(n_bins.sum())
    for row_idx, matrix in _group_by_length(values, lengths, shortest=1):
        magnitudes = np.abs(np.fft.rfft(matrix))
        flat_magnitudes[offsets[row_idx, None] + np.arange(magnitudes.shape[1])] = (
            magnitudes
        )
    return to_lists(flat_magnitudes, n_bins)
