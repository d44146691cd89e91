"""Exact distributed FFT for series too long for a single task, such as windows caused by a stuck clock.

Bluestein's identity turns a Fourier transform of any length n into a convolution with a chirp.
Reshaped to a square matrix of side sqrt(2n), that convolution needs only column-wise and row-wise
FFTs (Bailey, "FFTs in external or hierarchical memory", 1990). Shuffles perform the transposes.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, least, sqrt

from swaymeter.operators.ordering import sort_and_number
from swaymeter.sources.scratch import materialize

_SERIES_KEYS = ("series", "n", "side")
_CELL_SCHEMA = "series bigint, n bigint, side bigint, row bigint, column bigint, signal_re double, signal_im double"


def compute_distributed_spectra(
    values: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Return the ``magnitude`` at each ``bin_no`` from 0 to n // 2 for each key's values, sorted by ``order``."""
    numbered = sort_and_number(values, [*keys, *order])
    series = materialize(
        numbered.groupBy(*keys)
        .agg(F.min("row_no").alias("series"), count("*").alias("n"))
        .withColumn("side", least("n", ceil(sqrt(2 * col("n")))))
    )
    cells = numbered.join(series, list(keys)).selectExpr(
        *_SERIES_KEYS,
        "(row_no - series) div side AS row",
        "(row_no - series) % side AS column",
        f"`{value}` AS value",
    )
    spectra = (
        cells.groupBy(*_SERIES_KEYS, "column")
        .applyInArrow(
            _transform_column, f"{_CELL_SCHEMA}, chirp_re double, chirp_im double"
        )
        .groupBy(*_SERIES_KEYS, "row")
        .applyInArrow(_convolve_row, _CELL_SCHEMA)
        .groupBy(*_SERIES_KEYS, "column")
        .applyInArrow(
            _inverse_transform_column, "series bigint, bin_no bigint, magnitude double"
        )
    )
    return spectra.join(series.select(*keys, "series"), "series").select(
        *keys, "bin_no", "magnitude"
    )


def _chirp(rows: np.ndarray, column: int, n: int, side: int) -> np.ndarray:
    """Compute exp(i pi j^2 / n) at j = row * side + column.

    j^2 is reduced modulo 2n in integer arithmetic to avoid losing phase precision.
    """
    j_squared = (
        rows * rows * (side * side % (2 * n))
        + 2 * rows * column * side
        + column * column
    )
    return np.exp(1j * np.pi * (j_squared % (2 * n)) / n)


def _twiddle_factors(index: int, side: int) -> np.ndarray:
    return np.exp(-2j * np.pi * index * np.arange(side) / side**2)


def _to_complex_array(cells: pa.Table, name: str) -> np.ndarray:
    return cells[f"{name}_re"].to_numpy() + 1j * cells[f"{name}_im"].to_numpy()


def _build_cell_table(
    key: tuple, row: np.ndarray | int, column: np.ndarray | int, **values: np.ndarray
) -> pa.Table:
    """Build an Arrow table with the cells of one row or column of a series' matrix."""
    fields = dict(zip(_SERIES_KEYS, (part.as_py() for part in key), strict=False)) | {
        "row": row,
        "column": column,
    }
    for name, array in values.items():
        fields |= {f"{name}_re": array.real, f"{name}_im": array.imag}
    return pa.table(
        {name: np.full(fields["side"], field) for name, field in fields.items()}
    )


def _transform_column(key: tuple, cells: pa.Table) -> pa.Table:
    _, n, side, column = (part.as_py() for part in key)
    rows, signal = np.arange(side), np.zeros(side)
    signal[cells["row"].to_numpy()] = cells["value"].to_numpy()
    signal = np.fft.fft(
        signal * _chirp(rows, column, n, side).conj()
    ) * _twiddle_factors(column, side)
    # Indices past the last output bin wrap around to negative lags.
    lags = np.where(rows * side + column <= n // 2, rows, rows - side)
    chirp = np.fft.fft(_chirp(lags, column, n, side)) * _twiddle_factors(column, side)
    return _build_cell_table(key, rows, column, signal=signal, chirp=chirp)


def _convolve_row(key: tuple, cells: pa.Table) -> pa.Table:
    _, _, side, row = (part.as_py() for part in key)
    cells = cells.sort_by("column")
    product = np.fft.fft(_to_complex_array(cells, "signal")) * np.fft.fft(
        _to_complex_array(cells, "chirp")
    )
    return _build_cell_table(
        key,
        row,
        np.arange(side),
        signal=np.fft.ifft(product) * _twiddle_factors(row, side).conj(),
    )


def _inverse_transform_column(key: tuple, cells: pa.Table) -> pa.Table:
    series, n, side, column = (part.as_py() for part in key)
    bins = np.arange(column, n // 2 + 1, side)
    magnitudes = np.abs(np.fft.ifft(_to_complex_array(cells.sort_by("row"), "signal")))
    return pa.table(
        {
            "series": np.full(len(bins), series),
            "bin_no": bins,
            "magnitude": magnitudes[: len(bins)],
        }
    )
