"""Extract statistical and spectral features from windows of motion samples.

The spectrum requires all of a window's samples in order, so a single shuffle collects them into an
array from which all features are computed. Oversized windows, such as those caused by a stuck clock,
get the same features from aggregations, distributed sorts and distributed Fourier transforms.
"""

from collections.abc import Sequence
from math import lcm

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    explode,
    first,
    inline,
    kurtosis,
    lit,
    posexplode,
    size,
    skewness,
    sort_array,
    stddev_samp,
    struct,
    transform,
    try_divide,
    var_samp,
)

from swaymeter.functions.numeric import zero_if_undefined
from swaymeter.functions.series import (
    MAGNITUDE_TIE_RATIO,
    magnitude_spectrum,
    series_statistics,
)
from swaymeter.functions.time import MICROS
from swaymeter.operators.fourier import compute_distributed_spectra
from swaymeter.operators.quantiles import compute_exact_quantiles
from swaymeter.operators.windows import Grid, majority_label, window_start
from swaymeter.sources.scratch import materialize
from swaymeter.study import (
    AXES,
    FEATURES,
    MIN_WINDOW_SAMPLES,
    STATISTICS,
    WINDOW_SECONDS,
)

WINDOW_KEYS = ("pid", "window_start")
LABELLED_WINDOWS_SCHEMA = ", ".join(
    [
        "pid string, window_start timestamp, n_samples bigint",
        *[
            f"{name} {'int' if name.endswith('dominant_freq') else 'double'}"
            for name in FEATURES
        ],
        "label int",
    ]
)

MAX_GATHERED_SAMPLES = 500_000


def extract_features(
    samples: DataFrame,
    seconds: float = WINDOW_SECONDS,
    step: float | None = None,
    grid: Grid | None = None,
) -> DataFrame:
    """Assign samples to windows and return each window's features; see :func:`window_features`."""
    grid = grid or Grid.of(samples)
    windowed = grid.cut(samples, seconds, step)
    return window_features(
        windowed,
        (grid.key, "window_start"),
        grid.time,
        most_samples=grid.most_samples(seconds),
    )


def window_features(
    windowed: DataFrame,
    keys: Sequence[str] = WINDOW_KEYS,
    time: str = "sample_time",
    axes: Sequence[str] = AXES,
    *,
    min_samples: int = MIN_WINDOW_SAMPLES,
    most_samples: int | None = None,
) -> DataFrame:
    """Return one row per window with ``n_samples``, eleven features per axis and, if labelled, the majority label.

    Each axis's features are computed from its non-null values, and are null if there are fewer than
    two. ``most_samples`` is a known upper bound on window size, which can avoid a counting pass.
    """
    label_columns = ["label"] if "label" in windowed.columns else []
    aggregates = [
        count("*").alias("n_samples"),
        *[majority_label().alias(name) for name in label_columns],
    ]
    has_min_samples = col("n_samples") >= min_samples

    regular, oversized = _split_oversized(windowed, keys, most_samples)
    features = (
        regular.groupBy(*keys)
        .agg(*aggregates, _collect_sorted_samples(time, axes))
        .where(has_min_samples)
        .select(
            *keys,
            "n_samples",
            *label_columns,
            *[series_statistics(col("samples")[axis]).alias(axis) for axis in axes],
        )
    )
    if oversized is not None:
        statistics = _compute_distributed_statistics(oversized, keys, time, axes)
        features = features.unionByName(
            oversized.groupBy(*keys)
            .agg(*aggregates)
            .where(has_min_samples)
            .join(statistics, list(keys), "left")
        )
    return features.selectExpr(
        *keys, "n_samples", *_flatten_axis_statistics(axes), *label_columns
    )


def extract_features_by_length(
    samples: DataFrame, lengths: Sequence[int], grid: Grid | None = None
) -> DataFrame:
    """Return the :func:`extract_features` output for several window lengths, identified by ``window_seconds``.

    Samples are shuffled and sorted only once, into *spans* whose duration is the least common multiple of the
    lengths. Each window is a slice of its span. Only samples in oversized spans are replicated for each length.
    """
    grid, span = grid or Grid.of(samples), lcm(*lengths)
    keys = ["window_seconds", grid.key, "window_start"]
    label_columns = ["label"] if "label" in samples.columns else []
    regular, oversized = _split_oversized(
        grid.cut(samples, span), keys[1:], grid.most_samples(span)
    )
    spans = regular.groupBy(*keys[1:]).agg(
        _collect_sorted_samples(grid.time, [*AXES, *label_columns])
    )
    spans = spans.select(
        *keys[1:],
        *[
            col("samples")[name].alias(name)
            for name in [grid.time, *AXES, *label_columns]
        ],
    )

    window_micros = col("window_seconds").cast("bigint") * MICROS
    slice_start = array_position("starts", col("window_start")).cast("int")
    windows = (
        spans.withColumn("window_seconds", explode(lit(list(lengths))))
        .withColumn(
            "starts",
            transform(
                grid.time,
                lambda time: window_start(time, "window_start", window_micros),
            ),
        )
        .withColumn("window_start", explode(array_distinct("starts")))
        .withColumns(
            {
                "first": slice_start,
                "n": size("starts") - size(array_remove("starts", col("window_start"))),
            }
        )
        .where(col("n") >= MIN_WINDOW_SAMPLES)
        .select(
            *keys,
            "n",
            *[
                F.slice(name, "first", "n").alias(name)
                for name in [*AXES, *label_columns]
            ],
        )
    )
    label_exprs = [
        f"int(2 * (n - size(array_remove({name}, 1))) > size(array_compact({name}))) {name}"
        for name in label_columns
    ]
    features = windows.withColumns(
        {axis: series_statistics(col(axis)) for axis in AXES}
    )
    features = features.selectExpr(
        *keys, "bigint(n) AS n_samples", *_flatten_axis_statistics(AXES), *label_exprs
    )
    if oversized is None:
        return features
    anchored = oversized.withColumn("anchor", col("window_start"))
    return features.unionByName(
        window_features(grid.cut_each(anchored, lengths), keys, grid.time)
    )


def window_spectra(
    windowed: DataFrame,
    keys: Sequence[str] = WINDOW_KEYS,
    time: str = "sample_time",
    axes: Sequence[str] = AXES,
    *,
    most_samples: int | None = None,
) -> DataFrame:
    """Return per-axis magnitudes for each window of n complete samples, one row per ``bin_no`` from 0 to n // 2."""
    magnitude_columns = [f"{axis}_magnitude" for axis in axes]
    regular, oversized = _split_oversized(windowed, keys, most_samples)
    spectra = (
        regular.groupBy(*keys)
        .agg(count("*").alias("n_samples"), _collect_sorted_samples(time, axes))
        .where(col("n_samples") >= MIN_WINDOW_SAMPLES)
        .select(
            *keys,
            *[
                magnitude_spectrum(col("samples")[axis]).alias(f"{axis}_magnitude")
                for axis in axes
            ],
        )
        .select(
            *keys, posexplode(arrays_zip(*magnitude_columns)).alias("bin_no", "bin")
        )
        .select(*keys, "bin_no", "bin.*")
    )
    if oversized is None:
        return spectra
    bins = compute_distributed_spectra(
        _unpivot_axes(oversized, keys, time, axes),
        [*keys, "axis"],
        [time, *axes],
        "value",
    )
    by_axis = bins.groupBy(*keys, col("bin_no").cast("int").alias("bin_no")).pivot(
        "axis", list(axes)
    )
    return spectra.union(by_axis.max("magnitude"))


def _flatten_axis_statistics(axes: Sequence[str]) -> list[str]:
    """Build SQL expressions that flatten each axis's statistics struct into top-level columns."""
    return [
        f"`{axis}`.{statistic} AS `{axis}_{statistic}`"
        for axis in axes
        for statistic in STATISTICS
    ]


def _collect_sorted_samples(time: str, axes: Sequence[str]) -> Column:
    """Aggregate a window's rows into a ``samples`` array sorted by time, breaking ties by axis values."""
    return sort_array(collect_list(struct(time, *axes))).alias("samples")


def _split_oversized(
    windowed: DataFrame, keys: Sequence[str], most_samples: int | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split samples by window size into (regular, oversized); the latter is None if no window is over the limit."""
    if most_samples is not None and most_samples <= MAX_GATHERED_SAMPLES:
        return windowed, None
    oversized_keys = materialize(
        windowed.groupBy(*keys).count().where(col("count") > MAX_GATHERED_SAMPLES)
    )
    if oversized_keys.isEmpty():
        return windowed, None
    return windowed.join(oversized_keys, list(keys), "left_anti"), materialize(
        windowed.join(oversized_keys, list(keys), "left_semi")
    )


def _unpivot_axes(
    samples: DataFrame, keys: Sequence[str], time: str, axes: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per sample and ``axis``, dropping rows with a null ``value``."""
    values = array(
        *[struct(lit(axis).alias("axis"), col(axis).alias("value")) for axis in axes]
    )
    return samples.select(*keys, time, *axes, inline(values)).where(
        col("value").isNotNull()
    )


def _compute_distributed_statistics(
    samples: DataFrame, keys: Sequence[str], time: str, axes: Sequence[str]
) -> DataFrame:
    """Compute the same per-axis struct as ``series_statistics`` for windows of any size."""
    series_keys = [*keys, "axis"]
    values = _unpivot_axes(samples, keys, time, axes)
    value = col("value")
    bounds = materialize(
        values.groupBy(*series_keys).agg(
            F.min(value).alias("min"), F.max(value).alias("max")
        )
    )
    # Min-max scale to [0, 1] to avoid underflow in the higher moments. The result is null for a constant axis.
    scaled = try_divide(value - col("min"), col("max") - col("min"))
    moments = (
        values.join(bounds, series_keys)
        .groupBy(*series_keys, "min", "max")
        .agg(
            count("*").alias("n"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("std"),
            var_samp(value).alias("var"),
            (col("max") - col("min")).alias("range"),
            zero_if_undefined(skewness(scaled)).alias("skew"),
            zero_if_undefined(kurtosis(scaled)).alias("kurtosis"),
            (count("*") * F.sum(value * value)).alias("spectral_energy"),
        )
    )
    bins = materialize(
        compute_distributed_spectra(values, series_keys, [time, *axes], "value")
    )
    peaks = materialize(
        bins.groupBy(*series_keys).agg(F.max("magnitude").alias("peak"))
    )
    dominant_freqs = (
        bins.join(peaks, series_keys)
        .where(col("magnitude") >= MAGNITUDE_TIE_RATIO * col("peak"))
        .groupBy(*series_keys)
        .agg(F.min("bin_no").cast("int").alias("dominant_freq"))
    )
    return (
        moments.where(col("n") >= 2)
        .join(
            compute_exact_quantiles(values, series_keys, "value", {"median": 0.5}),
            series_keys,
        )
        .join(dominant_freqs, series_keys)
        .groupBy(*keys)
        .pivot("axis", list(axes))
        .agg(first(struct(*STATISTICS)))
    )
