"""Independent DuckDB reference SQL for the window queries, computing the discrete Fourier transform directly."""

from swaymeter.plans.samples_sql import LABELLED_CTES, PARSED_SAMPLES
from swaymeter.plans.training_sets_sql import (
    FEATURE_NAMES_CTE,
    SPLIT_CTES,
    FEATURE_VECTOR,
)
from swaymeter.study import AXES, STATISTICS


def assign_windows_sql(
    samples_relation: str, window_micros: int | str = 10_000_000
) -> str:
    """Build a query that adds the tumbling window start ``w``, aligned to each participant's first sample."""
    return f"SELECT *, t - (t - min(t) OVER (PARTITION BY pid)) % ({window_micros}) AS w FROM {samples_relation}"


def _series_and_bins_sql(windowed_sql: str, group_keys: str) -> str:
    return f"""
    series AS (
        SELECT {group_keys}, axis, v, row_number() OVER (whole ORDER BY t, x NULLS FIRST, y NULLS FIRST, z NULLS FIRST) AS j,
               count(*) OVER whole AS n, v - avg(v) OVER whole AS d
        FROM (SELECT *, unnest(['x', 'y', 'z']) AS axis, unnest([x, y, z]) AS v FROM ({windowed_sql}))
        WHERE v IS NOT NULL WINDOW whole AS (PARTITION BY {group_keys}, axis) QUALIFY n >= 2
    ),
    bins AS (
        SELECT {group_keys}, axis, k, sum(v * cos(angle)) ** 2 + sum(v * sin(angle)) ** 2 AS power
        FROM (SELECT *, 2 * pi() * (j * k % n) / n AS angle FROM (SELECT *, unnest(range(n // 2 + 1)) AS k FROM series))
        GROUP BY ALL
    )"""


def extract_features_sql(
    windowed_sql: str, group_keys: str = "pid, w", labelled: bool = True
) -> str:
    """Build a query that computes the feature table from samples with a window start column ``w``."""
    feature_exprs = [
        f"max(s.{statistic}) FILTER (axis = '{axis}') AS {axis}_{statistic}"
        for axis in AXES
        for statistic in STATISTICS
    ]
    return f"""
    WITH {_series_and_bins_sql(windowed_sql, group_keys)},
    peaks AS (FROM bins QUALIFY power >= (1 - 1e-9) * max(power) OVER (PARTITION BY {group_keys}, axis)),
    moments AS (
        SELECT {group_keys}, axis, avg(v) AS mean, stddev_samp(v) AS std, var_samp(v) AS var, median(v) AS median,
               min(v) AS min, max(v) AS max, max(v) - min(v) AS range,
               if(min(v) = max(v), 0, avg(d ** 3) / avg(d * d) ** 1.5) AS skew,
               if(min(v) = max(v), 0, avg(d ** 4) / avg(d * d) ** 2 - 3) AS kurtosis,
               count(*) * sum(v * v) AS spectral_energy
        FROM series GROUP BY ALL
    ),
    s AS (FROM moments NATURAL JOIN (SELECT {group_keys}, axis, min(k)::INT AS dominant_freq FROM peaks GROUP BY ALL)),
    windows AS (
        SELECT {group_keys}, count(*) AS n_samples {", (avg(label) > 0.5)::INT AS label" if labelled else ""}
        FROM ({windowed_sql}) GROUP BY ALL HAVING count(*) >= 2
    )
    SELECT {group_keys.removesuffix("w")} make_timestamp(w) AS window_start, n_samples,
           {", ".join(feature_exprs + ["label"] * labelled)}
    FROM windows LEFT JOIN s USING ({group_keys}) GROUP BY ALL"""


WINDOW_FEATURES = f"WITH {LABELLED_CTES} FROM ({extract_features_sql(assign_windows_sql('labelled'))})"

PARTIAL_FEATURES = f"WITH {PARSED_SAMPLES} FROM ({extract_features_sql(assign_windows_sql('partial_samples'), labelled=False)})"

_OVERLAPPING_WINDOWS = f"""
    SELECT * REPLACE (w - back AS w) FROM ({assign_windows_sql("labelled", 5_000_000)}), (VALUES (0), (5000000)) steps(back)
    QUALIFY w - back >= min(t) OVER (PARTITION BY pid)"""
OVERLAPPING_FEATURES = (
    f"WITH {LABELLED_CTES} FROM ({extract_features_sql(_OVERLAPPING_WINDOWS)})"
)

_WINDOWS_BY_LENGTH = assign_windows_sql(
    "labelled, (VALUES (5), (10), (30), (60)) lengths(window_seconds)",
    "window_seconds * 1000000",
)
FEATURES_BY_LENGTH = f"WITH {LABELLED_CTES} FROM ({extract_features_sql(_WINDOWS_BY_LENGTH, 'window_seconds, pid, w')})"

SPECTRA = f"""
WITH {LABELLED_CTES}, {_series_and_bins_sql(assign_windows_sql("labelled"), "pid, w")}
SELECT pid, make_timestamp(w) AS window_start, k::INT AS bin_no,
       {", ".join(f"sqrt(max(power) FILTER (axis = '{axis}')) AS {axis}_magnitude" for axis in AXES)}
FROM bins GROUP BY ALL"""

GRID_COVERAGE = f"""
WITH {LABELLED_CTES}
SELECT pid, (max(w) - min(w)) // 10000000 + 1 AS n_grid, count(*) FILTER (n >= 2) AS n_kept,
       count(*) FILTER (n = 1) AS n_single, n_grid - count(*) AS n_empty, max(n) AS max_samples
FROM (SELECT pid, w, count(*) AS n FROM ({assign_windows_sql("labelled")}) GROUP BY ALL) GROUP BY pid"""

CLASS_BALANCE = f"""
WITH {LABELLED_CTES},
windows AS (SELECT (avg(label) > 0.5)::INT AS label FROM ({assign_windows_sql("labelled")}) GROUP BY pid, w HAVING count(*) >= 2),
counts AS (
    SELECT *, (SELECT count(*) FROM labelled WHERE labelled.label = classes.label) AS n_samples,
           (SELECT count(*) FROM windows WHERE windows.label = classes.label) AS n_windows
    FROM (VALUES (0, 'Sober'), (1, 'Intoxicated')) classes(label, class_name)
)
SELECT label, class_name, n_samples, n_samples / nullif(sum(n_samples) OVER (), 0) AS sample_share,
       n_windows, n_windows / nullif(sum(n_windows) OVER (), 0) AS window_share,
       row_number() OVER (ORDER BY n_samples DESC, label)::INT AS rank_no
FROM counts"""

CLASS_BALANCE_BY_THRESHOLD = f"""
WITH {LABELLED_CTES},
limits AS (SELECT unnest([0.02, 0.05, 0.08, 0.1, 0.15])::DOUBLE AS threshold),
windows AS (
    SELECT threshold, count(*) AS n, count(*) FILTER (tac_reading >= threshold) AS positive
    FROM ({assign_windows_sql("labelled")}), limits GROUP BY threshold, pid, w
)
SELECT threshold, coalesce(sum(n), 0)::BIGINT AS n_samples, coalesce(sum(positive), 0)::BIGINT AS n_positive_samples,
       count(*) FILTER (n >= 2) AS n_windows, count(*) FILTER (n >= 2 AND positive > n / 2) AS n_positive_windows,
       count(*) FILTER (positive BETWEEN 1 AND n - 1) AS n_mixed_windows
FROM limits LEFT JOIN windows USING (threshold) GROUP BY threshold"""

FEATURE_DRIFT = f"""
WITH {SPLIT_CTES}, {FEATURE_NAMES_CTE},
vectors AS (
    SELECT false AS is_new, v FROM sides WHERE side = 'train' UNION ALL SELECT true, {FEATURE_VECTOR} FROM ({WINDOW_FEATURES})
),
shares AS (
    SELECT feature, is_new, v[f] AS value,
           count(*) FILTER (is_new) OVER below / nullif(count(*) FILTER (is_new) OVER whole, 0) AS new_share,
           count(*) FILTER (NOT is_new) OVER below / nullif(count(*) FILTER (NOT is_new) OVER whole, 0) AS old_share
    FROM names LEFT JOIN vectors ON true
    WINDOW whole AS (PARTITION BY f), below AS (PARTITION BY f ORDER BY round(v[f], 9))
),
drift AS (
    SELECT feature, count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new,
           avg(value) FILTER (NOT is_new) AS mean_old, avg(value) FILTER (is_new) AS mean_new,
           max(abs(new_share - old_share)) AS distance
    FROM shares GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY round(distance, 12) DESC, feature)::INT AS rank_no FROM drift"""
