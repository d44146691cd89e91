"""DuckDB reference SQL for the late-data queries, fully recomputing the before and after states."""

from swaymeter.plans.samples_sql import LABELLED_CTES, label_samples_sql
from swaymeter.plans.windows_sql import extract_features_sql, assign_windows_sql

_BEFORE_CUTOFF = "received_at < TIMESTAMPTZ '2024-09-16 00:00:00+00'"

MERGED_FEATURES = f"""
WITH early_samples AS (FROM accel_raw WHERE {_BEFORE_CUTOFF}), early_lines AS (FROM tac_raw WHERE {_BEFORE_CUTOFF}),
earlier AS (
    WITH accel_raw AS (FROM early_samples), tac_raw AS (FROM early_lines), {LABELLED_CTES}
    SELECT pid, make_timestamp(w) AS window_start, count(*) AS old_size, (avg(label) > 0.5)::INT AS old_label
    FROM ({assign_windows_sql("labelled")}) GROUP BY ALL HAVING count(*) >= 2
),
later AS (WITH {LABELLED_CTES} FROM ({extract_features_sql(assign_windows_sql("labelled"))}))
SELECT later.*, CASE WHEN old_size IS NULL THEN 'inserted'
                     WHEN old_size <> n_samples OR old_label <> label THEN 'updated'
                     ELSE 'unchanged' END AS merge_action
FROM later LEFT JOIN earlier USING (pid, window_start)"""

RELABELLED_SAMPLES = f"""
WITH {LABELLED_CTES}, early AS (FROM readings WHERE {_BEFORE_CUTOFF}),
earlier AS (SELECT DISTINCT pid, t, tac_reading AS old_reading, label AS old_label FROM ({label_samples_sql("early")}))
SELECT pid, make_timestamp(t) AS sample_time, x, y, z, old_reading, old_label, tac_reading AS new_reading,
       label AS new_label, if(old_label IS NULL, 'inserted', 'updated') AS merge_action
FROM labelled LEFT JOIN earlier USING (pid, t)
WHERE old_label IS NULL OR old_reading IS DISTINCT FROM tac_reading"""
