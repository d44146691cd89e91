"""DuckDB reference SQL for the saved-model queries, using recursive CTEs to evaluate trees and network layers."""

from swaymeter.plans.logs_sql import CONFUSION_COUNTS, METRICS
from swaymeter.plans.samples_sql import PARSED_READINGS, PARSED_SAMPLES
from swaymeter.plans.training_sets_sql import (
    FEATURE_NAMES_CTE,
    SPLIT_CTES,
    FEATURE_VECTOR,
)
from swaymeter.plans.windows_sql import extract_features_sql, assign_windows_sql

_NODES = """
models AS (FROM saved_models WHERE suffix(model_file, '.pkl')),
nodes AS (
    SELECT model_file, tree_no, generate_subscripts(tree, 1) - 1 AS node_no, unnest(tree, recursive := true)
    FROM (SELECT model_file, generate_subscripts(trees, 1) - 1 AS tree_no, unnest(trees) AS tree FROM models)
)"""


def score_windows_sql(windows_table: str) -> str:
    """Build recursive CTEs ending in ``scored`` from a table with ``window_id`` and feature vector ``v``."""
    return f"""{_NODES},
inputs AS (
    SELECT model_file, kind, window_id,
           if(scaler IS NULL, v, list_transform(v, lambda e, f: (e - scaler.means[f]) / scaler.scales[f])) AS v
    FROM {windows_table}, (SELECT model_file, kind, scaler FROM models)
),
walk AS (
    SELECT model_file, window_id, tree_no, node_no FROM inputs JOIN nodes USING (model_file) WHERE node_no = 0
    UNION ALL
    SELECT model_file, window_id, tree_no, if(v[feature + 1] <= threshold, left_node, right_node)
    FROM walk JOIN nodes USING (model_file, tree_no, node_no) JOIN inputs USING (model_file, window_id)
    WHERE feature >= 0
),
leaves AS (SELECT model_file, window_id, tree_no, leaf_value FROM walk NATURAL JOIN nodes WHERE feature = -1),
units AS (
    SELECT model_file, depth, is_last, generate_subscripts(layer, 1) AS unit_no, unnest(layer) AS unit
    FROM (SELECT *, depth = len(layers) - 1 AS is_last
          FROM (SELECT *, generate_subscripts(layers, 1) - 1 AS depth, unnest(layers) AS layer FROM models))
),
flow AS (
    SELECT model_file, window_id, 0 AS depth, false AS is_score, v FROM inputs
    UNION ALL
    SELECT model_file, window_id, depth + 1, is_last, list(if(is_last, total, tanh(total)) ORDER BY unit_no)
    FROM (SELECT *, unit.bias + list_dot_product(unit.weights, v) AS total
          FROM flow JOIN units USING (model_file, depth))
    GROUP BY ALL
),
scores AS (
    SELECT model_file, kind, window_id, if(kind = 'forest', avg(leaf_value), sum(leaf_value)) AS score
    FROM leaves JOIN models USING (model_file) GROUP BY model_file, kind, window_id
    UNION ALL SELECT model_file, 'dense', window_id, v[1] FROM flow WHERE is_score
),
scored AS (SELECT *, (score > if(kind = 'forest', 0.5, 0))::INT AS prediction FROM scores)"""


def detections_sql(windowed_sql: str) -> str:
    """Build recursive CTEs ending in ``detected``, the saved random forest's prediction for each sample window."""
    return f"""{PARSED_SAMPLES},
described AS (
    SELECT row_number() OVER (ORDER BY pid, window_start) AS window_id, pid, window_start, n_samples, {FEATURE_VECTOR} AS v
    FROM ({extract_features_sql(windowed_sql, labelled=False)})
),
{score_windows_sql("described")},
detected AS (
    SELECT pid, window_start, n_samples, score, prediction FROM described JOIN scored USING (window_id)
    WHERE model_file = 'forest.pkl'
)"""


_SCORED = f"WITH RECURSIVE {SPLIT_CTES}, {score_windows_sql('complete')}"

DENSE_SCORES = f"{_SCORED} SELECT model_file, window_id, score, prediction FROM scored WHERE kind = 'dense'"

TREE_SCORES = f"{_SCORED} SELECT model_file, window_id, score, prediction FROM scored WHERE kind <> 'dense'"

DETECTIONS = (
    f"WITH RECURSIVE {detections_sql(assign_windows_sql('samples'))} FROM detected"
)

LEADERBOARD = f"""{_SCORED},
counts AS (
    SELECT model_file, {CONFUSION_COUNTS}
    FROM models LEFT JOIN (FROM scored JOIN sides USING (window_id) WHERE side = 'test') USING (model_file) GROUP BY ALL
)
SELECT model_file, row_number() OVER (ORDER BY accuracy DESC, model_file)::INT AS rank_no, * EXCLUDE (model_file)
FROM (SELECT model_file, tn + fp + fn + tp AS n_test, {METRICS} FROM counts)"""

TEST_CONFUSIONS = f"""{_SCORED}, classes(class, name) AS (VALUES (0, 'Sober'), (1, 'Intoxicated'))
SELECT model_file, a.class AS label, p.class AS prediction, a.name AS label_name, p.name AS prediction_name,
       count(*) FILTER (side = 'test' AND judged.label = a.class AND judged.prediction = p.class) AS n_windows
FROM models LEFT JOIN (FROM scored JOIN sides USING (window_id)) judged USING (model_file), classes a, classes p
GROUP BY model_file, a.class, p.class, a.name, p.name"""

WEIGHT_IMPORTANCE = f"""
WITH {_NODES}, {FEATURE_NAMES_CTE}
SELECT model_file, feature, layers[1][1].weights[f] AS weight, abs(weight) AS importance,
       row_number() OVER (PARTITION BY model_file ORDER BY round(importance, 12) DESC, feature)::INT AS rank_no
FROM models, names WHERE kind = 'linear'
"""

STAGED_LOSSES = f"""{_SCORED}
SELECT model_file, side, tree_no::INT AS iter, avg(ln(1 + exp(s)) - label * s) AS logloss
FROM (SELECT *, sum(leaf_value) OVER (PARTITION BY model_file, window_id ORDER BY tree_no) AS s FROM leaves)
JOIN sides USING (window_id)
WHERE model_file IN (SELECT model_file FROM models WHERE kind = 'boosted') GROUP BY ALL"""

SPLIT_IMPORTANCE = f"""
WITH {_NODES}, {FEATURE_NAMES_CTE},
totals AS (
    SELECT m.model_file, names.feature, count(gain) AS n_splits, coalesce(sum(gain), 0) AS gain
    FROM models m CROSS JOIN names LEFT JOIN nodes n ON n.model_file = m.model_file AND n.feature = f - 1
    WHERE kind IN ('forest', 'boosted') GROUP BY ALL
)
SELECT model_file, feature, n_splits, coalesce(gain / nullif(sum(gain) OVER model, 0), 0) AS gain_share,
       row_number() OVER (model ORDER BY n_splits DESC, feature)::INT AS split_rank,
       row_number() OVER (model ORDER BY gain DESC, feature)::INT AS gain_rank
FROM totals WINDOW model AS (PARTITION BY model_file)"""

EPISODE_OUTCOMES = f"""
WITH RECURSIVE {detections_sql(assign_windows_sql("samples"))}, {PARSED_READINGS},
changes AS (
    SELECT pid, t, (arg_max(reading, line_no) >= 0.08)::INT AS label FROM readings GROUP BY pid, t
    QUALIFY label IS DISTINCT FROM lag(label) OVER (PARTITION BY pid ORDER BY t)
),
stretches AS (
    SELECT pid, make_timestamp(t) AS stretch_start,
           make_timestamp(lead(t) OVER (PARTITION BY pid ORDER BY t)) AS stretch_end, label
    FROM changes
)
SELECT s.*, count(prediction) AS n_windows, count(*) FILTER (prediction = 1) AS n_flagged,
       (epoch_us(min(window_start) FILTER (prediction = 1)) - epoch_us(stretch_start)) / 1e6 AS delay_seconds,
       CASE WHEN n_windows = 0 THEN 'unobserved' WHEN label = 1 THEN if(n_flagged > 0, 'detected', 'missed')
            ELSE if(n_flagged > 0, 'false_alarm', 'quiet') END AS outcome
FROM stretches s LEFT JOIN detected d
    ON s.pid = d.pid AND window_start >= stretch_start AND window_start < coalesce(stretch_end, 'infinity')
GROUP BY s.pid, stretch_start, stretch_end, label"""

_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"

SMOOTHED_METRICS = f"""{_SCORED}, histories(history_seconds) AS (VALUES (0), (60), (300), (1800)),
timed AS (SELECT scored.*, pid, epoch_us(window_start) AS t FROM scored JOIN training_windows USING (window_id)),
smoothed AS (
    SELECT own.model_file, history_seconds, label,
           (avg(other.score) > if(own.kind = 'forest', 0.5, 0))::INT AS prediction
    FROM histories, timed own JOIN sides USING (window_id), timed other
    WHERE side = 'test' AND other.model_file = own.model_file AND other.pid = own.pid
      AND own.t - other.t BETWEEN 0 AND history_seconds * 1e6
    GROUP BY own.model_file, own.kind, history_seconds, own.window_id, label
)
SELECT *, coalesce((tn + tp) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy, {_F1} AS f1
FROM (
    SELECT model_file, history_seconds, {CONFUSION_COUNTS}
    FROM (FROM models, histories) LEFT JOIN smoothed USING (model_file, history_seconds) GROUP BY ALL
)"""

TUNED_THRESHOLDS = f"""{_SCORED},
judged AS (SELECT model_file, side, label, prediction, round(score, 9) AS s FROM scored JOIN sides USING (window_id)),
tried AS (
    SELECT model_file, threshold, side, {CONFUSION_COUNTS}
    FROM (
        SELECT model_file, threshold, side, label, (s >= threshold)::INT AS prediction
        FROM (SELECT DISTINCT model_file, s AS threshold FROM judged WHERE side = 'train')
        JOIN judged USING (model_file)
    ) GROUP BY ALL
),
chosen AS (
    SELECT model_file, threshold, {_F1} AS train_f1 FROM tried WHERE side = 'train'
    QUALIFY row_number() OVER (PARTITION BY model_file ORDER BY train_f1 DESC, threshold DESC) = 1
),
defaults AS (
    SELECT model_file, {_F1} AS default_f1
    FROM (SELECT model_file, {CONFUSION_COUNTS} FROM judged WHERE side = 'test' GROUP BY ALL)
),
areas AS (
    SELECT model_file, avg((sign(a.s - b.s) + 1) / 2) AS roc_auc FROM judged a JOIN judged b USING (model_file, side)
    WHERE side = 'test' AND a.label = 1 AND b.label = 0 GROUP BY ALL
)
SELECT model_file, threshold, train_f1, tn, fp, fn, tp, {_F1} AS test_f1, default_f1, roc_auc
FROM chosen JOIN tried USING (model_file, threshold) JOIN defaults USING (model_file) LEFT JOIN areas USING (model_file)
WHERE side = 'test'"""

PAIRED_TESTS = f"""{_SCORED},
judged AS (
    SELECT model_file, window_id, prediction = label AS ok FROM scored JOIN sides USING (window_id) WHERE side = 'test'
),
paired AS (
    SELECT a.model_file AS model_a, b.model_file AS model_b, a.ok AS a_ok, b.ok AS b_ok
    FROM judged a JOIN judged b USING (window_id)
),
tables AS (
    SELECT model_a, model_b, count(*) FILTER (a_ok AND b_ok) AS both_right,
           count(*) FILTER (a_ok AND NOT b_ok) AS only_a_right, count(*) FILTER (b_ok AND NOT a_ok) AS only_b_right,
           count(*) FILTER (NOT a_ok AND NOT b_ok) AS both_wrong, only_a_right + only_b_right AS m
    FROM (SELECT a.model_file AS model_a, b.model_file AS model_b FROM models a, models b)
    LEFT JOIN paired USING (model_a, model_b) WHERE model_a < model_b GROUP BY model_a, model_b
)
SELECT * EXCLUDE (m), least(1, 2 * list_sum(list_transform(range(least(only_a_right, only_b_right) + 1),
       lambda k: exp(lgamma(m + 1) - lgamma(k + 1) - lgamma(m - k + 1) - m * ln(2))))) AS p_value
FROM tables"""

PREDICTION_CHANGES = f"""{_SCORED}, {FEATURE_NAMES_CTE},
passing AS (
    SELECT model_file, tree_no, node_no, count(*) AS n, avg(leaf_value) AS mean
    FROM walk JOIN leaves USING (model_file, window_id, tree_no) JOIN sides USING (window_id)
    WHERE side = 'train' GROUP BY ALL
),
changes AS (
    SELECT s.model_file, s.feature + 1 AS f, sum((l.mean - r.mean) ^ 2 * l.n * r.n / (l.n + r.n)) AS change
    FROM nodes s
    JOIN passing l ON l.model_file = s.model_file AND l.tree_no = s.tree_no AND l.node_no = s.left_node
    JOIN passing r ON r.model_file = s.model_file AND r.tree_no = s.tree_no AND r.node_no = s.right_node
    WHERE s.feature >= 0 GROUP BY ALL
),
shares AS (
    SELECT model_file, feature, coalesce(change, 0) AS prediction_change,
           coalesce(100 * change / nullif(sum(change) OVER (PARTITION BY model_file), 0), 0) AS importance
    FROM (SELECT model_file, names.* FROM models, names WHERE kind = 'boosted') LEFT JOIN changes USING (model_file, f)
)
SELECT *, row_number() OVER (PARTITION BY model_file ORDER BY round(importance, 9) DESC, feature)::INT AS rank_no
FROM shares"""
