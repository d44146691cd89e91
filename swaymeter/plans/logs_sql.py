"""Independent DuckDB reference SQL for the log queries."""

CONFUSION_COUNTS = """
    count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp"""

METRICS = """
    coalesce((tn + tp) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

VALID_PREDICTIONS = """
judged AS (
    SELECT p.*, pid, label FROM (SELECT DISTINCT * FROM prediction_log) p LEFT JOIN training_windows USING (window_id)
),
counted AS (FROM judged WHERE label IN (0, 1) AND prediction IN (0, 1))"""

CONFUSION_MATRICES = f"""
WITH {VALID_PREDICTIONS}, classes(class, name) AS (VALUES (0, 'Sober'), (1, 'Intoxicated'))
SELECT model_name, a.class AS label, p.class AS prediction, a.name AS label_name, p.name AS prediction_name,
       count(*) FILTER (counted.label = a.class AND counted.prediction = p.class) AS n_windows
FROM counted, classes a, classes p GROUP BY model_name, a.class, p.class, a.name, p.name"""

MODEL_METRICS = f"""
WITH {VALID_PREDICTIONS}
SELECT model_name, tn + fp + fn + tp AS n_counted, n - n_counted AS n_skipped, {METRICS},
       tn / nullif(tn + fp, 0) AS sober_accuracy
FROM (SELECT model_name, count(*) AS n, {CONFUSION_COUNTS} FROM judged GROUP BY ALL)"""

METRIC_COMPARISON = f"""
WITH {VALID_PREDICTIONS},
common AS (
    FROM counted QUALIFY count(*) OVER (PARTITION BY window_id) = (SELECT count(DISTINCT model_name) FROM counted)
),
quality AS (
    SELECT model_name, tn + fp + fn + tp AS n_common, {METRICS}
    FROM (SELECT model_name, {CONFUSION_COUNTS} FROM common GROUP BY ALL)
)
SELECT model_name, metric, n_common, score, rank() OVER (PARTITION BY metric ORDER BY score DESC)::INT AS rank_no
FROM quality UNPIVOT (score FOR metric IN (accuracy, "precision", recall, f1))"""

PARTICIPANT_METRICS = f"""
WITH {VALID_PREDICTIONS}
SELECT * EXCLUDE ("precision", f1) FROM (
    SELECT *, {METRICS}, tn / nullif(tn + fp, 0) AS sober_accuracy
    FROM (SELECT model_name, pid, {CONFUSION_COUNTS} FROM counted GROUP BY ALL)
)"""

_CANDIDATES = """
candidates AS (
    SELECT search_id, candidate_no, max(model_family) FILTER (fold_no = 0) AS model_family,
           max(params) FILTER (fold_no = 0) AS params,
           if(count(*) FILTER (counts) = 5, round(avg(accuracy) FILTER (counts), 9), NULL) AS score
    FROM (SELECT DISTINCT *, fold_no BETWEEN 0 AND 4 AND isfinite(accuracy) AS counts FROM search_trials) GROUP BY ALL
)"""

BEST_CANDIDATES = f"""
WITH {_CANDIDATES},
best AS (
    SELECT search_id, candidate_no AS best_candidate_no, params AS best_params, score AS best_accuracy
    FROM candidates WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY score DESC, candidate_no) = 1
)
FROM (SELECT search_id, count(*) AS n_candidates, count(score) AS n_scored FROM candidates GROUP BY ALL)
LEFT JOIN best USING (search_id)"""

SEARCH_PROGRESS = f"""
WITH {_CANDIDATES},
judged AS (
    SELECT search_id, candidate_no, score AS cv_accuracy,
           score IS NOT NULL AND (score > max(score) OVER earlier) IS NOT FALSE AS improved
    FROM candidates
    WINDOW earlier AS (PARTITION BY search_id ORDER BY candidate_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, max(candidate_no) FILTER (improved) OVER so_far AS best_candidate_no,
       max(cv_accuracy) OVER so_far AS best_accuracy
FROM judged WINDOW so_far AS (PARTITION BY search_id ORDER BY candidate_no)"""

PARAMETER_EFFECTS = f"""
WITH {_CANDIDATES},
scored AS (
    SELECT *, max(score) OVER (PARTITION BY search_id) - score AS regret,
           if(json_valid(params) AND ltrim(params) LIKE '{{%', params, '{{}}')::JSON AS settings
    FROM candidates WHERE score IS NOT NULL
)
SELECT model_family, key AS param_name, coalesce(value ->> '$', 'null') AS param_value, count(*) AS n_candidates,
       avg(score) AS mean_accuracy, avg(regret) AS mean_regret
FROM scored, json_each(settings) GROUP BY ALL"""

EARLY_STOPS = """
WITH curves AS (SELECT DISTINCT run_id, iter, logloss FROM loss_logs WHERE side = 'test' AND isfinite(logloss)),
judged AS (
    SELECT *, (logloss < min(logloss) OVER earlier) IS NOT FALSE AS improved FROM curves
    WINDOW earlier AS (PARTITION BY run_id ORDER BY iter ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
tracked AS (SELECT *, max(iter) FILTER (improved) OVER (PARTITION BY run_id ORDER BY iter) AS best FROM judged),
stopped AS (SELECT *, min(iter) FILTER (iter::BIGINT - best >= 50) OVER (PARTITION BY run_id) AS stop_iter FROM tracked)
SELECT run_id, stop_iter, max(best) FILTER (seen) AS best_iter, min(logloss) FILTER (seen) AS best_loss,
       min(logloss) < best_loss AS missed_better
FROM (SELECT *, (iter <= stop_iter) IS NOT FALSE AS seen FROM stopped) GROUP BY run_id, stop_iter"""
