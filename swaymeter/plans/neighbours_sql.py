"""DuckDB reference SQL for the nearest-neighbour queries, using brute-force pairwise distances."""

from swaymeter.plans.training_sets_sql import SCALED_CTES
from swaymeter.study import FEATURES


def _distance_sql(p: int) -> str:
    abs_diffs = [f"abs(q.v[{i}] - t.v[{i}])" for i in range(1, len(FEATURES) + 1)]
    return f"({' + '.join(' * '.join([diff] * p) for diff in abs_diffs)}) ** (1 / {p})"


def _knn_votes_sql(
    join_condition: str,
    fold_column: str,
    minkowski_orders: list[int],
    k_values: list[int],
) -> str:
    pairs_sql = " UNION ALL ".join(
        f"""SELECT q.window_id, q.label, q.{fold_column} AS fold_no, {p} AS p, t.window_id AS neighbour_id,
                   t.label AS neighbour_label, {_distance_sql(p)} AS distance
            FROM scaled q JOIN scaled t ON t.side = 'train' AND {join_condition}"""
        for p in minkowski_orders
    )
    return f"""{SCALED_CTES},
neighbours AS (
    SELECT *, row_number() OVER (PARTITION BY window_id, p ORDER BY distance, neighbour_id)::INT AS rank_no
    FROM ({pairs_sql}) QUALIFY rank_no <= {max(k_values)}
),
voted AS (
    SELECT window_id, label, fold_no, p, k, weights,
           CASE WHEN weights = 'uniform' THEN avg(neighbour_label)
                WHEN min(distance) = 0 THEN avg(neighbour_label) FILTER (distance = 0)
                ELSE sum(neighbour_label / distance) / sum(1 / distance) END AS vote_share,
           (vote_share > 0.5)::INT AS prediction
    FROM neighbours, (SELECT unnest({k_values}) AS k), (VALUES ('uniform'), ('distance')) kinds(weights)
    WHERE rank_no <= k GROUP BY window_id, label, fold_no, p, k, weights
)"""


def _cross_validation_sql(
    fold_column: str, minkowski_orders: list[int], k_values: list[int]
) -> str:
    return _knn_votes_sql(
        f"q.side = 'train' AND q.{fold_column} <> t.{fold_column}",
        fold_column,
        minkowski_orders,
        k_values,
    )


NEIGHBOURS = f"""
WITH {_knn_votes_sql("q.side = 'test'", "shuffled_fold", [2], [5])}
SELECT window_id, rank_no, neighbour_id, neighbour_label, distance FROM neighbours"""

VOTES = f"""
WITH {_knn_votes_sql("q.side = 'test'", "shuffled_fold", [1, 2, 3], [5])}
SELECT window_id, p, weights, label, vote_share, prediction FROM voted"""

FOLD_ACCURACIES = f"""
WITH {_cross_validation_sql("shuffled_fold", [2], [5])}
SELECT *, avg(accuracy) OVER () AS cv_accuracy FROM (
    SELECT fold_no, count(*) AS n_windows, count(*) FILTER (prediction = label) AS n_correct,
           n_correct / n_windows AS accuracy
    FROM voted WHERE weights = 'uniform' GROUP BY fold_no
)"""

GRID_SCORES = f"""
WITH {_cross_validation_sql("stratified_fold", [1, 2, 3], list(range(1, 30, 2)))},
scores AS (
    SELECT row_number() OVER (ORDER BY k, weights DESC, p)::INT AS candidate_no, k, weights, p,
           avg(accuracy) AS cv_accuracy
    FROM (SELECT k, weights, p, fold_no, avg((prediction = label)::INT) AS accuracy FROM voted GROUP BY ALL)
    GROUP BY k, weights, p
)
SELECT *, row_number() OVER (ORDER BY round(cv_accuracy, 9) DESC, candidate_no) = 1 AS is_best FROM scores"""

RANDOM_TRIALS = f"""
WITH drawn AS (
    SELECT row_number() OVER (ORDER BY md5('42:' || candidate_no))::INT AS trial_no, * EXCLUDE (is_best)
    FROM ({GRID_SCORES}) QUALIFY trial_no <= 20
),
judged AS (
    SELECT *, round(cv_accuracy, 9) > coalesce(max(round(cv_accuracy, 9)) OVER earlier, -1) AS improved
    FROM drawn WINDOW earlier AS (ORDER BY trial_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, max(trial_no) FILTER (improved) OVER (ORDER BY trial_no) AS best_trial_no FROM judged"""
