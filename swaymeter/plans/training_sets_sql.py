"""Independent DuckDB reference SQL for the queries that prepare the training data."""

from swaymeter.study import AXES, FEATURES

FEATURE_VECTOR = f"[{', '.join(FEATURES)}]::DOUBLE[]"
FEATURE_NAMES_CTE = f"names AS (SELECT unnest({list(FEATURES)}) AS feature, unnest(range(1, {len(FEATURES) + 1})) AS f)"

SPLIT_CTES = f"""
complete AS (
    SELECT window_id, pid, label, {FEATURE_VECTOR} AS v FROM training_windows
    WHERE {" AND ".join(f"isfinite({name})" for name in FEATURES)}
),
usable AS (SELECT *, md5('42:' || window_id) AS shuffle FROM complete WHERE label IN (0, 1)),
sides AS (
    SELECT *, if(row_number() OVER (ORDER BY shuffle, window_id) <= ceil(count(*) OVER () / 5), 'test', 'train') AS side
    FROM usable
),
dealt AS (
    SELECT *, ((row_number() OVER (PARTITION BY side ORDER BY shuffle) - 1) % 5)::INT AS shuffled_fold,
           ((row_number() OVER (PARTITION BY side, label ORDER BY shuffle) - 1) % 5)::INT AS stratified_fold
    FROM sides
)"""

SCALED_CTES = f"""{SPLIT_CTES}, {FEATURE_NAMES_CTE},
moments AS (
    SELECT f, avg(v[f]) AS mean, if(min(v[f]) = max(v[f]), 1, stddev_pop(v[f])) AS scale
    FROM sides, names WHERE side = 'train' GROUP BY f
),
scaler AS (SELECT list(mean ORDER BY f) AS means, list(scale ORDER BY f) AS scales FROM moments),
scaled AS (
    SELECT dealt.* REPLACE (list_transform(v, lambda e, f: (e - means[f]) / scales[f]) AS v) FROM dealt, scaler
)"""

HOLDOUT = f"WITH {SPLIT_CTES} SELECT window_id, label, side FROM sides"

PARTICIPANT_HOLDOUT = f"""
WITH {SPLIT_CTES}
SELECT window_id, pid, label,
       if(dense_rank() OVER (ORDER BY md5('42:' || pid)) <= ceil(count(DISTINCT pid) OVER () / 5), 'test', 'train')
           AS side
FROM usable"""

STABLE_HOLDOUT = f"""
WITH {SPLIT_CTES} SELECT window_id, label, if(shuffle < '333333333333', 'test', 'train') AS side FROM usable"""

SHUFFLED_FOLDS = f"WITH {SPLIT_CTES} SELECT window_id, label, shuffled_fold AS fold_no FROM dealt WHERE side = 'train'"

STRATIFIED_FOLDS = f"WITH {SPLIT_CTES} SELECT window_id, label, stratified_fold AS fold_no FROM dealt WHERE side = 'train'"

BALANCED_WEIGHTS = f"""
WITH {SPLIT_CTES}
SELECT window_id, label,
       count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
FROM sides WHERE side = 'train'"""

Z_SCORES = f"""
WITH {SCALED_CTES}
SELECT window_id, side, label, {", ".join(f"v[{index}] AS {name}" for index, name in enumerate(FEATURES, start=1))}
FROM scaled"""

_IS_INCONSISTENT = " OR ".join(
    f"""{axis}_min - {axis}_median > 0.001 OR {axis}_median - {axis}_max > 0.001
        OR abs({axis}_range - ({axis}_max - {axis}_min)) > 0.001 OR abs({axis}_var - {axis}_std * {axis}_std) > 0.001"""
    for axis in AXES
)
WINDOW_VALIDATION_ERRORS = f"""
WITH {SPLIT_CTES}
SELECT window_id, 'bad_label' AS problem, pid FROM training_windows WHERE (label IN (0, 1)) IS NOT TRUE
UNION ALL SELECT window_id, 'incomplete', pid FROM training_windows ANTI JOIN complete USING (window_id)
UNION ALL SELECT window_id, 'inconsistent', pid FROM training_windows SEMI JOIN complete USING (window_id)
    WHERE {_IS_INCONSISTENT}
UNION ALL SELECT window_id, 'repeated', pid FROM training_windows
    QUALIFY window_id > min(window_id) OVER (PARTITION BY pid, window_start)"""

CLASS_PROFILE = f"""
WITH {FEATURE_NAMES_CTE},
stacked AS (
    SELECT f, label, v[f] AS e FROM (SELECT label, {FEATURE_VECTOR} AS v FROM training_windows), names
    WHERE label IN (0, 1) AND isfinite(v[f])
)
SELECT feature, count(e) FILTER (label = 0) AS n_sober, avg(e) FILTER (label = 0) AS mean_sober,
       stddev_samp(e) FILTER (label = 0) AS std_sober, count(e) FILTER (label = 1) AS n_intoxicated,
       avg(e) FILTER (label = 1) AS mean_intoxicated, stddev_samp(e) FILTER (label = 1) AS std_intoxicated,
       CASE WHEN min(e) < max(e) AND min(label) < max(label) THEN corr(e, label) END AS correlation
FROM names LEFT JOIN stacked USING (f) GROUP BY feature"""
