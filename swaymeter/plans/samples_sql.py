"""Independent DuckDB reference SQL for the sample queries."""


def _parse_number_sql(column: str) -> str:
    decimal_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST(trim({column}) AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({column}, '{decimal_pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END)"


def _to_micros_sql(expr: str) -> str:
    in_range = (
        f"round({expr}) >= 0 AND round({expr}) < epoch_us(TIMESTAMP '2262-01-01')"
    )
    return f"(CASE WHEN {in_range} THEN TRY_CAST(round({expr}) AS BIGINT) END)"


_EPOCH = _parse_number_sql("sample_time")

# Times stay in epoch microseconds (column t) until the final SELECT converts them to timestamps.
PARSED_SAMPLES = f"""
parsed AS (
    SELECT raw AS raw, pid, {_to_micros_sql(f"{_EPOCH} * if({_EPOCH} > 1e10, 1e3, 1e6)")} AS t,
           {_parse_number_sql("x")} AS x, {_parse_number_sql("y")} AS y, {_parse_number_sql("z")} AS z,
           (pid <> '' AND pid IN (SELECT pid FROM pid_list)) IS TRUE AS listed
    FROM accel_raw raw
),
partial_samples AS (
    SELECT pid, t, x, y, z FROM parsed WHERE listed AND t IS NOT NULL AND (x = 0 AND y = 0 AND z = 0) IS NOT TRUE
),
samples AS (FROM partial_samples WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL)"""

PARSED_READINGS = f"""
lines AS (
    SELECT file_name, line_no, received_at, {_to_micros_sql(f"{_parse_number_sql('reading_time')} * 1e6")} AS t,
           CASE WHEN suffix(file_name, '_clean_TAC.csv') THEN left(file_name, -14) END AS pid,
           {_parse_number_sql("tac_reading")} AS reading
    FROM tac_raw
),
readings AS (FROM lines WHERE pid IS NOT NULL AND t IS NOT NULL AND reading >= 0)"""


def label_samples_sql(readings_table: str) -> str:
    """Build SQL that labels samples through an as-of join with ``readings_table``."""
    return f"""
    SELECT s.*, r.t AS read_at, r.reading AS tac_reading, coalesce(r.reading >= 0.08, false)::INT AS label
    FROM samples s
    ASOF LEFT JOIN (SELECT pid, t, arg_max(reading, line_no) AS reading FROM {readings_table} GROUP BY ALL) r
        ON s.pid = r.pid AND s.t >= r.t
    WHERE s.pid IN (SELECT pid FROM {readings_table})"""


LABELLED_CTES = f"{PARSED_SAMPLES}, {PARSED_READINGS}, labelled AS ({label_samples_sql('readings')})"

LABELLED_SAMPLES = f"""
WITH {LABELLED_CTES} SELECT pid, make_timestamp(t) AS sample_time, x, y, z, tac_reading, label FROM labelled"""

FIRST_SAMPLES = f"{LABELLED_SAMPLES} ORDER BY pid, t, x, y, z LIMIT 5"

READING_FILE_REPORT = f"""
WITH {PARSED_READINGS},
counts AS (
    SELECT file_name, pid, count(*) AS n_lines,
           count(*) FILTER (t IS NULL) AS bad_time,
           count(*) FILTER (t IS NOT NULL AND reading IS NULL) AS bad_value,
           count(*) FILTER (t IS NOT NULL AND reading < 0) AS negative,
           count(*) FILTER (t IS NOT NULL AND reading >= 0) AS kept
    FROM lines GROUP BY ALL
)
SELECT file_name, pid, CASE WHEN pid IS NULL THEN 'ignored' WHEN kept > 0 THEN 'read' ELSE 'empty' END AS status,
       n_lines, if(pid IS NULL, NULL, bad_time) AS n_bad_time, if(pid IS NULL, NULL, bad_value) AS n_bad_value,
       if(pid IS NULL, NULL, negative) AS n_negative, if(pid IS NULL, NULL, kept) AS n_kept
FROM counts"""

REJECTED_SAMPLES = f"""
WITH {PARSED_SAMPLES}
SELECT unnest(raw),
       CASE WHEN x = 0 AND y = 0 AND z = 0 THEN 'all_zero' WHEN NOT listed THEN 'unlisted_pid'
            WHEN t IS NULL THEN 'bad_time' WHEN x + y + z IS NULL THEN 'bad_axis' END AS reason
FROM parsed WHERE reason IS NOT NULL"""

_COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, count({name}) AS n_filled,
           count(*) - count({name}) AS n_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
           max(v) AS max_value
    FROM (SELECT *, t AS sample_time, {name if data_type in ("double", "int") else "NULL"}::DOUBLE AS v FROM labelled)"""
    for name, data_type in [
        ("pid", "string"),
        ("sample_time", "timestamp"),
        *[(name, "double") for name in ("x", "y", "z", "tac_reading")],
        ("label", "int"),
    ]
)
COLUMN_PROFILE = f"WITH {LABELLED_CTES} {_COLUMN_PROFILES}"

COVERAGE = f"""
WITH {PARSED_SAMPLES}, {PARSED_READINGS},
people AS (
    SELECT pid, (SELECT count(*) FROM samples s WHERE s.pid = p.pid) AS n_samples,
           (SELECT count(*) FROM readings r WHERE r.pid = p.pid) AS n_readings
    FROM (SELECT pid FROM pid_list WHERE pid <> '' UNION SELECT pid FROM readings) p
)
SELECT *, CASE WHEN pid NOT IN (SELECT pid FROM pid_list WHERE pid <> '') THEN 'unlisted'
               WHEN n_samples = 0 THEN 'no_samples' WHEN n_readings = 0 THEN 'no_readings' ELSE 'aligned' END AS status
FROM people"""

SPANS = f"""
WITH {PARSED_SAMPLES}
SELECT pid, make_timestamp(min(t)) AS first_time, make_timestamp(max(t)) AS last_time,
       (max(t) - min(t)) / 1e6 AS span_seconds, count(*) AS n_samples, count(*) OVER () AS n_participants
FROM samples GROUP BY pid"""

STALENESS = f"""
WITH {LABELLED_CTES}
SELECT pid, count(*) AS n_samples, count(*) - count(age) AS n_unmatched, count(*) FILTER (age > 3600) AS n_stale,
       avg(age) AS mean_age_seconds, max(age) AS max_age_seconds
FROM (SELECT pid, (t - read_at) / 1e6 AS age FROM labelled) GROUP BY pid"""

SESSIONS = f"""
WITH {PARSED_SAMPLES},
times AS (
    SELECT pid, t, count(*) AS n, t - lag(t) OVER (PARTITION BY pid ORDER BY t) AS gap FROM samples GROUP BY pid, t
),
numbered AS (SELECT *, count(*) FILTER (gap > 10e6) OVER (PARTITION BY pid ORDER BY t) AS session FROM times)
SELECT pid, make_timestamp(min(t)) AS session_start, make_timestamp(max(t)) AS session_end,
       sum(n)::BIGINT AS n_samples, count(*) AS n_times,
       (count(*) - 1) / nullif((max(t) - min(t)) / 1e6, 0) AS rate_hz,
       max(gap) FILTER (gap > 10e6) / 1e6 AS gap_seconds
FROM numbered GROUP BY pid, session"""

EPISODES = f"""
WITH {PARSED_SAMPLES}, {PARSED_READINGS},
settled AS (SELECT pid, t, arg_max(reading, line_no) AS reading FROM readings GROUP BY ALL),
numbered AS (
    SELECT *, lead(t) OVER along AS next_t, count(*) FILTER (reading < 0.08) OVER along AS run
    FROM settled WINDOW along AS (PARTITION BY pid ORDER BY t)
),
runs AS (
    SELECT pid, min(t) AS opens, arg_max_null(next_t, t) AS closes, count(*) AS n_readings, max(reading) AS peak
    FROM numbered WHERE reading >= 0.08 GROUP BY pid, run
)
SELECT pid, make_timestamp(opens) AS episode_start, make_timestamp(closes) AS episode_end, n_readings,
       peak AS peak_reading,
       (SELECT count(*) FROM samples s WHERE s.pid = runs.pid AND t >= opens AND (t < closes) IS NOT FALSE) AS n_samples
FROM runs"""

HOURLY_PROFILE = f"""
WITH {LABELLED_CTES}
SELECT hour(make_timestamp(t))::INT AS hour_of_day, count(*) AS n_samples, count(DISTINCT pid) AS n_participants,
       count(DISTINCT pid) FILTER (label = 1) AS n_intoxicated_participants, avg(label) AS intoxicated_share,
       avg(tac_reading) AS mean_reading, avg(sqrt(x * x + y * y + z * z)) AS mean_magnitude
FROM labelled GROUP BY ALL"""
