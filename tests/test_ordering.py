import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright, spark_partition_id

from swaymeter.operators.asof import asof_join
from swaymeter.operators.ordering import sort_and_number, with_running_aggregate
from swaymeter.operators.quantiles import QUARTILES, compute_exact_quantiles
from swaymeter.sources.tables import CLEAN_SAMPLES_SCHEMA, create_small_dataframe
from tests.support import assert_tables_equal, at, collect_sorted_rows


@pytest.fixture(autouse=True)
def many_partitions(setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize(
    ("aggregate", "inclusive"), [("min", True), ("max", False), ("sum", True)]
)
def test_bucketed_running_aggregate_matches_window_function(
    spark, aggregate, inclusive
):
    df = spark.range(300).selectExpr(
        "least(id % 5, 2) AS key", "id", "if(id BETWEEN 40 AND 90, NULL, hash(id)) AS v"
    )
    window_spec = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    options = {
        "keys": ["key"],
        "order": ["id"],
        "bucket": shiftright("id", 4),
        "inclusive": inclusive,
    }
    expected_df = df.withColumn("so_far", getattr(F, aggregate)("v").over(window_spec))
    assert_tables_equal(
        with_running_aggregate(df, "so_far", aggregate, col("v"), **options),
        expected_df,
    )


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark):
    df = spark.range(0, 2000, 1, 8).selectExpr("if(id % 4 = 0, hash(id), 0) AS v")
    numbered_rows = collect_sorted_rows(
        sort_and_number(df, ["v"]).withColumn("task", spark_partition_id())
    )
    assert [row[:2] for row in numbered_rows] == list(
        enumerate(sorted(v for (v,) in df.collect()), start=1)
    )
    assert len({partition_id for _, v, partition_id in numbered_rows if v == 0}) > 1


def test_exact_quantiles_interpolate_like_numpy(spark):
    groups = {
        "four": [1, 2, 4, 9],
        "one": [3],
        "busy": [0] * 200 + list(np.random.default_rng(0).normal(size=501)),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    quantiles_df = compute_exact_quantiles(
        create_small_dataframe(spark, rows, "g string, v double"), ["g"], "v", QUARTILES
    )
    expected = [
        (name, *np.quantile(values, [0.25, 0.5, 0.75]))
        for name, values in groups.items()
    ]
    assert_tables_equal(
        quantiles_df,
        create_small_dataframe(
            spark, expected, "g string, q1 double, median double, q3 double"
        ),
    )


@pytest.mark.parametrize("require_key", [False, True])
def test_asof_join_matches_brute_force(spark, require_key):
    rng = np.random.default_rng(1)
    # The "dense" key has enough right-side rows per second that its time buckets are searched in chunks.
    time_ranges = {"dense": 1, "sparse": 10**6, "decades": 2 * 10**9}

    def generate_times(max_offset: float, n: int) -> list[float]:
        return [max_offset * int(step) / 400 for step in rng.integers(-400, 400, n)]

    left_rows = [
        (key, time)
        for key, max_offset in time_ranges.items()
        for time in generate_times(max_offset, 150)
    ]
    left_rows += [("sparse", 0.0)] * 200 + [("unmatched", 1.0), (None, 1.0)]
    right_rows = [
        (key, time)
        for key, max_offset in time_ranges.items()
        for time in generate_times(max_offset, 600 if key == "dense" else 30)
    ]
    right_rows = [
        (key, time, -n, n)
        for n, (key, time) in enumerate(
            [*right_rows, *right_rows[::5], (None, 0.0), ("idle", 0.0)]
        )
    ]

    right_fields = "since timestamp, v int, n int"
    joined_df = asof_join(
        create_small_dataframe(
            spark,
            [(key, at(time)) for key, time in left_rows],
            "key string, t timestamp",
        ),
        create_small_dataframe(
            spark,
            [(row[0], at(row[1]), *row[2:]) for row in right_rows],
            f"key string, {right_fields}",
        ),
        "key",
        "t",
        "since",
        tie_break="n",
        require_key=require_key,
    )

    def find_latest_match(key: str | None, time: float) -> tuple:
        matches = [
            (since, n)
            for right_key, since, _, n in right_rows
            if key and right_key == key and since <= time
        ]
        return (
            (at(max(matches)[0]), -max(matches)[1], max(matches)[1])
            if matches
            else (None,) * 3
        )

    expected = [
        (key, at(time), *find_latest_match(key, time))
        for key, time in left_rows
        if key in time_ranges or not require_key
    ]
    assert_tables_equal(
        joined_df,
        create_small_dataframe(
            spark, expected, f"key string, t timestamp, {right_fields}"
        ),
    )


@pytest.mark.parametrize("n_right", [62, 63, 5000])
def test_asof_join_matches_every_interval_in_dense_time_bucket(spark, setting, n_right):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    left_df = spark.range(3 * n_right + 9).selectExpr(
        "id", "timestamp_micros(id) AS t", "explode(array(0, 1)) AS key"
    )
    right_df = spark.range(n_right + 1).selectExpr(
        "int(id > 0) AS key", "timestamp_micros(3 * id) AS since", "id AS n"
    )
    expected_df = left_df.withColumn(
        "n", expr(f"if(key = 0, 0, nullif(least(id DIV 3, {n_right}), 0))")
    )
    assert_tables_equal(
        asof_join(left_df, right_df, "key", "t", "since").drop("since"), expected_df
    )
