from swaymeter.functions.arrays import to_matrix
from swaymeter.learning import node_table
from swaymeter.learning.node_table import PruningParams, NodeTable
from tests.support import collect_sorted_rows
from tests.test_forest_memory import make_full_trees, score_with_peak_memory


def test_scoring_partitions_receive_far_fewer_rows_than_nodes(spark, monkeypatch):
    nodes = make_full_trees(60, depth=7)
    pruning_params = [PruningParams(60), PruningParams(40, 5)]
    original_sum_passing = node_table._sum_passing
    expected = (
        to_matrix(score_with_peak_memory(nodes)[0]["sums"])
        / node_table._FIXED_POINT_SCALE
        / [60, 40]
    )
    n_rows = spark.sparkContext.accumulator(0)

    def spy_sum_passing(pruning_params, schema, batches):
        return original_sum_passing(
            pruning_params,
            schema,
            (n_rows.add(len(batch)) or batch for batch in batches),
        )

    monkeypatch.setattr(node_table, "LANE_WINDOWS", 25)
    monkeypatch.setattr(node_table, "_sum_passing", spy_sum_passing)
    windows = spark.range(50).selectExpr(
        "0 AS forest_no", "id AS window_id", "array(id / 49) AS features"
    )
    scores = NodeTable(spark.createDataFrame(nodes)).scores(windows, 50, pruning_params)
    assert [row[-1] for row in collect_sorted_rows(scores)] == expected.ravel().tolist()
    assert 0 < n_rows.value < len(nodes) / 4
