from swaymeter.jobs.retraining import CHALLENGER, retrain
from swaymeter.learning.node_table import nodes_to_trees
from swaymeter.learning.store import ModelSlot
from swaymeter.plans import inputs
from swaymeter.sources.tables import read_table


def test_retrained_forest_node_table_has_requested_tree_count_and_depth(
    spark, odd_tables, tmp_path
):
    tables = inputs.load_raw_tables(spark, odd_tables), inputs.load_feature_table(
        spark, odd_tables
    )
    retrain(
        *tables,
        read_table(spark, odd_tables, "saved_models"),
        str(tmp_path),
        trees=7,
        depth=2
    )
    trees, _ = nodes_to_trees(
        ModelSlot(spark, str(tmp_path), CHALLENGER).load().table.nodes.toArrow()
    )
    assert (len(trees.roots()), len(trees.levels())) == (7, 2)
