"""Distributed forest storage with one row per node, for forests that may not fit on a single machine.

Fully grown trees scale with the training data, so they are never collected or broadcast. Each task processes one
size-bounded group of trees in small batches, either pruning them or scoring one hash bucket (``lane``) of windows.
Spark then aggregates the partial sums across groups.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swaymeter.functions.arrays import from_matrix, reuse_freed_memory, to_matrix
from swaymeter.learning.trees import LEAF, Trees
from swaymeter.sources.scratch import materialize, releasing_shuffles
from swaymeter.sources.tables import union_by_name, create_small_dataframe

# Maximum nodes per task (unless a single tree is larger) and approximate windows per task.
GROUP_NODES = 2_000_000
LANE_WINDOWS = 200_000
# Approximate nodes per batch within a task, since the working arrays are several times larger than the node data.
WORKING_NODES = 100_000
# Maximum nodes packed into one row for the shuffle, since Spark's sort and conversion overhead is per row.
PACK_NODES = 32
# Scoring replicates nodes across window buckets and windows across tree groups. Shuffle data for only this many
# tasks per core is on disk at a time.
WAVE_TASKS_PER_CORE = 2
# Leaf values are summed in fixed point at this scale, so that scores do not depend on how trees are grouped.
_FIXED_POINT_SCALE = 1 << 44

NODE_SCHEMA = pa.schema(
    dict.fromkeys(("forest_no", "tree_no", "feature"), pa.int32())
    | dict.fromkeys(("node_no", "left", "right", "n_windows"), pa.int64())
    | dict.fromkeys(("threshold", "gain", "value"), pa.float64())
)
_PACKED_NODE_DTYPE = np.dtype(
    [(field.name, field.type.to_pandas_dtype()) for field in NODE_SCHEMA]
)


class PruningParams(NamedTuple):
    """Pruning limits: keep the first ``trees`` trees, cap the ``depth``, require ``min_split`` windows per split."""

    trees: int
    depth: int | None = None
    min_split: int = 2


@dataclass(frozen=True)
class NodeTable:
    """The ``nodes`` of one or more forests, keyed by ``forest_no``, ``tree_no`` and ``node_no``.

    Each row has the fields of :class:`Trees` plus ``n_windows``. Its ``value`` is the node's label 1 fraction.
    The root has the lowest ``node_no`` in its tree, and node numbers need not be contiguous.
    """

    nodes: DataFrame

    @classmethod
    def of_mllib(cls, spark: SparkSession, folder: str, forest_no: int) -> "NodeTable":
        """Read the nodes of an MLlib forest saved in ``folder``."""
        model_df = spark.read.parquet(f"{folder}/data")
        nodes = model_df.select("treeID", "nodeData.*").selectExpr(
            f"{forest_no} AS forest_no",
            "treeID AS tree_no",
            "id AS node_no",
            "split.featureIndex AS feature",
            "greatest(leftChild - id, 0) AS left",
            "greatest(rightChild - id, 0) AS right",
            "zeroifnull(get(split.leftCategoriesOrThreshold, 0)) AS threshold",
            "greatest(gain, 0) * (impurityStats[0] + zeroifnull(get(impurityStats, 1))) AS gain",
            "zeroifnull(try_divide(get(impurityStats, 1), impurityStats[0] + get(impurityStats, 1))) AS value",
            "rawCount AS n_windows",
        )
        return cls(nodes)

    @cached_property
    def groups(self) -> list[tuple[int, int, int]]:
        """The ``(forest_no, tree_no, group_no)`` of each tree. Group size is reduced as needed to use all cores."""
        tree_sizes = sorted(
            self.nodes.groupBy("forest_no", "tree_no").count().collect()
        )
        n_cores = self.nodes.sparkSession.sparkContext.defaultParallelism
        max_group_size = min(
            GROUP_NODES, ceil(sum(size for _, _, size in tree_sizes) / n_cores)
        )
        groups, group_no, group_size = [], -1, 0
        for forest_no, tree_no, size in tree_sizes:
            if (
                not groups
                or forest_no != groups[-1][0]
                or group_size + size > max_group_size
            ):
                group_no, group_size = group_no + 1, 0
            groups.append((forest_no, tree_no, group_no))
            group_size += size
        return groups

    def cut(self, cut: PruningParams) -> DataFrame:
        """Return the nodes left after pruning. As in MLlib, a subtree that predicts only one class becomes a leaf."""
        selected_df = self._grouped().where(col("tree_no") < cut.trees)
        partitioned_df = selected_df.repartitionById(
            self.groups[-1][2] + 1, "group_no"
        ).sortWithinPartitions("tree_no")
        return partitioned_df.mapInArrow(partial(_prune_group, cut), self.nodes.schema)

    def scores(
        self,
        windows: DataFrame,
        n_windows: int,
        pruning_configs: Sequence[PruningParams],
    ) -> DataFrame:
        """Return the mean leaf value as ``score`` per window and pruning config (``cut_no``), dropping ``features``.

        ``forest_no`` selects each window's forest, and the non-feature columns must uniquely identify the row.
        ``n_windows`` is an upper bound on the number of windows per forest.
        """
        spark = windows.sparkSession
        key_cols = windows.drop("features").columns
        n_buckets = max(1, ceil(n_windows / LANE_WINDOWS))
        sums_df = None
        groups_per_batch = max(
            1, WAVE_TASKS_PER_CORE * spark.sparkContext.defaultParallelism // n_buckets
        )
        sum_expr = expr(
            f"array({', '.join(f'sum(sums[{cut_no}])' for cut_no in range(len(pruning_configs)))}) AS sums"
        )
        for start in range(0, self.groups[-1][2] + 1, groups_per_batch):
            group_batch = [
                (*tree_key, group_no - start)
                for *tree_key, group_no in self.groups
                if 0 <= group_no - start < groups_per_batch
            ]
            partial_sums_df = self._leaf_sums(
                group_batch, windows, n_buckets, pruning_configs
            )
            with releasing_shuffles(spark):
                sums_df = materialize(
                    (
                        partial_sums_df
                        if sums_df is None
                        else partial_sums_df.union(sums_df)
                    )
                    .groupBy(*key_cols)
                    .agg(sum_expr)
                )
        n_trees = expr(
            f"array({', '.join(str(config.trees) for config in pruning_configs)})"
        )[col("cut_no")]
        exploded_df = sums_df.select(
            *key_cols, posexplode("sums").alias("cut_no", "sum")
        )
        return exploded_df.select(
            *key_cols,
            "cut_no",
            (col("sum") / _FIXED_POINT_SCALE / n_trees).alias("score"),
        )

    def _leaf_sums(
        self,
        groups: Sequence[tuple[int, int, int]],
        windows: DataFrame,
        n_buckets: int,
        pruning_configs: Sequence[PruningParams],
    ) -> DataFrame:
        """Return leaf value ``sums`` per window and tree group, one per pruning config. Groups are numbered from 0."""
        key_schema, (forest_nos, tree_nos, _) = windows.drop("features").schema, zip(
            *groups
        )
        schema = StructType([*key_schema, *StructType.fromDDL("sums array<bigint>")])
        forest_groups_df = self._layout(
            {(forest_no, 0, group_no) for forest_no, _, group_no in groups}
        ).drop("tree_no")
        replicated_windows = windows.join(forest_groups_df, "forest_no").withColumn(
            "lane", pmod(F.hash(*key_schema.names), lit(n_buckets))
        )
        replicated_nodes = (
            self.nodes.where(col("tree_no").between(min(tree_nos), max(tree_nos)))
            .where(col("forest_no").isin(set(forest_nos)))
            .mapInArrow(_pack_nodes, "forest_no int, tree_no int, pack binary")
            .join(self._layout(groups), ["forest_no", "tree_no"])
            .withColumn("lane", explode(sequence(lit(0), lit(n_buckets - 1))))
        )
        partition_id = (col("group_no") * n_buckets + col("lane")).alias("task")
        combined_df = union_by_name(
            replicated_windows.select(
                partition_id, struct(*key_schema.names, "features").alias("window")
            ),
            replicated_nodes.select(partition_id, "tree_no", "pack"),
        )
        partitioned_df = combined_df.repartitionById(
            (groups[-1][2] + 1) * n_buckets, "task"
        ).sortWithinPartitions("tree_no")
        return partitioned_df.mapInArrow(
            partial(_sum_passing, list(pruning_configs), to_arrow_schema(schema)),
            schema,
        )

    def gains(self) -> dict[int, float]:
        """Return the total impurity decrease per feature."""
        return dict(
            self.nodes.where(col("feature") != LEAF)
            .groupBy("feature")
            .agg(F.sum("gain"))
            .collect()
        )

    def _layout(self, rows: Sequence[tuple[int, int, int]]) -> DataFrame:
        """Build a tree-to-group lookup table. With at most one row per tree, it is small enough to broadcast."""
        return broadcast(
            create_small_dataframe(
                self.nodes.sparkSession,
                rows,
                "forest_no int, tree_no int, group_no int",
            )
        )

    def _grouped(self) -> DataFrame:
        return self.nodes.join(self._layout(self.groups), ["forest_no", "tree_no"])


def nodes_to_trees(nodes: pa.Table) -> tuple[Trees, np.ndarray]:
    """Convert complete trees from one forest to arrays, and return them with the window count of each node."""
    sorted_nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    trees = Trees(*(sorted_nodes[field].to_numpy() for field in Trees._fields))
    node_nos = sorted_nodes["node_no"].to_numpy()
    keys = trees.tree_no * np.int64(node_nos.max() + 1) + node_nos
    left, right = (
        keys.searchsorted(keys + offsets) - np.arange(len(keys))
        for offsets in (trees.left, trees.right)
    )
    return trees._replace(left=left, right=right), sorted_nodes["n_windows"].to_numpy()


def _prune_trees(
    trees: Trees, n_windows: np.ndarray, cut: PruningParams
) -> tuple[Trees, np.ndarray]:
    is_leaf = (trees.feature == LEAF) | (n_windows < cut.min_split)
    predictions = trees.value > 0.5
    for level, nodes in reversed(list(enumerate(trees.levels()))):
        left = nodes + trees.left[nodes]
        right = nodes + trees.right[nodes]
        is_leaf[nodes] |= (
            is_leaf[left] & is_leaf[right] & (predictions[left] == predictions[right])
        ) | (level >= (cut.depth or np.inf))
    return trees.pruned(is_leaf)


def _iter_tree_batches(nodes: pa.Table) -> Iterator[pa.Table]:
    """Yield a group's nodes in batches of complete trees."""
    tree_nos = nodes["tree_no"].to_numpy()
    tree_sizes = np.bincount(tree_nos)
    batch_nos = (tree_sizes.cumsum() - tree_sizes) // WORKING_NODES
    for batch_no in np.unique(batch_nos[tree_sizes > 0]):
        yield nodes.filter((batch_nos == batch_no)[tree_nos])


def _stream_tree_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield batches of complete trees from a stream of nodes sorted by ``tree_no``."""
    buffer, n_buffered, last_tree_no = [], 0, None
    for batch in batches:
        tree_nos = batch["tree_no"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(tree_nos, prepend=-1)), len(batch)]
        ):
            if n_buffered >= WORKING_NODES and tree_nos[start] != last_tree_no:
                yield pa.Table.from_batches(buffer)
                buffer, n_buffered = [], 0
            buffer.append(batch[start:end])
            n_buffered = n_buffered + end - start
            last_tree_no = tree_nos[start]
    if buffer:
        yield pa.Table.from_batches(buffer)


def _prune_group(
    cut: PruningParams, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tree_batch in _stream_tree_batches(batches):
        yield from _prune_node_table(cut, tree_batch).to_batches()


def _prune_node_table(cut: PruningParams, nodes: pa.Table) -> pa.Table:
    trees, n_windows = nodes_to_trees(nodes)
    pruned_trees, node_mapping = _prune_trees(trees, n_windows, cut)
    window_counts = np.zeros(len(pruned_trees.value), np.int64)
    node_indices = np.arange(len(pruned_trees.value))
    np.maximum.at(window_counts, node_mapping, n_windows)
    columns = {
        "forest_no": nodes["forest_no"][: len(node_indices)],
        "n_windows": window_counts,
        **pruned_trees._asdict(),
    }
    columns["node_no"] = node_indices - np.searchsorted(
        pruned_trees.tree_no, pruned_trees.tree_no
    )
    return pa.table(columns, nodes.drop_columns("group_no").schema)


def _pack_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize nodes into rows whose binary ``pack`` holds up to ``PACK_NODES`` nodes from a single tree."""
    for batch in filter(len, batches):
        sorted_batch = batch.sort_by(
            [("forest_no", "ascending"), ("tree_no", "ascending")]
        )
        nodes = np.rec.fromarrays(
            [sorted_batch[name].to_numpy() for name in NODE_SCHEMA.names],
            _PACKED_NODE_DTYPE,
        )
        is_pack_start = np.arange(len(nodes)) % PACK_NODES == 0
        is_pack_start[1:] |= (np.diff(nodes.forest_no) != 0) | (
            np.diff(nodes.tree_no) != 0
        )
        pack_starts, node_bytes = np.flatnonzero(is_pack_start), nodes.tobytes()
        packs = [
            node_bytes[start:end]
            for start, end in pairwise(
                [*pack_starts * _PACKED_NODE_DTYPE.itemsize, len(node_bytes)]
            )
        ]
        yield pa.record_batch(
            {
                "forest_no": nodes.forest_no[pack_starts],
                "tree_no": nodes.tree_no[pack_starts],
                "pack": packs,
            }
        )


def _unpack_nodes(packs: pa.Array) -> Iterator[pa.RecordBatch]:
    """Deserialize packed nodes into batches much smaller than ``WORKING_NODES``."""
    packs_per_batch = ceil(WORKING_NODES / PACK_NODES / 10)
    for start in range(0, len(packs), packs_per_batch):
        nodes = np.frombuffer(
            b"".join(packs[start : start + packs_per_batch].to_pylist()),
            _PACKED_NODE_DTYPE,
        )
        yield pa.record_batch(
            [nodes[name].copy() for name in NODE_SCHEMA.names], schema=NODE_SCHEMA
        )


def _sum_passing(
    pruning_configs: Sequence[PruningParams],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum leaf values for each window in a partition. Window rows come first and are buffered; nodes are streamed."""
    window_batches, first_node_batches = [], []
    for batch in batches:
        n_windows = batch["tree_no"].null_count
        window_batches.append(
            pa.RecordBatch.from_struct_array(batch["window"][:n_windows])
        )
        if n_windows < len(batch):
            first_node_batches = [batch[n_windows:]]
            break
    if not first_node_batches or not len(
        windows := pa.Table.from_batches(window_batches).combine_chunks()
    ):
        return
    window_batches.clear()
    node_batches = (
        node_batch
        for batch in chain(first_node_batches, batches)
        for node_batch in _unpack_nodes(batch["pack"])
    )
    sums = sum(
        to_matrix(_sum_group(pruning_configs, schema, windows, tree_batch)["sums"])
        for tree_batch in _stream_tree_batches(node_batches)
    )
    yield from pa.table(
        [*windows.select(schema.names[:-1]).columns, from_matrix(sums)], schema=schema
    ).to_batches()


def _sum_group(
    pruning_configs: Sequence[PruningParams],
    schema: pa.Schema,
    windows: pa.Table,
    nodes: pa.Table,
) -> pa.Table:
    reuse_freed_memory()
    features = to_matrix(windows["features"])
    sums = np.zeros((len(pruning_configs), len(windows)), np.int64)
    for tree_batch in _iter_tree_batches(nodes):
        _accumulate_leaf_values(sums, pruning_configs, features, tree_batch)
    return pa.table(
        [*windows.select(schema.names[:-1]).columns, from_matrix(sums.T)], schema=schema
    )


def _accumulate_leaf_values(
    sums: np.ndarray,
    pruning_configs: Sequence[PruningParams],
    features: np.ndarray,
    nodes: pa.Table,
) -> None:
    """Add each window's leaf values to ``sums`` in place, for every pruning config.

    The full trees are traversed only once, and each leaf reached is mapped to its leaf in the pruned tree.
    """
    (trees, n_windows), leaf_values = nodes_to_trees(nodes), {}
    for tree_limits in {config._replace(trees=0) for config in pruning_configs}:
        pruned_trees, node_mapping = _prune_trees(trees, n_windows, tree_limits)
        leaf_values[tree_limits] = np.rint(
            pruned_trees.value * _FIXED_POINT_SCALE
        ).astype(np.int64)[node_mapping]
    for tree_no, leaves in zip(trees.tree_no[trees.roots()], trees.reached(features)):
        for config_sums, config in zip(sums, pruning_configs):
            if tree_no < config.trees:
                config_sums += leaf_values[config._replace(trees=0)].take(leaves)
