"""Find which members of a group are connected by a pairwise predicate, without materialising all pairs.

Each task compares the documents in a cell (an in-memory unit of work), skips pairs already known to be connected,
and emits only a spanning forest. A group too large for one cell is hashed into overlapping cells, which connects
most of it in linear time. Members outside its largest component are then compared with all its members, block by
block, so that no connection is missed.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    xxhash64,
)

from swaymeter.functions.arrays import reuse_freed_memory
from swaymeter.llm.components import EDGE_SCHEMA, connected_components
from swaymeter.llm.joins import SideTable
from swaymeter.operators.partitioning import repartition_by_key
from swaymeter.sources.scratch import materialize
from swaymeter.sources.tables import create_small_dataframe

# Takes a cell's rows and returns a function that maps a row index and candidate indices to a boolean match mask.
PairPredicate = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]


def find_spanning_edges(members: DataFrame, predicate: PairPredicate) -> DataFrame:
    """Return edges with the same connected components as all within-group pairs that satisfy ``predicate``.

    ``members`` must contain ``group``, ``doc_id``, the columns the predicate reads, ``load`` (the fraction of a
    cell's capacity that the row uses) and ``group_load`` (the total load of its group).
    """
    members = materialize(
        members.withColumn("n_blocks", ceil("group_load").cast("int")).drop(
            "group_load"
        )
    )
    with_blocks = members.withColumn(
        "block", explode(array_distinct(array(_assign_block(0), _assign_block(1))))
    )
    initial_cols = {"label": col("doc_id"), "asks": lit(True), "answers": lit(True)}
    edges = materialize(
        _link_cells(
            with_blocks.withColumns(initial_cols), xxhash64("group", "block"), predicate
        )
    )
    large_group_members = members.where("n_blocks > 1")
    if large_group_members.isEmpty():
        return edges
    labelled = SideTable(connected_components(edges)).attach(
        large_group_members, ["doc_id"], "left"
    )
    labelled = labelled.withColumn("label", coalesce("component_id", "doc_id")).drop(
        "component_id"
    )
    return edges.unionByName(_link_outsiders(labelled, predicate))


def _assign_block(seed: int, n_blocks_col: str = "n_blocks") -> Column:
    return pmod(xxhash64(lit(seed), "group", "doc_id"), col(n_blocks_col)).cast("int")


def _link_outsiders(members: DataFrame, predicate: PairPredicate) -> DataFrame:
    """Compare each block of members outside a group's largest component with each block of the whole group."""
    groups = SideTable(
        members.groupBy("group", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            max_by("label", "load").alias("bulk"),
            (F.sum("load") - F.max("load")).alias("outside"),
        )
        .where("outside > 0")
        .select("group", "bulk", ceil("outside").cast("int").alias("n_outside_blocks"))
    )
    if not groups.count:
        return create_small_dataframe(members.sparkSession, [], EDGE_SCHEMA)

    def explode_range(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    members = groups.attach(members, ["group"], salt=col("doc_id"))
    probes = members.where("label != bulk").withColumn(
        "block", explode_range("n_blocks")
    )
    probes = probes.withColumns(
        {"outside_block": _assign_block(2, "n_outside_blocks"), "asks": lit(True)}
    )
    candidates = members.withColumn("outside_block", explode_range("n_outside_blocks"))
    candidates = candidates.withColumns({"block": _assign_block(0), "asks": lit(False)})
    cell_rows = probes.unionByName(candidates).withColumn("answers", ~col("asks"))
    return _link_cells(
        cell_rows, xxhash64("group", "block", "outside_block"), predicate
    )


def _link_cells(df: DataFrame, cell_key: Column, predicate: PairPredicate) -> DataFrame:
    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        for cells in _iter_complete_cells(batches):
            edges = np.array(
                sorted(
                    {
                        edge
                        for cell in cells
                        for edge in _spanning_forest(cell, predicate)
                    }
                ),
                np.int64,
            ).reshape(-1, 2)
            yield pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})

    return (
        repartition_by_key(df.withColumn("cell", cell_key), "cell")
        .sortWithinPartitions("cell", "doc_id")
        .mapInArrow(find_edges, EDGE_SCHEMA)
    )


def _iter_complete_cells(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Yield the cells completed by each batch, buffering the trailing cell. Input must be sorted by ``cell``."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        cell_starts = [
            0,
            *(np.flatnonzero(np.diff(rows["cell"].to_numpy())) + 1).tolist(),
        ]
        yield [rows[start:end] for start, end in zip(cell_starts, cell_starts[1:])]
        pending = [rows[cell_starts[-1] :]]
    yield pending


def _spanning_forest(
    cell: pa.RecordBatch, predicate: PairPredicate
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges between a cell's component labels. Only rows with different labels are compared."""
    labels = cell["label"].to_numpy().copy()
    is_candidate = cell["answers"].to_numpy(zero_copy_only=False)
    is_match = predicate(cell)
    for row in np.flatnonzero(cell["asks"].to_numpy(zero_copy_only=False)).tolist():
        is_candidate[row] = False
        candidates = np.flatnonzero(is_candidate & (labels != labels[row]))
        if len(candidates):
            matched_labels = np.unique(labels[candidates[is_match(row, candidates)]])
            yield from ((int(labels[row]), label) for label in matched_labels.tolist())
            labels[np.isin(labels, matched_labels)] = labels[row]
