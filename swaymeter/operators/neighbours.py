"""Nearest-neighbour joins over a Voronoi partition of the training windows.

The exact join follows Lu et al., "Efficient processing of k nearest neighbor joins using
MapReduce" (2012). A query first probes its nearest cells, which bounds the distance to its k-th
neighbour, and then only the cells whose boundary lies within that bound. The approximate join
probes a fixed number of the nearest cells. Cells are kept small for effective pruning, and nearby cells form a
*region*, whose points are stored in blocks. Queries are ordered by cell and split into equally sized *query blocks*.

In high dimensions most queries can prune few regions, so shuffling queries to regions would move a fraction of the
full cross join. Instead, each task holds one query block with its current top-k neighbours and streams the point
blocks: once for the nearest cells, and again for the remaining ones. A task holds one bounded block from each side and
emits only the final neighbours. Points are not replicated per query block, and only the cell centroids are broadcast.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import islice
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    avg,
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    percentile_approx,
    pmod,
    row_number,
    size,
    try_divide,
    when,
    xxhash64,
)

from swaymeter.functions.arrays import (
    from_matrix,
    reuse_freed_memory,
    to_lists,
    to_matrix,
)
from swaymeter.functions.distances import (
    TopKNeighbours,
    Matches,
    find_nearest_points,
    squared_distances,
)
from swaymeter.operators.block_join import (
    BLOCK_SCHEMA,
    serialize_block,
    join_blocks,
    persist_blocks,
)
from swaymeter.sources.scratch import materialize, releasing_shuffles
from swaymeter.sources.tables import create_small_dataframe

WEIGHTINGS = ("uniform", "distance")

MIN_REGIONS = 4
CELL_COUNT_FACTOR = 0.5
BOUNDING_CELLS = 2
MAX_CELLS = 4_096
SAMPLE_PER_CELL = 24
POINTS_PER_TASK = 65_536
QUERIES_PER_TASK = 32_768
# Maximum neighbours held per query block across all variants. Blocks shrink to stay within it.
NEIGHBOURS_PER_TASK = 1 << 20
# Number of (window, centroid) pairs that a task ranks per batch.
CENTRE_PAIRS = 1 << 18
CALIBRATION_QUERIES = 256
# Equally sized query blocks vary in cost, so each core gets at least this many to balance the load.
QUERY_BLOCKS_PER_CORE = 2

_QUERY_FIELDS = {
    "window_id": pa.int64(),
    "label": pa.int32(),
    "fold_no": pa.int32(),
    "p": pa.int32(),
}
_NEIGHBOUR_SCHEMA = pa.schema(
    _QUERY_FIELDS
    | {"cell": pa.int32(), "neighbour_id": pa.int64(), "neighbour_label": pa.int32()}
    | {"variant": pa.int32(), "distance": pa.float64(), "rank_no": pa.int32()}
)
_VARIANT_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(("variant", "n_correct", "n_windows"), pa.int64())
)
_FOLD_COUNTS_SCHEMA = pa.schema(
    {"k": pa.int32(), "weights": pa.string(), "p": pa.int32(), "fold_no": pa.int32()}
    | dict.fromkeys(("n_windows", "n_correct"), pa.int64())
)
_SEARCH_STATS_SCHEMA = pa.schema(
    dict.fromkeys(("measured", "screened", "candidates"), pa.int64())
)


@dataclass(frozen=True)
class NeighbourIndex:
    """Training windows indexed by the ``cell`` of their nearest centroid, for searches of up to ``k`` neighbours.

    Windows and queries have ``window_id``, ``label`` and ``features``. With ``across_folds`` they
    also have ``fold_no``, and windows in a query's own fold are excluded from its search.
    """

    points: DataFrame
    centres: np.ndarray
    regions: np.ndarray
    sizes: np.ndarray
    k: int
    across_folds: bool

    @classmethod
    def build(
        cls, windows: DataFrame, k: int, across_folds: bool = False
    ) -> "NeighbourIndex":
        n_windows = windows.count()
        centroids = _fit_centroids(
            windows,
            min(max(ceil(CELL_COUNT_FACTOR * sqrt(n_windows)), MIN_REGIONS), MAX_CELLS),
        )
        n_regions = max(ceil(2 * n_windows / POINTS_PER_TASK), MIN_REGIONS)
        regions = squared_distances(centroids, centroids[:n_regions]).argmin(axis=1)
        training_df = windows.select(
            "window_id", "label", _fold_no_column(across_folds, -1), "features"
        )
        points = materialize(
            _limit_duplicates(training_df, k).withColumn(
                "cell", _find_nearest_cells(centroids)[0]
            )
        )
        cell_counts = dict(points.groupBy("cell").count().collect())
        cell_sizes = np.array(
            [cell_counts.get(cell, 0) for cell in range(len(centroids))]
        )
        return cls(points, centroids, regions, cell_sizes, k, across_folds)

    def nearest(
        self, queries: DataFrame, minkowski_orders: Sequence[int] = (2,)
    ) -> DataFrame:
        """Return the exact k nearest windows for each query and Minkowski order ``p``, ranked by ``rank_no``.

        For queries with ``donated`` values, neighbours are returned for each ``variant``.
        """
        return self._search(
            self._at_home(queries),
            minkowski_orders,
            _QueryBlock.neighbours,
            _NEIGHBOUR_SCHEMA,
        )

    def fold_tallies(
        self, queries: DataFrame, minkowski_orders: Sequence[int]
    ) -> DataFrame:
        """Count ``n_correct`` and ``n_windows`` by ``fold_no``, ``p``, ``weights`` and each ``k`` up to ``self.k``.

        Votes are computed in the search task, so neighbours are never shuffled or stored. There are as many
        queries as points, so the queries are read twice rather than materialized again.
        """
        results_df = self._search(
            self._with_cells(queries),
            minkowski_orders,
            _QueryBlock.fold_tallies,
            _FOLD_COUNTS_SCHEMA,
        )
        block_counts_df = materialize(results_df)
        results_df.rdd.cleanShuffleDependencies(blocking=True)
        sum_exprs = (F.sum(name).alias(name) for name in ("n_windows", "n_correct"))
        return block_counts_df.groupBy("k", "weights", "p", "fold_no").agg(*sum_exprs)

    def compared_share(self, queries: DataFrame, p: int = 2) -> float:
        """Return the fraction of all (query, window) pairs that :meth:`nearest` compares."""
        return self.variant_shares(queries, p)["measured"]

    def variant_tallies(self, queries: DataFrame, p: int, weights: str) -> DataFrame:
        """Count ``n_correct`` and ``n_windows`` for each ``variant`` of queries with ``donated`` values."""
        return self._search(
            self._at_home(queries),
            [p],
            partial(_QueryBlock.tallies, weights=weights),
            _VARIANT_COUNTS_SCHEMA,
        )

    def variant_shares(self, queries: DataFrame, p: int = 2) -> dict[str, float]:
        """Return the cost of :meth:`variant_tallies` as fractions of a brute-force search.

        ``measured`` is relative to all (query, window) pairs. The others are relative to all (query, window, feature)
        triples: those ``screened`` with one subtraction, and the ``candidates`` remaining for the feature's variants.
        """
        totals = (
            self._search(
                self._at_home(queries), [p], _QueryBlock.work_done, _SEARCH_STATS_SCHEMA
            )
            .groupBy()
            .sum()
            .first()
        )
        brute_force_totals = (
            self.sizes.sum()
            * queries.count()
            * np.array([1, *[self.centres.shape[1]] * 2])
        )
        return dict(
            zip(
                _SEARCH_STATS_SCHEMA.names,
                np.divide(totals, brute_force_totals).tolist(),
            )
        )

    def nearly_nearest(self, queries: DataFrame, recall: float = 0.97) -> DataFrame:
        """Approximate :meth:`nearest` for ``p=2``, so that about ``recall`` of the rows are true neighbours.

        An exact search on a sample of the queries calibrates the number of cells to probe.
        """
        prepared_df = self._prepared(queries)
        sample_df = prepared_df.orderBy(xxhash64("window_id")).limit(
            CALIBRATION_QUERIES
        )
        sample_df = materialize(
            sample_df.withColumn("cells", self._probes(len(self.centres)))
        )
        exact_df = self._closest(sample_df).join(
            sample_df.select("window_id", "cells"), "window_id"
        )
        n_probes = (
            exact_df.agg(
                percentile_approx(array_position("cells", col("cell")), recall)
            ).first()[0]
            or 1
        )
        return self._closest(
            materialize(prepared_df.withColumn("cells", self._probes(n_probes)))
        )

    def _with_cells(self, queries: DataFrame) -> DataFrame:
        """Prepare the queries and add the nearest ``cells``, which are probed first."""
        return self._prepared(queries).withColumn("cells", self._probes(BOUNDING_CELLS))

    def _at_home(self, queries: DataFrame) -> DataFrame:
        with releasing_shuffles(queries.sparkSession):
            return materialize(self._with_cells(queries))

    def _probes(self, n_cells: int) -> Column:
        return _find_nearest_cells(self.centres, self.sizes, n_cells, self.k)

    def _prepared(self, queries: DataFrame) -> DataFrame:
        return queries.select(
            "window_id",
            (
                "label"
                if "label" in queries.columns
                else lit(None).cast("int").alias("label")
            ),
            _fold_no_column(self.across_folds, 0),
            "features",
            (
                "donated"
                if "donated" in queries.columns
                else array().cast("array<double>").alias("donated")
            ),
        )

    def _closest(self, queries: DataFrame) -> DataFrame:
        return self._search(
            queries, [2], _QueryBlock.neighbours, _NEIGHBOUR_SCHEMA, exact=False
        )

    @cached_property
    def _blocks(self) -> tuple[RDD, int]:
        """The persisted point blocks and their count. Regions are salted so that skew cannot produce oversized blocks."""
        n_splits = np.ceil(
            np.bincount(self.regions, self.sizes) / POINTS_PER_TASK
        ).astype(int)
        offset, n_salts = (
            _lookup_by_position(x[self.regions], col("cell"))
            for x in (n_splits.cumsum() - n_splits, n_splits)
        )
        blocks = _group_by_task(
            self.points, offset + pmod(F.hash("window_id"), n_salts), n_splits.sum()
        )
        return persist_blocks(
            blocks.applyInArrow(
                lambda points: serialize_block(points.sort_by("window_id")),
                BLOCK_SCHEMA,
            )
        )

    def _search(
        self,
        queries: DataFrame,
        minkowski_orders: Sequence[int],
        result_fn: Callable,
        schema: pa.Schema,
        exact: bool = True,
    ) -> DataFrame:
        """Search all point blocks for each query block and return the combined output of ``result_fn``.

        In an ``exact`` search, a query's ``cells`` provide the initial distance bound. Otherwise only they are probed.
        """
        blocks, n_blocks = self._blocks
        search_fn = partial(
            _search_query_block,
            self.k,
            list(minkowski_orders),
            self.centres,
            n_blocks,
            result_fn,
        )
        return join_blocks(
            self._lanes(queries, len(minkowski_orders)),
            blocks,
            search_fn,
            schema,
            rounds=2 if exact else 1,
        )

    def _lanes(self, queries: DataFrame, n_orders: int) -> DataFrame:
        """Partition the queries into blocks of roughly equal size, ordered by region and nearest cell."""
        home = col("cells")[0]
        counts = np.zeros(len(self.centres), int)
        n_variants = 1
        for cell, count, n_donated in (
            queries.groupBy(home).agg(F.count("*"), F.max(size("donated"))).collect()
        ):
            counts[cell], n_variants = count, max(n_variants, n_donated + 1)
        target_size = ceil(
            counts.sum()
            / QUERY_BLOCKS_PER_CORE
            / queries.sparkSession.sparkContext.defaultParallelism
        )
        max_size = min(
            QUERIES_PER_TASK, NEIGHBOURS_PER_TASK // (self.k * n_variants)
        ) // max(n_orders, 1)
        block_size = max(1, min(max_size, target_size))
        cell_order = self.regions.argsort(kind="stable")
        offsets = counts[cell_order].cumsum()[cell_order.argsort()] - counts
        pos = _lookup_by_position(offsets, home) + pmod(
            xxhash64("window_id"), _lookup_by_position(np.maximum(counts, 1), home)
        )
        query_blocks = _group_by_task(
            queries, (pos / block_size).cast("int"), ceil(counts.sum() / block_size)
        )
        return query_blocks.applyInArrow(
            lambda block: serialize_block(block), BLOCK_SCHEMA
        )


class _QueryBlock:
    """A block of queries with the running top-k neighbours of each query variant.

    Each query is evaluated once per Minkowski order.
    """

    def __init__(self, queries: pa.Table, k: int, minkowski_orders: Sequence[int]):
        p = pa.array(np.repeat(minkowski_orders, len(queries)), pa.int32())
        queries = (
            pa.concat_tables([queries] * len(minkowski_orders))
            .append_column("p", p)
            .combine_chunks()
        )
        self.queries = queries
        self.k = k
        self.work = Counter()
        self.features = to_matrix(queries["features"])
        self.donated = to_matrix(queries["donated"])
        shape = len(queries), self.donated.shape[1] + 1, k
        self.limits = np.full(shape[:2], np.inf)
        # Empty neighbour slots have cell -1 and sort last.
        sentinels = {
            "distance": np.inf,
            "window_id": np.iinfo(np.int64).max,
            "label": np.nan,
            "cell": np.int32(-1),
        }
        self._free = sentinels
        self.best = {name: np.full(shape, value) for name, value in sentinels.items()}

    @cached_property
    def _homes(self) -> dict[tuple[int, int], np.ndarray]:
        home = pc.list_element(self.queries["cells"], 0).to_numpy()
        p = self.queries["p"].to_numpy()
        return pd.DataFrame({"home": home, "p": p}).groupby(["home", "p"]).indices

    def reach(
        self, centroids: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, cell) pairs within any variant's distance bound, excluding cells the query already lists.

        ``cells`` must be sorted.
        """
        is_candidate = np.empty((len(self.queries), len(cells)), bool)
        for (home, p), rows in self._homes.items():
            query_arrays = self.features[rows], self.donated[rows], self.limits[rows]
            is_candidate[rows] = _candidate_cell_mask(
                *query_arrays, centroids[np.append(home, cells)], 0, p
            )[:, 1:]
        query_idx, probed_cells = _get_query_cell_pairs(self.queries, cells)
        is_candidate[query_idx, cells.searchsorted(probed_cells)] = False
        query_idx, cell_idx = np.nonzero(is_candidate)
        return query_idx, cells[cell_idx]

    def meet(self, points: pa.Table, query_idx: np.ndarray, cells: np.ndarray) -> None:
        """Search each (query, cell) pair and merge the matches into the top k. ``points`` must be sorted by ID."""
        if not len(query_idx):
            return
        matches = _find_nearest_neighbours(
            self.k, self.queries, self.limits, points, query_idx, cells, self.work
        )
        is_first, merged = matches.rank == 0, {}
        groups = (matches.query[is_first], matches.variant[is_first])
        slots = (is_first.cumsum() - 1, self.k + matches.rank)
        for name, top_k in self.best.items():
            merged[name] = np.pad(
                top_k[groups], ((0, 0), (0, self.k)), constant_values=self._free[name]
            )
            merged[name][slots] = (
                matches.distance
                if name == "distance"
                else points[name].to_numpy()[matches.point]
            )
        nearest_idx = np.lexsort(
            (merged["cell"] < 0, merged["window_id"], merged["distance"])
        )[:, : self.k]
        for name, top_k in self.best.items():
            top_k[groups] = np.take_along_axis(merged[name], nearest_idx, axis=1)
        np.minimum(self.limits, self.best["distance"][..., -1], out=self.limits)

    def neighbours(self) -> pa.Table:
        query, variant, rank = filled_slots = np.nonzero(self.best["cell"] >= 0)
        distance, window_id, label, cell = (
            top_k[filled_slots] for top_k in self.best.values()
        )
        match_cols = (
            cell,
            window_id,
            pa.array(label, from_pandas=True),
            variant,
            distance,
            rank + 1,
        )
        return pa.table(
            [
                *self.queries.select(list(_QUERY_FIELDS)).take(query).columns,
                *match_cols,
            ],
            schema=_NEIGHBOUR_SCHEMA,
        )

    def tallies(self, weights: str) -> pa.Table:
        """Count the correct predictions for each variant."""
        is_correct = self._is_right(weights)[self.best["cell"][:, 0, 0] >= 0, :, -1]
        counts = [
            np.arange(is_correct.shape[1]),
            is_correct.sum(axis=0),
            np.full(is_correct.shape[1], len(is_correct)),
        ]
        return pa.table(counts, schema=_VARIANT_COUNTS_SCHEMA)

    def fold_tallies(self) -> pa.Table:
        """Count the correct predictions by fold, Minkowski order, k and weighting."""
        matched_idx, rows = np.flatnonzero(self.best["cell"][:, 0, 0] >= 0), []
        groups = (
            self.queries.select(["p", "fold_no"])
            .take(matched_idx)
            .to_pandas()
            .groupby(["p", "fold_no"])
            .indices
        )
        for weights in WEIGHTINGS:
            is_correct = self._is_right(weights)[matched_idx, 0]
            for key, indices in groups.items():
                rows += [
                    (k, weights, *key, len(indices), n)
                    for k, n in enumerate(is_correct[indices].sum(axis=0), start=1)
                ]
        return pa.Table.from_pylist(
            [dict(zip(_FOLD_COUNTS_SCHEMA.names, row)) for row in rows],
            _FOLD_COUNTS_SCHEMA,
        )

    def _is_right(self, weights: str) -> np.ndarray:
        """Return whether the prediction matches the label for each query, variant and k, using the rules of ``votes``."""
        distance, weight = self.best["distance"], (self.best["cell"] >= 0).astype(float)
        if weights == "distance":
            weight = np.divide(
                1, distance, out=weight * (distance == 0), where=distance[..., :1] != 0
            )
        # Accumulate in rank order so that floating-point rounding matches ``votes``.
        positive_weight, total_weight = (
            x.cumsum(axis=2) for x in (weight * (self.best["label"] == 1), weight)
        )
        with np.errstate(invalid="ignore"):
            return (positive_weight / total_weight > 0.5) == self.queries[
                "label"
            ].to_numpy()[:, None, None]

    def work_done(self) -> pa.Table:
        return pa.table(
            [[int(self.work[name])] for name in _SEARCH_STATS_SCHEMA.names],
            schema=_SEARCH_STATS_SCHEMA,
        )


def votes(
    neighbours: DataFrame,
    k_values: Sequence[int],
    weightings: Sequence[str] = WEIGHTINGS,
) -> DataFrame:
    """Compute the ``vote_share`` of label 1 and the ``prediction`` for each query, ``k`` and weighting.

    With "distance" weights, neighbours at distance 0 get all the weight. Running sums in rank
    order compute all k at once; a query with fewer than k neighbours uses those available.
    """
    rank_window = Window.partitionBy("window_id", "p", "variant").orderBy(
        "distance", "neighbour_id"
    )
    running_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    label = col("neighbour_label")
    inv_distance = try_divide(lit(1), "distance")
    weighted_share = try_divide(
        F.sum(label * inv_distance).over(running_window),
        F.sum(inv_distance).over(running_window),
    )
    shares = {
        "uniform": avg(label).over(running_window),
        "distance": coalesce(
            avg(when(col("distance") == 0, label)).over(running_window), weighted_share
        ),
    }
    is_last = lead("rank_no").over(rank_window).isNull().alias("is_last")
    return (
        neighbours.select(
            *_QUERY_FIELDS,
            "variant",
            "rank_no",
            is_last,
            *[shares[name].alias(name) for name in weightings],
        )
        .withColumn("k", explode(lit(list(k_values))))
        .where("k = rank_no OR (k > rank_no AND is_last)")
        .unpivot(
            [*_QUERY_FIELDS, "variant", "k"], list(weightings), "weights", "vote_share"
        )
        .withColumn("prediction", when(col("vote_share") > 0.5, 1).otherwise(0))
    )


def _fold_no_column(across_folds: bool, default: int) -> Column:
    return col("fold_no") if across_folds else lit(default).alias("fold_no")


def _lookup_by_position(values: np.ndarray, position: Column) -> Column:
    return expr(f"array({', '.join(map(str, values))})")[position]


def _group_by_task(df: DataFrame, task_id: Column, n_tasks: int) -> GroupedData:
    """Group rows by task ID, with one partition per group."""
    return (
        df.withColumn("task", task_id)
        .repartitionById(max(1, int(n_tasks)), "task")
        .groupBy("task")
    )


def _limit_duplicates(windows: DataFrame, k: int) -> DataFrame:
    """Keep the first k windows with the same features and fold. Ties go to the lower ID, so the rest are never neighbours.

    Hash counts identify the windows that may have more than k duplicates. Only those are shuffled.
    """
    hashed_df = windows.withColumn("digest", xxhash64("features", "fold_no"))
    hot_keys_df = materialize(
        hashed_df.groupBy("digest").count().where(col("count") > k).select("digest")
    )
    dedup_window = Window.partitionBy("digest", "features", "fold_no").orderBy(
        "window_id"
    )
    ranked_df = hashed_df.join(hot_keys_df, "digest", "left_semi").withColumn(
        "copy_no", row_number().over(dedup_window)
    )
    capped_df = ranked_df.where(col("copy_no") <= k)
    remaining_df = hashed_df.join(hot_keys_df, "digest", "left_anti")
    return remaining_df.select(windows.columns).union(capped_df.select(windows.columns))


def _fit_centroids(windows: DataFrame, n_cells: int) -> np.ndarray:
    """Fit centroids with a few k-means iterations on a sample whose size depends only on ``n_cells``."""
    sample_table = (
        windows.orderBy(xxhash64("window_id"))
        .limit(SAMPLE_PER_CELL * n_cells)
        .select("features")
        .toArrow()
    )
    if not len(sample_table):
        return np.zeros((1, 0))
    sample = to_matrix(sample_table["features"])
    centroids = sample[:n_cells]
    for _ in range(5):
        chunks = np.array_split(sample, SAMPLE_PER_CELL)
        cells = np.concatenate(
            [squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        centroids = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return centroids


def _find_nearest_cells(
    centroids: np.ndarray,
    sizes: np.ndarray | None = None,
    n_cells: int = 1,
    n_points: int = 1,
) -> Column:
    """Return the ``n_cells`` nearest non-empty cells, plus any more needed to cover ``n_points`` points."""
    sizes = np.ones(len(centroids)) if sizes is None or not sizes.any() else sizes
    non_empty_cells = np.flatnonzero(sizes).astype(np.int32)

    def rank_cells(features: np.ndarray) -> pa.Array:
        distances = squared_distances(features, centroids[non_empty_cells])
        if n_cells == n_points == 1:
            return from_matrix(non_empty_cells[distances.argmin(axis=1, keepdims=True)])
        cells = non_empty_cells[distances.argsort(axis=1)]
        is_selected = (np.arange(len(non_empty_cells)) < n_cells) | (
            sizes[cells].cumsum(axis=1) - sizes[cells] < n_points
        )
        return to_lists(cells[is_selected], is_selected.sum(axis=1))

    @arrow_udf("array<int>")
    def nearest_cells(features: pa.Array) -> pa.Array:
        matrix = to_matrix(features)[:, : centroids.shape[1]]
        batch_size = ceil(CENTRE_PAIRS / len(non_empty_cells))
        return pa.concat_arrays(
            [
                rank_cells(matrix[start : start + batch_size])
                for start in range(0, len(matrix), batch_size)
            ]
        )

    return nearest_cells("features")


def _get_query_cell_pairs(
    queries: pa.Table, cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Explode each query's ``cells`` column into (query, cell) pairs, filtered to the given cells."""
    query_idx, query_cells = (
        fn(queries["cells"]).to_numpy()
        for fn in (pc.list_parent_indices, pc.list_flatten)
    )
    is_present = np.isin(query_cells, cells)
    return query_idx[is_present], query_cells[is_present]


def _find_nearest_neighbours(
    k: int,
    queries: pa.Table,
    bounds: np.ndarray,
    points: pa.Table,
    query_idx: np.ndarray,
    cells: np.ndarray,
    stats: Counter | None = None,
) -> Matches:
    """Find the k nearest points for each query variant in its paired ``cells``, excluding the query's own fold.

    Matches from one cell tighten the bounds for the next, so nearer cells are searched first. Ties go to the earlier point.
    """
    reuse_freed_memory()
    features = to_matrix(queries["features"])
    donated = to_matrix(queries["donated"])
    top_k = TopKNeighbours(bounds, k)
    candidates = to_matrix(points["features"])
    point_cells = points["cell"].to_numpy()
    folds = points["fold_no"].to_numpy()
    probes = pd.DataFrame(
        {"cell": cells}
        | {name: queries[name].to_numpy()[query_idx] for name in ("p", "fold_no")}
    )
    probes["is_later"] = (np.diff(query_idx, prepend=-1) == 0) | np.isfinite(
        bounds[query_idx, 0]
    )
    cell_rows = pd.Series(point_cells).groupby(point_cells).indices
    query_mean = features.mean(axis=0)
    cell_distances = {
        cell: np.abs(candidates.take(cell_rows[cell], axis=0) - query_mean).mean()
        for cell in np.unique(cells)
    }
    groups = probes.groupby(["is_later", "cell", "p", "fold_no"]).indices
    for (_, cell, p, fold_no), probe_idx in sorted(
        groups.items(), key=lambda item: (item[0][0], cell_distances[item[0][1]])
    ):
        query_rows = query_idx[probe_idx]
        point_rows = cell_rows[cell][folds[cell_rows[cell]] != fold_no]
        if len(point_rows):
            query_batch = features.take(query_rows, axis=0)
            point_batch = candidates.take(point_rows, axis=0)
            for matches in find_nearest_points(
                query_batch,
                donated[query_rows],
                point_batch,
                k,
                int(p),
                top_k.limits[query_rows],
                stats,
            ):
                top_k.add(
                    matches._replace(
                        query=query_rows[matches.query], point=point_rows[matches.point]
                    )
                )
    return top_k.matches()


def _candidate_cell_mask(
    features: np.ndarray,
    donated: np.ndarray,
    bounds: np.ndarray,
    centroids: np.ndarray,
    home: int,
    p: int,
) -> np.ndarray:
    """Return a (query, cell) mask of the cells that may contain a point within any variant's distance bound.

    Every other cell lies beyond the hyperplane midway between its centroid and that of ``home``. Under
    order p, the distance to that hyperplane is the dot-product margin divided by the dual norm of its normal.
    """
    sq_distances = squared_distances(features, centroids)
    normals = centroids - centroids[home]
    margin = (sq_distances - sq_distances[:, [home]]) / 2 - 1e-9 * (
        1 + sq_distances + np.square(centroids).sum(axis=1)
    )
    dual_norms = (1 + 1e-9) * np.linalg.norm(
        normals, p / (p - 1) if p > 1 else np.inf, axis=1
    )
    with np.errstate(invalid="ignore"):
        is_candidate = ~(margin > bounds[:, [0]] * dual_norms)
        for variant in range(1, bounds.shape[1]):
            feature = (variant - 1) % features.shape[1]
            shift = (donated[:, [variant - 1]] - features[:, [feature]]) * normals[
                :, feature
            ]
            is_candidate |= ~(margin - shift > bounds[:, [variant]] * dual_norms)
    return is_candidate


def _search_query_block(
    k: int,
    minkowski_orders: Sequence[int],
    centroids: np.ndarray,
    n_blocks: int,
    result_fn: Callable,
    queries: pa.Table,
    point_blocks: Iterator[pa.Table],
) -> pa.Table:
    """Search each query's listed cells, then the remaining candidate cells if the ``n_blocks`` blocks are streamed again."""
    query_block = _QueryBlock(queries, k, minkowski_orders)
    for points in islice(point_blocks, n_blocks):
        query_block.meet(
            points,
            *_get_query_cell_pairs(query_block.queries, _get_distinct_cells(points)),
        )
    for points in point_blocks:
        query_block.meet(
            points, *query_block.reach(centroids, _get_distinct_cells(points))
        )
    return result_fn(query_block)


def _get_distinct_cells(points: pa.Table) -> np.ndarray:
    return np.sort(pc.unique(points["cell"]).to_numpy())
