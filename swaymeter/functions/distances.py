"""Blockwise k-nearest-neighbour search for queries and their variants.

A variant is a query with one feature replaced. The query serves as the pivot: its distance to a point is computed
once and bounds the distances of all its variants. Variants that replace the same feature share a candidate set.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np

# Pairs per batch: large enough to vectorize, small enough to fit in the CPU cache.
_MAX_BLOCK_PAIRS = 1 << 18
_GATHER_BATCH_PAIRS = 1 << 11
# Queries screened per batch, grouped by similar candidate counts.
_SWEEP_BATCH_QUERIES = 96
# An unbounded variant gets its initial bound from its query's k + _INITIAL_CANDIDATES nearest points.
_INITIAL_CANDIDATES = 27


class Matches(NamedTuple):
    """Pairs sorted by query, variant and distance. ``query`` and ``point`` are indices into their blocks."""

    query: np.ndarray
    variant: np.ndarray
    point: np.ndarray
    distance: np.ndarray
    rank: np.ndarray


class Candidates(NamedTuple):
    """Pairs that passed screening, with their approximate distance^p (``rough``) and operation counts (``work``)."""

    query: np.ndarray
    variant: np.ndarray
    point: np.ndarray
    rough: np.ndarray
    work: Counter


class TopKNeighbours:
    """Running top-k neighbours per query and variant. ``limits`` bounds the distance of any better match."""

    def __init__(self, limits: np.ndarray, k: int):
        self.limits, self._k = limits.copy(), k
        # Complex numbers sort by real part (distance), then by imaginary part (point index).
        self._best = np.full((*limits.shape, k), complex(np.inf, np.inf))

    def add(self, matches: Matches) -> None:
        is_first = matches.rank == 0
        groups = matches.query[is_first], matches.variant[is_first]
        merged = np.pad(
            self._best[groups],
            ((0, 0), (0, self._k)),
            constant_values=complex(np.inf, np.inf),
        )
        merged[is_first.cumsum() - 1, self._k + matches.rank] = (
            matches.distance + 1j * matches.point
        )
        self._best[groups] = nearest = np.sort(merged, axis=1, kind="stable")[
            :, : self._k
        ]
        self.limits[groups] = np.minimum(self.limits[groups], nearest[:, -1].real)

    def matches(self) -> Matches:
        query, variant, rank = filled = np.nonzero(np.isfinite(self._best.imag))
        return Matches(
            query,
            variant,
            self._best[filled].imag.astype(np.intp),
            self._best[filled].real.copy(),
            rank,
        )


def squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return (
        np.square(queries).sum(axis=1)[:, None]
        - 2 * queries @ points.T
        + np.square(points).sum(axis=1)
    )


def _abs_power_in_place(differences: np.ndarray, p: int) -> np.ndarray:
    """Compute |differences|^p in place."""
    if p == 2:
        return np.square(differences, out=differences)
    magnitudes = np.abs(differences, out=differences)
    return (
        magnitudes
        if p == 1
        else np.multiply(magnitudes, magnitudes ** (p - 1), out=magnitudes)
    )


def _rough_sums(queries: np.ndarray, columns: np.ndarray, p: int) -> np.ndarray:
    """Approximate distance^p for each pair. ``columns`` holds the transposed points, then their squared norms."""
    if p == 2:
        sums = (
            np.column_stack([-2 * queries, np.ones(len(queries), queries.dtype)])
            @ columns
        )
        return np.add(sums, np.square(queries).sum(axis=1)[:, None], out=sums)
    sums = np.zeros((len(queries), columns.shape[1]), queries.dtype)
    terms = np.empty_like(sums)
    for values, column in zip(queries.T[:, :, None], columns[:-1], strict=True):
        sums += (
            np.maximum(values, column, out=terms)
            if p == 1
            else _abs_power_in_place(np.subtract(values, column, out=terms), p)
        )
    # Using |a - b| = 2 * max(a, b) - a - b saves one operation per feature.
    return (
        2 * sums - queries.sum(axis=1)[:, None] - columns[:-1].sum(axis=0)
        if p == 1
        else sums
    )


def _kth_upper_bound(sums: np.ndarray, k: int) -> np.ndarray:
    """Return an upper bound on each row's k-th smallest entry, which is cheaper than the exact value."""
    width = min(sums.shape[1], max(128, 8 * k))
    if width < k:
        return np.full(len(sums), np.inf)
    minima = (
        sums[:, : sums.shape[1] // width * width]
        .reshape(len(sums), sums.shape[1] // width, width)
        .min(axis=1)
    )
    return np.maximum(np.partition(minima, k - 1, axis=1)[:, k - 1], 0).astype(float)


def _initial_bounds(
    queries: np.ndarray, donated: np.ndarray, neighbours: np.ndarray, k: int, p: int
) -> np.ndarray:
    """Return each variant's k-th smallest distance^p among the ``neighbours`` of its query."""
    terms = _abs_power_in_place(neighbours - queries[:, None], p)
    # Sum the remaining terms instead of subtracting one from the total, which would lose precision.
    partial_sums = terms @ (1 - np.eye(queries.shape[1]))
    sums = partial_sums[:, None] + _abs_power_in_place(
        neighbours[:, None] - donated[:, :, None], p
    )
    return np.sort(sums.transpose(0, 1, 3, 2), axis=3)[..., k - 1]


def _variant_candidates(
    queries: np.ndarray,
    donated: np.ndarray,
    columns: np.ndarray,
    sums: np.ndarray,
    bounds: np.ndarray,
    p: int,
) -> Iterator[Candidates]:
    """Yield the candidate points that may lie within each variant's bound.

    ``donated`` and ``bounds`` are indexed by (query, repeat, feature), and ``sums`` by (query, point).
    """
    radii = bounds.astype(float) ** (1 / p)
    values = columns[:-1]
    low = np.maximum(values.min(axis=1), donated - radii)
    high = np.minimum(values.max(axis=1), donated + radii)
    # The reduction in distance^p from replacing a feature is monotone in the point's value, so it peaks at an endpoint.
    reductions = (
        _abs_power_in_place(queries[:, None] - end, p)
        - _abs_power_in_place(donated - end, p)
        for end in (low, high)
    )
    is_feasible = (low <= high) & ~(
        sums.min(axis=1)[:, None, None] > bounds + np.maximum(*reductions)
    )
    slack = np.where(
        is_feasible,
        bounds - _abs_power_in_place(donated - np.clip(donated, low, high), p),
        -np.inf,
    ).max(axis=1)
    feasible_idx = np.flatnonzero(is_feasible.any(axis=1))
    batch_size = max(1, _MAX_BLOCK_PAIRS // 4 // sums.shape[1])
    for start in range(0, len(feasible_idx), batch_size):
        query, feature = np.divmod(
            feasible_idx[start : start + batch_size], queries.shape[1]
        )
        partial_sums = columns.take(feature, axis=0)
        partial_sums -= queries[query, feature, None].astype(sums.dtype)
        np.subtract(
            sums.take(query, axis=0),
            _abs_power_in_place(partial_sums, p),
            out=partial_sums,
        )
        candidate_idx = np.flatnonzero(
            partial_sums <= slack[query, feature, None].astype(sums.dtype)
        )
        row, point = np.divmod(candidate_idx, sums.shape[1])
        variant_sums = _abs_power_in_place(
            donated[query, :, feature].take(row, axis=0)
            - columns[feature[row], point, None],
            p,
        )
        variant_sums += partial_sums.take(candidate_idx)[:, None]
        match_idx, repeat = np.nonzero(
            variant_sums <= bounds[query, :, feature].take(row, axis=0)
        )
        variant = 1 + repeat * queries.shape[1] + feature[row[match_idx]]
        counters = Counter(screened=partial_sums.size, candidates=len(candidate_idx))
        yield Candidates(
            query[row[match_idx]],
            variant,
            point[match_idx],
            variant_sums[match_idx, repeat],
            counters,
        )


def _kth_upper_bound_by_group(
    groups: np.ndarray, sums: np.ndarray, k: int
) -> np.ndarray:
    """For each entry, return an upper bound on the k-th smallest sum in its group.

    Relies on positive floats having the same sort order as their bit patterns.
    """
    with np.errstate(over="ignore"):
        bits = np.abs(sums).astype(np.float32).view(np.int32)
    keys = np.sort(groups << 32 | bits)
    sizes = np.bincount(groups)
    full = np.flatnonzero(sizes >= k)
    kth = np.full(len(sizes), np.inf)
    kth[full] = np.nextafter(
        keys[(sizes.cumsum() - sizes)[full] + k - 1].astype(np.int32).view(np.float32),
        np.inf,
    )
    return kth[groups]


def _linear_screen(
    queries: np.ndarray, points: np.ndarray, p: int, limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build two matrices whose product is positive only for pairs that exceed the query's distance limit.

    For p = 1, a difference's norm is at least its dot product with any sign vector; the query's signs work well if
    the points are centred on the origin. For higher p, it is at least a fixed fraction of the Euclidean norm.
    """
    n_features = queries.shape[1]
    rtol = 8 * (n_features + 4) * np.finfo(np.float32).eps
    atol = 4 * n_features * np.finfo(np.float32).tiny
    if p == 1:
        factors = -np.sign(queries)
        query_terms = np.abs(queries).sum(axis=1)
        point_terms = np.abs(points).sum(axis=1)
        bounds = limits
        point_terms *= -rtol
    else:
        factors = -2 * queries
        query_terms = np.square(queries).sum(axis=1)
        point_terms = np.square(points).sum(axis=1)
        point_terms = (1 - rtol) * point_terms
        bounds = np.square(limits) * n_features ** (1 - 2 / p)
    left = np.column_stack(
        [
            factors,
            np.ones(len(queries)),
            (1 - rtol) * query_terms - (1 + rtol) * bounds - atol,
        ]
    )
    return left.astype(np.float32), np.vstack(
        [points.T, point_terms, np.ones(len(points))]
    ).astype(np.float32, order="C")


def _prune_by_projection(
    queries: np.ndarray, points: np.ndarray, p: int, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Prune points by projecting them onto a direction leading from the queries to the points.

    Returns the remaining point indices sorted by projection, and the length of each query's candidate prefix.
    By Hölder's inequality, a difference's norm is at least its dot product with a direction of unit dual norm.
    """
    gap = (
        np.full(len(points), 1 / len(points)) @ points
        - np.full(len(queries), 1 / len(queries)) @ queries
    )
    gap /= np.abs(gap).max() or 1
    # Downweight features whose query and point means barely differ, as they only add noise to the ordering.
    direction = (
        np.clip(gap / (np.abs(gap).mean() / 2 or 1), -1, 1)
        if p == 1
        else np.sign(gap) * np.abs(gap) ** (p - 1)
    )
    direction /= np.linalg.norm(direction, p / (p - 1) if p > 1 else np.inf) or 1
    margin = 1e-9 * (limits + np.abs(queries) @ np.abs(direction)) + (
        len(gap) * np.finfo(float).tiny
    ) ** (1 / p)
    projections = points @ direction
    cutoffs = queries @ direction + limits + margin
    candidate_idx = np.flatnonzero(projections <= cutoffs.max())
    order = candidate_idx.take(projections.take(candidate_idx).argsort())
    return order, projections.take(order).searchsorted(cutoffs, "right")


def _nearest_within(
    queries: np.ndarray, points: np.ndarray, k: int, p: int, limits: np.ndarray
) -> Iterator[Matches]:
    """Yield the k nearest points within each query's distance limit, for any Minkowski order ``p``.

    Projection prunes most pairs without evaluating them, and a matrix product filters out most of the rest.
    """
    point_idx, n_candidates = _prune_by_projection(queries, points, p, limits)
    if not len(point_idx):
        return
    query_idx = n_candidates.argsort()[np.count_nonzero(n_candidates == 0) :]
    query_vecs = queries.take(query_idx, axis=0)
    point_vecs = points.take(point_idx, axis=0)
    centre = point_vecs.mean(axis=0)
    batch_size = max(1, min(_SWEEP_BATCH_QUERIES, _MAX_BLOCK_PAIRS // len(point_vecs)))
    query_vecs = query_vecs - centre
    point_vecs = point_vecs - centre
    n_candidates = n_candidates.take(query_idx)
    limits = limits.take(query_idx)
    left, right = _linear_screen(query_vecs, point_vecs, p, limits)
    rtol = 8 * (queries.shape[1] + 2 * p) * np.finfo(np.float32).eps
    bounds = (
        limits + rtol * (limits + np.abs(query_vecs).sum(axis=1))
    ) ** p + queries.shape[1] * np.finfo(np.float32).tiny
    query_vecs = query_vecs.astype(np.float32)
    point_vecs = point_vecs.astype(np.float32)
    ones = np.ones(queries.shape[1], np.float32)
    pair_buffer = []
    for start in range(0, len(query_vecs), batch_size):
        width = int(n_candidates[start : start + batch_size][-1])
        screened = start * width + np.flatnonzero(
            left[start : start + batch_size] @ right[:, :width] <= 0
        )
        for offset in range(0, len(screened), _GATHER_BATCH_PAIRS):
            pairs = screened[offset : offset + _GATHER_BATCH_PAIRS]
            query = pairs // width
            point = pairs - query * width
            differences = query_vecs.take(query, axis=0)
            differences -= point_vecs.take(point, axis=0)
            match_idx = np.flatnonzero(
                _abs_power_in_place(differences, p) @ ones <= bounds.take(query)
            )
            pair_buffer.append(
                query_idx[query[match_idx]] * len(points) + point_idx[point[match_idx]]
            )
        if pair_buffer and (
            start + batch_size >= len(query_vecs)
            or sum(map(len, pair_buffer)) > _GATHER_BATCH_PAIRS
        ):
            (query, point), pair_buffer = (
                np.divmod(np.sort(np.concatenate(pair_buffer)), len(points)),
                [],
            )
            distance = _abs_power_in_place(
                queries.take(query, axis=0) - points.take(point, axis=0), p
            ).sum(axis=1) ** (1 / p)
            yield _top_k_per_group(query, point, distance, k, n_variants=1)


def _top_k_per_group(
    group: np.ndarray, point: np.ndarray, distance: np.ndarray, k: int, n_variants: int
) -> Matches:
    """Return the k nearest points per (query, variant) group. Ties keep their input order."""
    # Groups arrive nearly sorted, which the stable sort on complex keys exploits.
    order = group.argsort(kind="stable")
    keys = np.column_stack([group.take(order), distance.take(order)]).view(complex)
    order = order.take(keys.ravel().argsort(kind="stable"))
    rank = np.arange(len(order)) - np.searchsorted(group[order], group[order])
    top_k_idx = order[rank < k]
    return Matches(
        *np.divmod(group[top_k_idx], n_variants),
        point[top_k_idx],
        distance[top_k_idx],
        rank[rank < k],
    )


def find_nearest_points(
    queries: np.ndarray,
    donated: np.ndarray,
    points: np.ndarray,
    k: int,
    p: int,
    limits: np.ndarray,
    counters: Counter | None = None,
) -> Iterator[Matches]:
    """Find the k nearest points by Minkowski distance for each variant of each query, breaking ties by index.

    Variant 0 is the original query. Each column of ``donated`` defines another variant by replacing one feature,
    cycling through the features. Points beyond a variant's entry in ``limits`` may be omitted. Single precision
    is used only for screening, with a tolerance for rounding error; the returned distances are exact.

    ``counters`` tracks the (query, point) pairs ``measured``, and the (query, point, feature) triples that were
    ``screened`` or became ``candidates``.
    """
    n_features = queries.shape[1]
    n_variants = donated.shape[1] + 1
    counters = Counter() if counters is None else counters
    max_abs = max(
        np.abs(values).max(initial=0) for values in (queries, donated, points)
    )
    approx_dtype = np.float32 if max_abs < 1e30 ** (1 / max(p, 2)) else np.float64
    if (
        n_variants == 1
        and len(queries)
        and max(max_abs, limits.max(initial=0)) < 1e30 ** (1 / max(p, 2)) / 2
    ):
        counters.update(measured=len(queries) * len(points))
        yield from _nearest_within(queries, points, k, p, limits[:, 0])
        return
    columns = np.vstack([points.T, np.square(points).sum(axis=1)]).astype(
        approx_dtype, order="C"
    )
    norms = np.linalg.norm(queries, p, axis=1) + np.abs(donated).max(axis=1, initial=0)
    rtol = 4 * (n_features + 2 * p) * np.finfo(approx_dtype).eps
    atol = np.finfo(approx_dtype).tiny
    batch_size = max(1, _MAX_BLOCK_PAIRS // max(len(points), 8 * n_variants))

    def add_tolerance(bound: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return (bound + rtol * (2 * norm + bound ** (1 / p)) ** p + atol).astype(
            approx_dtype
        )

    for start in range(0, len(queries), batch_size):
        rows = slice(start, start + batch_size)
        query_batch = queries[rows]
        bounds = limits[rows] ** p
        replacements = donated[rows].reshape(
            len(query_batch), (n_variants - 1) // n_features, n_features
        )
        sums = _rough_sums(query_batch.astype(approx_dtype), columns, p)
        loose_bound_idx = np.flatnonzero(
            np.count_nonzero(sums <= bounds[:, :1].astype(approx_dtype), axis=1) > 2 * k
        )
        bounds[loose_bound_idx, 0] = np.minimum(
            _kth_upper_bound(sums[loose_bound_idx], k), bounds[loose_bound_idx, 0]
        )
        if len(points) >= k and len(
            unbounded_idx := np.flatnonzero(np.isinf(bounds[:, 1:]).any(axis=1))
        ):
            neighbours = points[
                sums[unbounded_idx].argsort(axis=1)[:, : k + _INITIAL_CANDIDATES]
            ]
            initial_bounds = _initial_bounds(
                query_batch[unbounded_idx],
                replacements[unbounded_idx],
                neighbours,
                k,
                p,
            )
            bounds[unbounded_idx, 1:] = initial_bounds.reshape(len(unbounded_idx), -1)
        bounds = add_tolerance(bounds, norms[rows, None])

        query, point = np.divmod(np.flatnonzero(~(sums > bounds[:, :1])), len(points))
        base_candidates = Candidates(
            query,
            np.zeros_like(query),
            point,
            sums[query, point],
            Counter(measured=sums.size),
        )
        variant_candidates = _variant_candidates(
            query_batch,
            replacements,
            columns,
            sums,
            bounds[:, 1:].reshape(replacements.shape),
            p,
        )
        matches = []
        for query, variant, point, approx_sums, batch_counters in chain(
            [base_candidates], variant_candidates if donated.size else []
        ):
            in_bounds = ~(
                approx_sums
                > add_tolerance(
                    _kth_upper_bound_by_group(
                        query * n_variants + variant, approx_sums, k
                    ),
                    norms[rows][query],
                )
            )
            query = query[in_bounds]
            variant = variant[in_bounds]
            point = point[in_bounds]
            differences = query_batch.take(query, axis=0)
            replaced_idx = np.flatnonzero(variant)
            differences[replaced_idx, (variant[replaced_idx] - 1) % n_features] = (
                donated[rows][query[replaced_idx], variant[replaced_idx] - 1]
            )
            differences -= points.take(point, axis=0)
            matches.append(
                (
                    query * n_variants + variant,
                    point,
                    _abs_power_in_place(differences, p).sum(axis=1) ** (1 / p),
                )
            )
            counters.update(batch_counters)

        group, point, distance = map(np.concatenate, zip(*matches, strict=True))
        yield _top_k_per_group(
            group + start * n_variants, point, distance, k, n_variants
        )
