"""Decision trees stored as flat arrays, with vectorized traversal of many trees at once."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

LEAF = -1

# Number of (tree, window) pairs traversed at once: large enough to vectorize, small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


class Trees(NamedTuple):
    """The nodes of several trees, each tree's root first. Children are stored as offsets from their parent."""

    tree_no: np.ndarray
    feature: np.ndarray
    left: np.ndarray
    right: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def unflatten(cls, flat: np.ndarray) -> "Trees":
        """Rebuild trees from a flat array of their concatenated fields."""
        fields = flat.reshape(len(cls._fields), len(flat) // len(cls._fields))
        return cls(*fields[:4].astype(np.int32), *fields[4:].copy())

    @classmethod
    def join(cls, parts: Iterable["Trees"]) -> "Trees":
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    def first(self, n_trees: int) -> "Trees":
        end = np.searchsorted(self.tree_no, n_trees)
        return Trees(*(field[:end] for field in self))

    def roots(self) -> np.ndarray:
        return np.flatnonzero(np.diff(self.tree_no, prepend=-1))

    def levels(self) -> list[np.ndarray]:
        """Return the indices of the internal nodes, grouped by depth."""
        levels, nodes = [], self.roots()
        while len(nodes := nodes[self.feature[nodes] != LEAF]):
            levels.append(nodes)
            nodes = np.concatenate(
                [nodes + self.left[nodes], nodes + self.right[nodes]]
            )
        return levels

    def reached(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per tree with the leaf index of every window."""
        n_windows = len(features)
        values = features.ravel()
        # Node i has two entries in these lookup tables: 2i for the left branch and 2i + 1 for the right.
        node_ids = np.arange(len(self.feature))
        child = (
            2 * np.column_stack([node_ids + self.left, node_ids + self.right]).ravel()
        )
        feature = self.feature.astype(np.intp).repeat(2)
        threshold = self.threshold.repeat(2)
        roots = self.roots()
        depth = len(self.levels())
        trees_per_chunk = max(1, _CHUNK_SIZE // max(n_windows, 1))
        for start in range(0, len(roots), trees_per_chunk):
            chunk = roots[start : start + trees_per_chunk]
            leaf_entries = entry = np.repeat(2 * chunk, n_windows)
            active = np.arange(len(entry))
            row_offset = np.tile(np.arange(n_windows) * features.shape[1], len(chunk))
            for level in range(1, depth + 1):
                entry = child.take(
                    entry
                    + (
                        values.take(row_offset + feature.take(entry))
                        > threshold.take(entry)
                    )
                )
                # A leaf points to itself, so finished windows only need to be dropped from the active set periodically.
                if level % 4 == 0 and 8 <= level < depth:
                    leaf_entries[active], remaining = entry, np.flatnonzero(
                        feature.take(entry) != LEAF
                    )
                    active = active.take(remaining)
                    entry = entry.take(remaining)
                    row_offset = row_offset.take(remaining)
            leaf_entries[active] = entry
            yield from (leaf_entries >> 1).reshape(len(chunk), n_windows)

    def pruned(self, prune_mask: np.ndarray) -> tuple["Trees", np.ndarray]:
        """Collapse the nodes in ``prune_mask`` into leaves. Return the trees and an old-to-new node index mapping."""
        node_ids = np.arange(len(prune_mask))
        merged_into = node_ids.copy()
        for nodes in self.levels():
            pruned = nodes[prune_mask[nodes] | (merged_into[nodes] != nodes)]
            merged_into[pruned + self.left[pruned]] = merged_into[
                pruned + self.right[pruned]
            ] = merged_into[pruned]
        keep_mask = merged_into == node_ids
        new_ids = (np.cumsum(keep_mask) - 1).astype(np.int32)
        updated = self._replace(
            feature=np.where(prune_mask, LEAF, self.feature),
            left=np.where(prune_mask, 0, new_ids[node_ids + self.left] - new_ids),
            right=np.where(prune_mask, 0, new_ids[node_ids + self.right] - new_ids),
            gain=np.where(prune_mask, 0.0, self.gain),
        )
        return Trees(*(field[keep_mask] for field in updated)), new_ids[merged_into]
