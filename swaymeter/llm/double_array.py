"""A double-array trie (Aoe, 1989) with vectorised construction and traversal."""

from collections.abc import Iterator

import numpy as np

from swaymeter.llm.batches import Runs, lengths_to_offsets

START, FREE, NOWHERE = 0, -1, -1
_PROBE_OFFSETS = np.arange(32)


def levels(paths: Runs) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth, yield the indices of the paths that reach it and their codes' positions in ``paths.values``."""
    offsets = lengths_to_offsets(paths.lengths)
    active = np.arange(len(paths.lengths))
    for depth in range(paths.lengths.max(initial=0)):
        active = active[paths.lengths[active] > depth]
        yield active, offsets[active] + depth


class DoubleArray:
    """A trie where state ``s`` transitions on ``code`` to state ``base[s] + code`` if ``check[base[s] + code] == s``.

    Codes are small non-negative integers. Denser codes leave fewer slots unused.
    """

    def __init__(self, paths: Runs):
        self.base = np.zeros(len(paths.values) + 1, np.int64)
        self.check = np.full(len(self.base), FREE)
        # Mark the root slot as occupied without giving it a parent.
        self.check[START], self._cursor = FREE - 1, START + 1
        states = np.full(len(paths.lengths), START)
        n_codes = paths.values.max(initial=0) + 1
        for active, positions in levels(paths):
            self._add_edges(
                *np.divmod(
                    np.unique(states[active] * n_codes + paths.values[positions]),
                    n_codes,
                )
            )
            states[active] = self.step(states[active], paths.values[positions])

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the next state for each state and code, or ``NOWHERE`` if there is no such transition."""
        slots = self.base[states] + codes
        is_valid = (states != NOWHERE) & (slots >= 0) & (slots < len(self.check))
        return np.where(
            is_valid & (self.check[slots * is_valid] == states), slots, NOWHERE
        )

    def walk(self, paths: Runs) -> Runs:
        """Traverse each path from the root and return the state reached after each code."""
        visited = np.empty(len(paths.values), np.int64)
        states = np.full(len(paths.lengths), START)
        for active, positions in levels(paths):
            visited[positions] = states[active] = self.step(
                states[active], paths.values[positions]
            )
        return Runs(visited, paths.lengths)

    def _add_edges(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Insert one level of edges. Sibling groups are placed first-fit, then single children fill the gaps."""
        _, starts, sizes = np.unique(parents, return_index=True, return_counts=True)
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            offsets = codes[start : start + size] - codes[start]
            slot = self._first_fit(offsets)
            self.base[parents[start]], self.check[slot + offsets] = (
                slot - codes[start],
                parents[start],
            )
        singletons = starts[sizes == 1]
        free_slots = np.flatnonzero(self.check == FREE)[: len(singletons)]
        self.base[parents[singletons]], self.check[free_slots] = (
            free_slots - codes[singletons],
            parents[singletons],
        )
        self._cursor = int(free_slots.max(initial=self._cursor))

    def _first_fit(self, offsets: np.ndarray) -> int:
        while True:
            if (
                n_missing := self._cursor
                + len(_PROBE_OFFSETS)
                + offsets[-1]
                - len(self.check)
            ) > 0:
                padding = (0, max(n_missing, len(self.check)))
                self.base, self.check = np.pad(self.base, padding), np.pad(
                    self.check, padding, constant_values=FREE
                )
            fits = (
                self.check[self._cursor + _PROBE_OFFSETS[:, None] + offsets] == FREE
            ).all(axis=1)
            if fits.any():
                self._cursor += int(fits.argmax())
                return self._cursor
            self._cursor += len(_PROBE_OFFSETS)
