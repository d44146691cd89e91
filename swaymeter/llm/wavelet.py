"""Wavelet matrix (Claude and Navarro, 2012) for a single shard of token ids."""

from dataclasses import dataclass

import numpy as np

# Each block stores one cumulative popcount, a space overhead of 1/16.
BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, BLOCK_BITS, 64)


@dataclass(frozen=True)
class BitPlane:
    """A bit vector with one bit per token, stored in blocks of eight 64-bit words with cumulative popcounts."""

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        blocks = np.zeros((len(bits) // BLOCK_BITS + 1, len(_WORD_STARTS)), "<u8")
        packed = np.packbits(bits, bitorder="little")
        blocks.reshape(-1).view(np.uint8)[: len(packed)] = packed
        popcounts = np.bitwise_count(blocks).sum(axis=1)
        return cls(
            blocks, np.cumulative_sum(popcounts, include_initial=True).astype("<u4")
        )

    @classmethod
    def from_bytes(cls, bits: bytes, counts: bytes) -> "BitPlane":
        return cls(
            np.frombuffer(bits, "<u8").reshape(-1, len(_WORD_STARTS)),
            np.frombuffer(counts, "<u4"),
        )

    @property
    def n_ones(self) -> int:
        return int(self.ones_before[-1])

    def bits(self, count: int) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=count, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.blocks.reshape(-1)[positions >> 6]
            >> (positions & 63).astype(np.uint64)
            & 1
            == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        shifts = (64 - np.clip(offset[:, None] - _WORD_STARTS, 0, 64)).astype(np.uint64)
        return self.ones_before[block] + np.bitwise_count(
            self.blocks[block] << shifts
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ``ranks``."""
        block_ranks = self.ones_before[:-1].astype(np.int64)
        block_ranks = (
            block_ranks
            if bit
            else BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.blocks[block] if bit else ~self.blocks[block]
        word_ranks = np.cumulative_sum(
            np.bitwise_count(words), axis=1, dtype=np.int16, include_initial=True
        )
        ranks = ranks - block_ranks[block]
        rows = np.arange(len(block))
        word = (word_ranks[:, 1:] <= ranks[:, None]).sum(axis=1)
        word_bits = np.unpackbits(
            words[rows, word, None].view(np.uint8), axis=1, bitorder="little"
        )
        skipped = (
            word_bits.cumsum(axis=1, dtype=np.uint8)
            <= (ranks - word_ranks[rows, word])[:, None]
        )
        return BLOCK_BITS * block + 64 * word + skipped.sum(axis=1)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ids that supports access, rank and select queries without decoding.

    Each id is stored as its index in ``alphabet``, the sorted distinct ids, which minimizes the number of planes.
    Each plane holds the next lower bit of the tokens, after a stable sort by the previous bit.
    """

    size: int
    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        is_present = np.bincount(ids) > 0
        codes = (np.cumsum(is_present) - 1).astype(ids.dtype).take(ids)
        planes = []
        for level in reversed(range(int(codes.max(initial=0)).bit_length())):
            bits = codes & (1 << level) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(len(ids), np.flatnonzero(is_present).astype("<u4"), planes)

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting the sorts, starting from the last plane."""
        codes = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            bits = plane.bits(self.size)
            n_zeros = self.size - plane.n_ones
            parent_codes = np.empty_like(codes)
            parent_codes[np.flatnonzero(~bits)] = codes[:n_zeros]
            parent_codes[np.flatnonzero(bits)] = codes[n_zeros:] | (1 << level)
            codes = parent_codes
        return self.alphabet.take(codes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions, using one rank query per plane."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = 2 * codes + bits
            positions = self._below(plane, bits, positions)
        return self.alphabet[codes]

    def count(self, ids: np.ndarray, end: int | None = None) -> np.ndarray:
        """Count the occurrences of each id, optionally only those before position ``end``."""
        start, stop = self._bottom_range(ids, self.size if end is None else end)
        return stop - start

    def select(self, token_id: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of an id's occurrences with the given zero-based ``ranks``, which must be in range."""
        code = int(np.searchsorted(self.alphabet, token_id))
        positions = self._bottom_range(np.array([token_id]), self.size)[0] + ranks
        for level, plane in enumerate(reversed(self.planes)):
            bit = code >> level & 1
            positions = plane.select(bit, positions - bit * (self.size - plane.n_ones))
        return positions

    def _below(
        self, plane: BitPlane, bits: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ones = plane.rank(positions)
        return np.where(bits, self.size - plane.n_ones + ones, positions - ones)

    def _bottom_range(self, ids: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of each id's occurrences before ``end`` in the final sort, where equal ids are adjacent."""
        codes = np.searchsorted(self.alphabet, ids)
        start = np.zeros(len(ids), np.int64)
        stop = np.where(np.isin(ids, self.alphabet), end, 0)
        for level, plane in zip(reversed(range(len(self.planes))), self.planes):
            bits = codes >> level & 1 == 1
            start = self._below(plane, bits, start)
            stop = self._below(plane, bits, stop)
        return start, stop
