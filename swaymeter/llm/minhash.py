"""b-bit MinHash (Li and König, 2010): shingle set signatures and predicates for comparing them within a task."""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from math import sqrt

import numpy as np
import pyarrow as pa

from swaymeter.functions.arrays import to_matrix
from swaymeter.llm.batches import (
    GOLDEN_RATIO,
    Runs,
    random_constants,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    word_hashes,
)


@dataclass(frozen=True)
class MinHash:
    """Detects pairs of texts with a Jaccard similarity of at least ``threshold``.

    Each text is represented as a set of shingles of ``shingle_words`` consecutive words, with A to Z lowercased.
    A shorter text forms a single shingle. Shingles are compared by their 64-bit hashes. A signature keeps the lowest
    ``bits`` bits of each of ``n_hashes`` MinHash values. LSH bands are as long as possible while keeping the
    probability that a pair exactly at the threshold shares no band at or below ``miss_rate``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_hashes: int = 256
    bits: int = 2
    miss_rate: float = 1e-5
    seed: int = 42

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.bits not in (1, 2, 4, 8)
            or self.n_hashes * self.bits % 64
        ):
            raise ValueError(
                "threshold must be a share, bits 1, 2, 4 or 8, and the signature whole 64-bit words"
            )

    def shingle_sets(self, texts: pa.Array) -> Runs:
        words = word_hashes(texts)
        width = self.shingle_words
        # Zero-pad each text so shingles never cross text boundaries and short texts still fill one shingle.
        offsets = lengths_to_offsets(words.lengths + width)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.lengths)] = words.values
        window_hashes = padded[: len(padded) - width].copy()
        for shift in range(1, width):
            window_hashes *= GOLDEN_RATIO
            window_hashes += padded[shift : shift + len(window_hashes)]
        n_shingles = np.maximum(words.lengths - width + 1, words.lengths > 0)
        return Runs(
            mix64(window_hashes.take(concat_ranges(offsets[:-1], n_shingles))),
            n_shingles,
        ).as_sets()

    def minima(self, sets: Runs) -> np.ndarray:
        """Return the minimum 32-bit hash per set and hash function, rehashed so that its low bits are uniform."""
        multipliers, xor_masks = (
            random_constants(2 * self.n_hashes, self.seed)
            .astype(np.uint32)
            .reshape(2, -1)
        )
        shingles = sets.values.astype(np.uint32)
        is_nonempty = sets.lengths > 0
        offsets = lengths_to_offsets(sets.lengths)[:-1][is_nonempty]
        hashes = np.empty_like(shingles)
        nonempty_minima = np.empty((self.n_hashes, len(offsets)), np.uint32)
        for multiplier, xor_mask, row in zip(
            multipliers | 1, xor_masks, nonempty_minima
        ):
            np.multiply(
                np.bitwise_xor(shingles, xor_mask, out=hashes), multiplier, out=hashes
            )
            np.minimum.reduceat(hashes, offsets, out=row)
        minhashes = np.zeros((len(is_nonempty), self.n_hashes), np.uint64)
        minhashes[is_nonempty] = nonempty_minima.T
        return mix64(minhashes + random_constants(self.n_hashes, self.seed + 1))

    def pack(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack the lowest ``bits`` bits of each MinHash value into 64-bit words."""
        fields = (minhashes & ((1 << self.bits) - 1)).reshape(
            len(minhashes), -1, 64 // self.bits
        )
        return np.bitwise_or.reduce(
            fields << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )

    def estimate(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarities from the fraction of matching bit fields, corrected for chance collisions."""
        diff_bits = mismatches = signature ^ other_signatures
        for shift in range(1, self.bits):
            mismatches = mismatches | (diff_bits >> shift)
        lsb_mask = np.uint64(((1 << 64) - 1) // ((1 << self.bits) - 1))
        p_match = (
            1 - np.bitwise_count(mismatches & lsb_mask).sum(axis=-1) / self.n_hashes
        )
        p_collision = 0.5**self.bits
        return (p_match - p_collision) / (1 - p_collision)

    @property
    def band_length(self) -> int:
        lengths = range(1, self.n_hashes + 1)
        return max(
            (
                n
                for n in lengths
                if (1 - self.threshold**n) ** (self.n_hashes // n) <= self.miss_rate
            ),
            default=1,
        )

    def bands(self, minhashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band from its untruncated MinHash values. Keys differ across bands."""
        length = self.band_length
        return (
            minhashes[:, : self.n_hashes // length * length]
            .reshape(len(minhashes), -1, length)
            .sum(axis=2)
        )

    def plausible(
        self, batch: pa.RecordBatch
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return an approximate match predicate on the ``signature`` column.

        A pair passes if its estimated similarity is no more than five standard deviations below the threshold.
        """
        signatures = to_matrix(batch["signature"]).view(np.uint64)
        p_collision = 0.5**self.bits
        p_match = p_collision + (1 - p_collision) * self.threshold
        min_estimate = self.threshold - 5 * sqrt(
            p_match * (1 - p_match) / self.n_hashes
        ) / (1 - p_collision)
        return (
            lambda row, candidates: self.estimate(
                signatures[row], signatures[candidates]
            )
            >= min_estimate
        )

    def confirmed(
        self, batch: pa.RecordBatch
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return an exact match predicate on the ``text`` column.

        A pair passes if the Jaccard similarity of its full shingle sets meets the threshold, using integer arithmetic.
        """
        sets = self.shingle_sets(batch["text"])
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        encoded = pa.array(sets.values).dictionary_encode()
        shingle_ids = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(sets.lengths)
        sizes = sets.lengths
        in_row = np.zeros(len(encoded.dictionary), np.int64)

        def is_match(row: int, candidates: np.ndarray) -> np.ndarray:
            row_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
            in_row[row_shingles] = 1
            overlap = run_sums(
                in_row.take(
                    shingle_ids.take(
                        concat_ranges(offsets[candidates], sizes[candidates])
                    )
                ),
                sizes[candidates],
            )
            in_row[row_shingles] = 0
            return (overlap > 0) & (
                threshold.denominator * overlap
                >= threshold.numerator * (sizes[row] + sizes[candidates] - overlap)
            )

        return is_match
