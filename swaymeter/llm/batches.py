"""Finding and hashing the words of many texts at once, inside a task."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swaymeter.functions.arrays import reuse_freed_memory

# Working arrays are several times the size of their text, so a task takes this much text at a time.
SLICE_BYTES = 1 << 19
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def slice_bounds(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a column into runs of whole texts, each of at most ``max_bytes`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    firsts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(texts)])


def text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with a bounded amount of ``text``."""
    reuse_freed_memory()
    for batch in batches:
        for rows in slice_bounds(batch["text"], max_bytes):
            yield batch[rows]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every run, one run after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each run; 0 for an empty one. Hashes add up modulo 2**64."""
    return np.diff(
        np.cumulative_sum(values, include_initial=True)[lengths_to_offsets(lengths)]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, with the SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def random_constants(count: int, seed: int) -> np.ndarray:
    """Random 64-bit numbers that no version of NumPy will draw differently."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
        * GOLDEN_RATIO
    )


@dataclass(frozen=True)
class Runs:
    """A list of numbers per text, stored end to end."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence["Runs"]) -> "Runs":
        return cls(
            np.concatenate([part.values for part in parts]),
            np.concatenate([part.lengths for part in parts]),
        )

    def each(self) -> list[np.ndarray]:
        offsets = lengths_to_offsets(self.lengths).tolist()
        return [self.values[start:end] for start, end in zip(offsets, offsets[1:])]

    def owners(self) -> np.ndarray:
        """The number of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def take(self, texts: np.ndarray) -> "Runs":
        lengths = self.lengths.take(texts)
        return Runs(
            self.values.take(
                concat_ranges(lengths_to_offsets(self.lengths).take(texts), lengths)
            ),
            lengths,
        )

    def where(self, wanted: np.ndarray) -> "Runs":
        chosen = np.flatnonzero(wanted)
        return Runs(
            self.values[chosen],
            np.diff(np.searchsorted(chosen, lengths_to_offsets(self.lengths))),
        )

    def in_order(self) -> "Runs":
        """Each text's values in ascending order."""
        ordered = Runs(self.values.copy(), self.lengths)
        for run in ordered.each():
            run.sort()
        return ordered

    def is_new(self) -> np.ndarray:
        """Whether each value opens its text or differs from the one before."""
        is_new = np.ones(len(self.values) + 1, bool)
        is_new[1:-1] = self.values[1:] != self.values[:-1]
        is_new[lengths_to_offsets(self.lengths)] = True
        return is_new[:-1]

    def as_sets(self) -> "Runs":
        """Each text's distinct values in ascending order."""
        ordered = self.in_order()
        return ordered.where(ordered.is_new())


class TextBytes:
    """The UTF-8 bytes of some texts, each followed by a line feed. A null text counts as empty."""

    def __init__(self, texts: pa.Array):
        ended = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.offsets = lengths_to_offsets(pc.binary_length(ended).to_numpy())
        self.data = np.frombuffer(ended.buffers()[2], np.uint8, self.offsets[-1])
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        self._eight_from = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def in_word(self) -> np.ndarray:
        """Whether each byte is other than ASCII white space."""
        return (self.data != 0x20) & (self.data - 0x09 > 4)

    def single_spaced(self) -> tuple["TextBytes", np.ndarray]:
        """The same texts with one space for each run of white space, and where each of their bytes stands here."""
        in_word = self.in_word()
        is_end = np.zeros(len(self.data), bool)
        is_end[self.offsets[1:] - 1] = True
        kept = in_word | np.roll(in_word, 1) | is_end
        places = np.flatnonzero(kept)
        spaced = np.where(in_word, self.data, np.uint8(0x20))[kept & ~is_end]
        offsets = (
            np.searchsorted(places, self.offsets) - np.arange(len(self.offsets))
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(spaced)]
        return (
            TextBytes(pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)),
            places,
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span of bytes. It is taken eight bytes at a time."""
        sizes = ends - starts
        steps = (sizes + 7) >> 3
        step_no = concat_ranges(0, steps)
        parts = self._eight_from[np.repeat(starts, steps) + 8 * step_no]
        parts[np.cumsum(steps) - 1] <<= (8 * (-sizes & 7)).view(np.uint64)
        return mix64(
            run_sums(mix64(parts + step_no.view(np.uint64) * GOLDEN_RATIO), steps)
            + sizes.view(np.uint64)
        )

    def hashed_runs(self, inside: np.ndarray, stem_bytes: Sequence[int] = ()) -> Runs:
        """Per text, the hash of each maximal run of the marked bytes, then those of its beginnings, of up to 8."""
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = edges[0::2].copy(), edges[1::2]
        whole = Runs(
            self.hashes(starts, ends), np.diff(np.searchsorted(starts, self.offsets))
        )
        if not stem_bytes:
            return whole
        heads = self._eight_from[starts]
        sizes = (ends - starts).view(np.uint64)
        stems = [
            mix64(heads << 8 * (8 - np.minimum(sizes, size))) ^ np.uint64(size << 32)
            for size in stem_bytes
        ]
        return Runs(
            np.column_stack([whole.values, *stems]).ravel(),
            whole.lengths * (1 + len(stems)),
        )


def word_hashes(texts: pa.Array) -> Runs:
    """Hashes of what stands between white space, with A to Z in lower case."""
    text = TextBytes(pc.ascii_lower(texts))
    return text.hashed_runs(text.in_word())


def term_hashes(texts: pa.Array, stem_bytes: Sequence[int] = ()) -> Runs:
    """Hashes of the terms: runs of letters, marks and digits of any script, in lower case."""
    text = TextBytes(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "
        )
    )
    in_term = (
        (text.data >= 0x80) | (text.data - ord("a") < 26) | (text.data - ord("0") < 10)
    )
    return text.hashed_runs(in_term, stem_bytes)


def find_hash_indices(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each hash stands in the sorted array ``known``; -1 if it does not."""
    if not len(known):
        return np.full(len(hashes), -1)
    encoded = pa.array(hashes).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    nearest = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
    return np.where(known[nearest] == distinct, nearest, -1)[encoded.indices.to_numpy()]
