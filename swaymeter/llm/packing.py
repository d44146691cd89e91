"""Pack documents into training sequences in one pass, with a fixed number of open windows (bins) per task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swaymeter.llm.batches import text_slices
from swaymeter.llm.tokens import ENCODE_BATCH_BYTES, Encoder
from swaymeter.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id bigint, row_key bigint, start bigint, doc_tokens bigint, length bigint, offset bigint"
_WINDOW_SCHEMA = f"is_leftover boolean, n_tokens bigint, ids binary, pieces array<struct<{_PIECE_SCHEMA}>>"
# A sequence id stores its packing round above the bits that monotonically_increasing_id uses for partition and row.
_ROUND_SHIFT = 58


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at position ``start``."""

    doc_id: int | None
    row_key: int
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


@dataclass(frozen=True)
class SequencePacker:
    """Bounded-space best-fit bin packing (Csirik and Johnson, 2001) into sequences of at most ``length`` tokens.

    Each task keeps ``open_windows`` unfinished sequences and places each document in the one with the tightest fit.
    If it fits in none, the fullest window is emitted and its slot reused. Windows still open at the end are
    merged, ``merge_fan_in`` tasks' worth at a time, by repacking their pieces in descending order of length.

    A document is split only if it is longer than a sequence, or to fill a window whose padding fraction would
    otherwise exceed ``max_padding``. At most one sequence exceeds that limit.
    """

    length: int = 4096
    open_windows: int = 64
    max_padding: float = 0.01
    merge_fan_in: int = 64

    def __post_init__(self):
        if (
            self.length < 1
            or self.open_windows < 1
            or self.merge_fan_in < 2
            or not 0 <= self.max_padding <= 1
        ):
            raise ValueError(
                "length and open_windows must be positive, merge_fan_in over 1, max_padding a share"
            )

    def fill(self, pieces: Iterable[Piece]) -> Iterator[tuple[bool, list[Piece]]]:
        """Pack pieces in input order, yielding ``(is_leftover, window)``. Leftovers were still open at the end."""
        windows = [[] for _ in range(self.open_windows)]
        free_space = np.full(self.open_windows, self.length)
        for piece in pieces:
            while len(piece.ids) >= self.length:
                head, piece = piece.cut(self.length)
                yield False, [head]
            while len(piece.ids) > free_space.max():
                fullest = free_space.argmin()
                if free_space[fullest] > self.max_padding * self.length:
                    head, piece = piece.cut(int(free_space[fullest]))
                    windows[fullest].append(head)
                yield False, windows[fullest]
                windows[fullest], free_space[fullest] = [], self.length
            if len(piece.ids):
                best_fit = np.where(
                    free_space >= len(piece.ids), free_space, self.length + 1
                ).argmin()
                windows[best_fit].append(piece)
                free_space[best_fit] -= len(piece.ids)
        yield from ((True, window) for window in windows if window)

    def merge(self, pieces: Iterable[Piece]) -> Iterator[tuple[bool, list[Piece]]]:
        """Repack the pieces of leftover windows so that at most one leftover window remains."""
        remaining_pieces = []
        for _, window in self.fill(
            sorted(
                pieces, key=lambda piece: (-len(piece.ids), piece.row_key, piece.start)
            )
        ):
            if (
                self.length - sum(len(piece.ids) for piece in window)
                > self.max_padding * self.length
            ):
                remaining_pieces += window
            else:
                yield False, window
        yield from SequencePacker(self.length, 1, self.max_padding).fill(
            remaining_pieces
        )


def pack(
    docs: DataFrame, encoder: Encoder, packer: SequencePacker = SequencePacker()
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, its unpadded ``ids``, and its ``pieces``.

    ``ids`` holds token ids of type ``encoder.dtype``. Each piece maps ``length`` tokens at position ``start`` in a
    document to position ``offset`` in the sequence. Every token of every document is in exactly one piece.

    A null or empty text encodes to just the EOS token. Every row is packed, even with a null or duplicate
    ``doc_id``; ``row_key`` distinguishes such rows. Ties go to the first window. Other columns are ignored,
    and empty input gives no sequences. Only leftover windows are shuffled. Each round is materialized to
    shared storage, so the sequence ids, which are unique but not consecutive, survive executor loss.
    """
    dtype = encoder.dtype
    schema = to_arrow_schema(StructType.fromDDL(_WINDOW_SCHEMA))

    def encode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in text_slices(batches, ENCODE_BATCH_BYTES):
            encoded = encoder.encode(batch["text"]).each()
            for doc_id, row_key, ids in zip(
                batch["doc_id"].to_pylist(), batch["row_key"].to_pylist(), encoded
            ):
                yield Piece(doc_id, row_key, 0, len(ids), ids.copy())

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(packer.fill(encode_documents(batches)), schema)

    def merge_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = (window for batch in batches for window in batch.to_pylist())
        for _, group in groupby(windows, key=lambda window: window["group"]):
            pieces = [
                piece for window in group for piece in _iter_pieces(window, dtype)
            ]
            yield from _to_record_batches(packer.merge(pieces), schema)

    def materialize_round(windows: DataFrame, round_no: int) -> DataFrame:
        sequence_id = monotonically_increasing_id() + (round_no << _ROUND_SHIFT)
        return materialize(windows.select(sequence_id.alias("sequence_id"), "*"))

    rows = docs.select(
        col("doc_id").cast("bigint"),
        monotonically_increasing_id().alias("row_key"),
        "text",
    )
    windows, finished, n_groups = (
        materialize_round(rows.mapInArrow(pack_partition, _WINDOW_SCHEMA), 0),
        [],
        None,
    )
    while n_groups != 1:
        finished.append(windows.where("NOT is_leftover"))
        leftovers = windows.where("is_leftover")
        n_groups = max(
            1, leftovers.count() // (packer.open_windows * packer.merge_fan_in)
        )
        groups = leftovers.withColumn(
            "group", pmod(xxhash64("sequence_id"), lit(n_groups))
        )
        merged = (
            groups.repartition("group")
            .sortWithinPartitions("group")
            .mapInArrow(merge_groups, _WINDOW_SCHEMA)
        )
        windows = materialize_round(merged, len(finished))
    return reduce(DataFrame.unionByName, finished, windows).drop("is_leftover")


def pad_ids(
    ids: Column | str,
    dtype: np.dtype,
    length: int = SequencePacker.length,
    pad_id: int = 0,
) -> Column:
    """Right-pad a sequence's token ids to ``length`` for training. Sequences are stored unpadded."""
    return rpad(ids, length * dtype.itemsize, lit(np.array([pad_id], dtype).tobytes()))


def explode_pieces(sequences: DataFrame, dtype: np.dtype) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of the sequence's ``ids``."""

    def with_ids(piece):
        piece_ids = substring(
            "ids", piece.offset * dtype.itemsize + 1, piece.length * dtype.itemsize
        )
        return piece.withField("ids", piece_ids)

    return sequences.select("sequence_id", inline(transform("pieces", with_ids)))


def _to_record_batches(
    windows: Iterable[tuple[bool, list[Piece]]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def to_row(is_leftover: bool, window: list[Piece]) -> tuple:
        pieces, offset = [], 0
        for *metadata, ids in window:
            pieces.append((*metadata, len(ids), offset))
            offset += len(ids)
        return is_leftover, offset, b"".join(piece.ids for piece in window), pieces

    for batch in batched(windows, 256):
        yield pa.RecordBatch.from_struct_array(
            pa.array([to_row(*window) for window in batch], pa.struct(schema))
        )


def _iter_pieces(window: dict, dtype: np.dtype) -> Iterator[Piece]:
    ids = np.frombuffer(window["ids"], dtype)
    for *metadata, length, offset in map(dict.values, window["pieces"]):
        yield Piece(*metadata, ids[offset : offset + length])
