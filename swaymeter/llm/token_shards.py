"""Sharded storage for a tokenized corpus, with one wavelet matrix per compressed file.

Each shard is a single-row Parquet file, so Spark can write it to any file system and commit it
exactly once, even if its task is retried. The row has these columns:

- ``part``, ``part_start``: the shard's range partition and its token offset within that partition
- ``n_tokens``, ``doc_ids``, ``doc_lengths``: the token count, and the document ids and lengths in order
- ``alphabet``: the distinct token ids, as little-endian 32-bit integers
- ``planes``, ``rank_counts``: the bits and the rank/select directory of each bit plane
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swaymeter.functions.arrays import reuse_freed_memory
from swaymeter.llm.batches import Runs, lengths_to_offsets, text_slices
from swaymeter.llm.tokens import ENCODE_BATCH_BYTES, Encoder
from swaymeter.llm.wavelet import BitPlane, WaveletMatrix

ID_TYPE = np.dtype("<u4")
_SHARD_SCHEMA = (
    "part int, part_start bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "alphabet binary, planes array<binary>, rank_counts array<binary>"
)
_LOOKUP_BATCH_SIZE = 1 << 16


class TokenShards:
    """A folder of shards, exposed as a single token sequence with documents in ascending ``doc_id`` order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(folder)
        part_sizes = dict(
            sorted(self._shards.groupBy("part").agg(F.sum("n_tokens")).collect())
        )
        self._part_starts = dict(
            zip(part_sizes, accumulate(part_sizes.values(), initial=0))
        )
        self.n_tokens = sum(part_sizes.values())

    @classmethod
    def write(
        cls, docs: DataFrame, encoder: Encoder, folder: str, shard_tokens: int = 1 << 20
    ) -> "TokenShards":
        """Tokenize all documents into a new ``folder``, closing each shard once it reaches ``shard_tokens``.

        Documents are never split, so a very long one produces a larger shard. Null or empty text is encoded as
        just the end id. Every row is written: null ids sort first, and duplicate ids are ordered by text hash.
        Columns other than ``doc_id`` and ``text`` are ignored, and empty input produces an empty sequence.
        The texts are shuffled once, to range-partition them by id.
        """
        schema = _ddl_to_arrow_schema(_SHARD_SCHEMA)

        def encode_docs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in text_slices(batches, ENCODE_BATCH_BYTES):
                yield from zip(
                    batch["doc_id"].to_pylist(), encoder.encode(batch["text"]).each()
                )

        def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part, start = TaskContext.get().partitionId(), 0
            for doc_ids, doc_tokens in _pack_shards(encode_docs(batches), shard_tokens):
                matrix = WaveletMatrix.of(np.concatenate(doc_tokens))
                planes = [plane.blocks.tobytes() for plane in matrix.planes]
                counts = [plane.ones_before.tobytes() for plane in matrix.planes]
                row = (
                    part,
                    start,
                    matrix.size,
                    doc_ids,
                    list(map(len, doc_tokens)),
                    matrix.alphabet.tobytes(),
                    planes,
                    counts,
                )
                yield pa.record_batch([[value] for value in row], schema=schema)
                start += matrix.size

        texts = docs.select(col("doc_id").cast("bigint"), "text")
        order = "doc_id", xxhash64("text")
        shards = (
            texts.repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .mapInArrow(build_shards, _SHARD_SCHEMA)
        )
        options = {
            "compression": "zstd",
            "maxRecordsPerFile": 1,
            "parquet.enable.dictionary": False,
        }
        shards.write.options(**options).parquet(folder)
        return cls(docs.sparkSession, folder)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` (as ``ID_TYPE``)."""

        def decode_shard(
            shard: dict, start: int, matrix: WaveletMatrix
        ) -> Iterator[list]:
            lengths = np.array(shard["doc_lengths"])
            ids = [tokens.tobytes() for tokens in Runs(matrix.decode(), lengths).each()]
            yield [
                shard["doc_ids"],
                start + lengths_to_offsets(lengths)[:-1],
                lengths,
                ids,
            ]

        return self._map(
            self._shards,
            decode_shard,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id`` at each in-bounds ``position``, reading only the partitions that contain one."""
        requested = np.unique(np.array(positions, np.int64))
        requested = requested[(requested >= 0) & (requested < self.n_tokens)]
        parts = np.array(list(self._part_starts))[
            np.searchsorted(list(self._part_starts.values()), requested, "right") - 1
        ]

        def lookup_tokens(_: dict, start: int, matrix: WaveletMatrix) -> Iterator[list]:
            shard_positions = requested[
                slice(*np.searchsorted(requested, [start, start + matrix.size]))
            ]
            yield [shard_positions, matrix.access(shard_positions - start)]

        candidate_shards = self._shards.where(
            col("part").isin(np.unique(parts).tolist())
        )
        return self._map(
            candidate_shards, lookup_tokens, "position bigint, token_id bigint"
        )

    def count_tokens(self, token_ids: Sequence[int] | None = None) -> DataFrame:
        """Count occurrences of each of ``token_ids`` (all ids by default). Ids that never occur are omitted."""

        def count_in_shard(
            _: dict, start: int, matrix: WaveletMatrix
        ) -> Iterator[list]:
            ids = (
                matrix.alphabet
                if token_ids is None
                else matrix.alphabet[np.isin(matrix.alphabet, token_ids)]
            )
            yield [ids, matrix.count(ids)]

        counts = self._map(self._shards, count_in_shard, "token_id bigint, n bigint")
        return counts.groupBy("token_id").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and its ``offset`` within that document."""

        def find_in_shard(
            shard: dict, start: int, matrix: WaveletMatrix
        ) -> Iterator[list]:
            total = int(matrix.count(np.array([token_id]))[0])
            doc_ids = pa.array(shard["doc_ids"], pa.int64())
            doc_starts = lengths_to_offsets(shard["doc_lengths"])
            for first_rank in range(0, total, _LOOKUP_BATCH_SIZE):
                positions = matrix.select(
                    token_id,
                    np.arange(first_rank, min(total, first_rank + _LOOKUP_BATCH_SIZE)),
                )
                doc_indices = np.searchsorted(doc_starts, positions, "right") - 1
                yield [
                    start + positions,
                    doc_ids.take(doc_indices),
                    positions - doc_starts[doc_indices],
                ]

        return self._map(
            self._shards, find_in_shard, "position bigint, doc_id bigint, offset bigint"
        )

    def _map(
        self,
        shards: DataFrame,
        func: Callable[[dict, int, WaveletMatrix], Iterator[list]],
        ddl: str,
    ) -> DataFrame:
        """Apply ``func`` to each shard's row, global start offset and matrix. It must yield lists of columns."""
        part_starts = self._part_starts
        schema = _ddl_to_arrow_schema(ddl)

        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            reuse_freed_memory()
            for shard in (
                batch.slice(i, 1).to_pylist()[0]
                for batch in batches
                for i in range(len(batch))
            ):
                planes = list(
                    map(BitPlane.from_bytes, shard["planes"], shard["rank_counts"])
                )
                matrix = WaveletMatrix(
                    shard["n_tokens"], np.frombuffer(shard["alphabet"], ID_TYPE), planes
                )
                for columns in func(
                    shard, part_starts[shard["part"]] + shard["part_start"], matrix
                ):
                    yield pa.record_batch(columns, schema=schema)

        return shards.mapInArrow(map_partition, ddl)


def _pack_shards(
    documents: Iterable[tuple[int | None, np.ndarray]], shard_tokens: int
) -> Iterator[tuple[list, list]]:
    doc_ids, doc_tokens, n_tokens = [], [], 0
    for doc_id, ids in documents:
        doc_ids.append(doc_id)
        doc_tokens.append(ids)
        n_tokens += len(ids)
        if n_tokens >= shard_tokens:
            yield doc_ids, doc_tokens
            doc_ids, doc_tokens, n_tokens = [], [], 0
    if doc_tokens:
        yield doc_ids, doc_tokens


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
