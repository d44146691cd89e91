"""Block nested loop join that pairs every block of two tables without replicating either side on disk.

A shuffle would write each block once per pairing, which is quadratic in the table size. An RDD Cartesian product
rereads the persisted blocks instead. Unlike a DataFrame cross join, it buffers neither side.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from swaymeter.sources.scratch import shared_folder

BLOCK_SCHEMA = "block binary"
_RESULT_BATCH_ROWS = 1 << 16

BlockJoinFunc = Callable[[pa.Table, Iterator[pa.Table]], pa.Table]


def serialize_block(rows: pa.Table | pa.RecordBatch) -> pa.Table:
    """Serialize ``rows`` into a single ``BLOCK_SCHEMA`` row. Empty input produces an empty table."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write(rows)
    return pa.table({"block": [sink.getvalue().to_pybytes()]})[: len(rows)]


def persist_blocks(blocks: DataFrame) -> tuple[RDD, int]:
    """Checkpoint and count blocks that will be read repeatedly, then clean up their upstream shuffle files.

    Blocks are stored in the format Python tasks read. A DataFrame would reserialize them on every read.
    """
    shared_folder(blocks.sparkSession)
    block_rdd = _to_bytes_rdd(blocks)
    block_rdd.checkpoint()
    n_blocks = block_rdd.count()
    blocks.rdd.cleanShuffleDependencies(blocking=True)
    return block_rdd, n_blocks


def join_blocks(
    build: DataFrame,
    streamed: RDD,
    join_func: BlockJoinFunc,
    schema: pa.Schema,
    rounds: int = 1,
) -> DataFrame:
    """Apply ``join_func`` to each ``build`` block and an iterator of ``streamed`` blocks, and return its rows.

    ``build`` must have at most one block per partition. ``streamed`` comes from :func:`persist_blocks` and is
    scanned in full ``rounds`` times for each build block.
    """
    stream = build.sparkSession.sparkContext.union(
        [streamed.coalesce(1)] * rounds
    ).coalesce(1)
    results = (
        _to_bytes_rdd(build)
        .cartesian(stream)
        .mapPartitions(partial(_join_partition, join_func))
    )
    return build.sparkSession.createDataFrame(results, BLOCK_SCHEMA).mapInArrow(
        _deserialize_blocks, from_arrow_schema(schema)
    )


def _to_bytes_rdd(blocks: DataFrame) -> RDD:
    return blocks.rdd.map(lambda row: bytes(row.block))


def _join_partition(
    join_func: BlockJoinFunc, pairs: Iterable[tuple[bytes, bytes]]
) -> Iterator[tuple[bytes]]:
    pairs = iter(pairs)
    if first := next(pairs, None):
        streamed = (
            pa.ipc.open_stream(block).read_all() for _, block in chain([first], pairs)
        )
        for batch in join_func(
            pa.ipc.open_stream(first[0]).read_all(), streamed
        ).to_batches(_RESULT_BATCH_ROWS):
            yield from zip(serialize_block(batch)["block"].to_pylist())


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_py())
