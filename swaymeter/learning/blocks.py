"""Iterative aggregation over cached blocks of training rows.

A hyperparameter search needs hundreds of fits, one per candidate and fold. Run sequentially, each would scan
the data hundreds of times. Instead, the fits share each pass: every block of rows computes partial sums
for all fits, Spark aggregates them, and only the totals return to the driver. Their size depends
on the models, never on the number of rows.

As in MLlib, the blocks are a cached RDD. A DataFrame would be replanned and converted to arrays on every pass.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import ceil
from operator import itemgetter
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from swaymeter.functions.arrays import freeze_gc_once, reuse_freed_memory, to_matrix
from swaymeter.sources.scratch import shared_folder
from swaymeter.study import N_FOLDS

# Use all cores if each gets at least the minimum row count, and add tasks to stay within the maximum.
LEAST_TASK_ROWS = 400
MOST_TASK_ROWS = 262_144
MAX_BLOCK_ROWS = 1 << 15
MAX_COLLECTED_PARTIALS = 8
SHARES_PER_SUM = 64
# How often, in updates, blocks are cached and checkpointed to the shared directory.
CHANGES_PER_CACHE = 4
CHANGES_PER_CHECKPOINT = 64

# The fold number of validation-only windows, and a sentinel that matches no window.
VALIDATION_FOLD = -1
NO_FOLD = N_FOLDS

Sums = dict[tuple[str, int], np.ndarray]
# One task's partial sums for a subset of fits: (reducer ID, (source partition index, compressed values)).
PartialSums = tuple[int, tuple[int, dict]]
Step = Callable[[Any], Iterable[tuple[str, int, np.ndarray]]]


class Block(NamedTuple):
    """A batch of windows as arrays, plus any ``state`` the fits maintain for them."""

    window_id: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    features: np.ndarray
    state: Any = None

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Block":
        return cls(
            *(batch[name].to_numpy() for name in ("window_id", "label", "fold_no")),
            to_matrix(batch["features"]),
        )

    def fitted(self, held_out_fold: int = NO_FOLD) -> np.ndarray:
        """Return a mask of the training windows, excluding validation windows and the held-out fold."""
        return (self.fold != VALIDATION_FOLD) & (self.fold != held_out_fold)


class Blocks:
    """Named tuples of arrays, of type ``kind``, cached on the executors. Exiting the context unpersists them."""

    def __init__(self, blocks: RDD, kind: type):
        self.blocks, self.kind = blocks, kind
        self._kind, self._shares, self._drawn = map(
            PickledCallable, (kind, _shares, _drawn)
        )
        self.n_tasks = blocks.getNumPartitions()
        self._n_changes, self._cached = 0, []

    @classmethod
    def of(cls, df: DataFrame, kind: type, coalesce: bool = False) -> Self:
        """Build blocks from each partition's Arrow batches with ``kind.of``. ``coalesce`` merges small batches first."""

        def serialize_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _coalesce_batches(batches) if coalesce else batches:
                for start in range(0, len(batch), MAX_BLOCK_ROWS):
                    block = kind.of(batch[start : start + MAX_BLOCK_ROWS])
                    yield pa.record_batch({"block": [pickle.dumps(tuple(block))]})

        shared_folder(df.sparkSession)
        instance = cls(
            df.mapInArrow(serialize_blocks, "block binary").rdd.map(
                lambda row: pickle.loads(row.block)
            ),
            kind,
        )
        instance._keep(for_good=True)
        instance.blocks.count()
        return instance

    @classmethod
    def of_windows(
        cls,
        windows: DataFrame,
        n_windows: int,
        min_rows_per_task: int | None = None,
        coalesce: bool = False,
    ) -> Self:
        """Repartition rows of ``window_id``, ``label``, ``fold_no`` and ``features`` into blocks (their only shuffle)."""
        n_cores = windows.sparkSession.sparkContext.defaultParallelism
        n_active_cores = min(
            n_cores, ceil(n_windows / (min_rows_per_task or LEAST_TASK_ROWS))
        )
        n_partitions = max(2, n_active_cores, ceil(n_windows / MOST_TASK_ROWS))
        projected = windows.select("window_id", "label", "fold_no", "features")
        return cls.of(
            projected.repartition(n_partitions, "window_id").sortWithinPartitions(
                "window_id"
            ),
            Block,
            coalesce,
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._release(kept=0)

    def branch(self) -> "Blocks":
        """Return a new instance over the same RDD that can be updated independently."""
        return Blocks(self.blocks, self.kind)

    def change(self, update_fn: Callable, is_last: bool = False) -> None:
        """Lazily replace every block with ``update_fn(block)`` during the next pass, without a shuffle.

        Set ``is_last`` to cache the result right away when no further update follows for many passes.
        """
        kind = self._kind
        self.blocks = self.blocks.map(lambda block: tuple(update_fn(kind(*block))))
        self._n_changes += 1
        if is_last or self._n_changes % CHANGES_PER_CACHE == 0:
            self._keep(for_good=self._n_changes % CHANGES_PER_CHECKPOINT == 0)

    def total(self, step: Step) -> Sums:
        """Run ``step`` on every block and sum the arrays it yields, keyed by statistic name and fit number."""
        return self.conclude(step, dict, n_reducers=0)

    def conclude(
        self, step: Step, finalize_fn: Callable[[Sums], dict], n_reducers: int
    ) -> dict:
        """Like :meth:`total`, but return only the result of applying ``finalize_fn`` to the sums.

        For large sums, the fits are partitioned across ``n_reducers`` tasks, which each sum and finalize their own.
        """
        partials = self.blocks.mapPartitionsWithIndex(
            partial(self._shares, self._kind, step, n_reducers)
        )
        n_sources = self.n_tasks
        while n_sources > (SHARES_PER_SUM if n_reducers else MAX_COLLECTED_PARTIALS):
            partials = partials.groupBy(
                _reduce_key, ceil(n_sources / MAX_COLLECTED_PARTIALS)
            ).map(_merge_partials)
            n_sources = ceil(n_sources / SHARES_PER_SUM)
        if n_reducers:
            reduced = partials.partitionBy(n_reducers, int).mapPartitions(
                partial(self._drawn, finalize_fn)
            )
            results = reduced.collect()
            reduced.cleanShuffleDependencies()
        else:
            results = _drawn(finalize_fn, partials.collect())
        self._release(kept=1)
        return {key: value for result in results for key, value in result.items()}

    def _keep(self, for_good: bool) -> None:
        self._cached.append(self.blocks.persist(StorageLevel.MEMORY_AND_DISK))
        if for_good:
            self.blocks.checkpoint()

    def _release(self, kept: int) -> None:
        while len(self._cached) > kept:
            self._cached.pop(0).unpersist()


class PickledCallable:
    """A callable that is pickled once and sent with every pass. Tasks deserialize it as the original callable."""

    def __init__(self, func: Callable):
        self._pickled = cloudpickle.dumps(func)

    def __call__(self, *args: object) -> Any:
        return pickle.loads(self._pickled)(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        if buffer and sum(map(len, buffer)) + len(batch) > MAX_BLOCK_ROWS:
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _shares(
    kind: type, step: Step, n_reducers: int, source: int, blocks: Iterable[tuple]
) -> Iterator[PartialSums]:
    freeze_gc_once()
    sums = _sum_by_key(
        ((stat, fit_no), block_sum)
        for block in blocks
        for stat, fit_no, block_sum in step(kind(*block))
    )
    by_reducer = defaultdict(dict)
    for (stat, fit_no), values in sums.items():
        by_reducer[fit_no % n_reducers if n_reducers else fit_no][stat, fit_no] = values
    return (
        (reducer_id, (source, _compress_sums(reducer_sums)))
        for reducer_id, reducer_sums in by_reducer.items()
    )


def _compress_sums(sums: Sums) -> dict:
    """Compress sums with LZ4. Histograms are sparse and repetitive, and cost more to transfer than to compute."""
    codec = pa.Codec("lz4_raw")
    return {
        key: (codec.compress(values, asbytes=True), values.nbytes, values.dtype.str)
        for key, values in sums.items()
    }


def _sum_partials(shares: Iterable[PartialSums]) -> Sums:
    """Add partial sums in source order rather than arrival order, so floating-point rounding is deterministic."""
    codec = pa.Codec("lz4_raw")
    return _sum_by_key(
        (key, np.frombuffer(codec.decompress(data, size, asbytes=True), dtype))
        for _, compressed in sorted(
            (payload for _, payload in shares), key=itemgetter(0)
        )
        for key, (data, size, dtype) in compressed.items()
    )


def _sum_by_key(pairs: Iterable[tuple[tuple[str, int], np.ndarray]]) -> Sums:
    sums: Sums = {}
    for key, values in pairs:
        sums[key] = (
            np.add(sums[key], np.ravel(values), dtype=float)
            if key in sums
            else np.ravel(values)
        )
    return sums


def _reduce_key(share: PartialSums) -> tuple[int, int]:
    reducer_id, (source, _) = share
    return reducer_id, source // SHARES_PER_SUM


def _merge_partials(
    group: tuple[tuple[int, int], Iterable[PartialSums]],
) -> PartialSums:
    (reducer_id, source), partials = group
    return reducer_id, (source, _compress_sums(_sum_partials(partials)))


def _drawn(
    finalize_fn: Callable[[Sums], dict], shares: Iterable[PartialSums]
) -> list[dict]:
    reuse_freed_memory()
    return [
        finalize_fn(
            {
                key: np.asarray(values, float)
                for key, values in _sum_partials(shares).items()
            }
        )
    ]
