"""Vectorized conversion of array columns between Arrow and NumPy."""

import gc
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GC_FROZEN_ENV_VAR = "SWAYMETER_GC_FROZEN"


def reuse_freed_memory() -> None:
    """Make the allocator reuse freed memory. Call at the start of a task that allocates many temporary arrays.

    glibc malloc returns freed memory to the OS, causing page faults on reallocation, unless a larger block has
    already been freed. Allocating and freeing one up front makes such tasks up to twice as fast.
    """
    np.empty(30 << 20, np.uint8)


def freeze_gc_once() -> None:
    """Exclude existing objects from garbage collection, once per worker.

    Call at the start of each task when running thousands of short tasks. Workers collect garbage after every task
    and would otherwise traverse all objects from imported libraries each time. Querying the freeze count also
    traverses them, and this code is shipped with every task, so the flag is stored in an environment variable.
    """
    reuse_freed_memory()
    if not os.environ.get(_GC_FROZEN_ENV_VAR):
        os.environ[_GC_FROZEN_ENV_VAR] = "1"
        gc.freeze()


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return (
        pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)
    )


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
