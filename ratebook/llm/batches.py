"""Arrow and NumPy helpers for processing bounded-size chunks on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

CHUNK_BYTES = 4 * 2**20
# Chunk size for multi-pass processing: arrays derived from this much text fit in the CPU cache.
CACHED_BYTES = 2**19


def pieces(
    batches: Iterable, column: str | None = None, size: int = CHUNK_BYTES
) -> Iterator:
    """Split arrays or record batches into chunks of about `size` bytes or list elements.

    Record batches are measured by `column`. Rows are never split, so a chunk can exceed `size`
    by its last row.
    """
    for batch in batches:
        values = batch[column] if column else batch
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        row_offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
        chunk_starts = np.flatnonzero(np.diff(row_offsets // size, prepend=-1))
        for start, end in pairwise([*chunk_starts, len(values)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and zero-based position within that run."""
    offsets = lengths_to_offsets(lengths)
    parent_indices = offsets_to_parent_indices(offsets)
    return parent_indices, np.arange(len(parent_indices)) - offsets[parent_indices]


def build_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Build one list per row from values sorted by parent row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_rows + 1)), values
    )


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls become empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. This is the inverse of `unpack_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lookup_indices(values: pa.Array, dictionary: pa.Array) -> np.ndarray:
    """Return each value's index in `dictionary`, or -1. Neither array may contain duplicates."""
    # Arrow hashes `value_set` on every call, so use the smaller array as the build side.
    matches = pc.index_in(dictionary, value_set=values).fill_null(-1).to_numpy()
    indices = np.full(len(values), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


def make_worker_cache[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter for a cache that each Python worker builds once and reuses across tasks."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create
