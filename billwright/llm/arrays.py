"""Executor-side utilities for ragged arrays, stored as flat values plus row start offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Bytes or list items per slice of an Arrow batch. Temporary arrays are tens of times larger.
SLICE_SIZE = 1 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a collision-free bit-mixing hash to unsigned 64-bit integers."""
    values = (values ^ (values >> 32)) * 0x9E3779B97F4A7C15
    return values ^ (values >> 29)


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of an Arrow string or binary array."""
    _, offsets, data = (large_array := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_array) + 1, 8 * large_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array."""
    offset_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_row_slices(offsets: np.ndarray, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of at most ``size`` values. An oversized row gets its own slice, unsplit."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, end)
        start = end


def _iter_array_slices(values: pa.Array, size: int) -> Iterator[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return iter_row_slices(
        sizes_to_offsets(length_func(values).fill_null(0).to_numpy()), size
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches by one column's byte or list item count, regardless of Spark's batch size."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in _iter_array_slices(batch[column], size)
        )
    pa.default_memory_pool().release_unused()


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    size: int = SLICE_SIZE,
) -> Column:
    """Apply ``func`` to column slices as an Arrow UDF. Each task gets its own copy of ``func``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                func(batch[row_slice]) for row_slice in _iter_array_slices(batch, size)
            )
        pa.default_memory_pool().release_unused()

    apply.__name__ = func.__name__.lstrip("_")
    return arrow_udf(apply, return_type)(values)
