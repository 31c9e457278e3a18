"""Flat NumPy views of Arrow columns, and the index arithmetic that tasks do on them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column without nulls, and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    width = pa.binary(rows.shape[1] * rows.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(rows))
    return pa.Array.from_buffers(width, len(rows), [None, data]).cast(pa.binary())


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more lists of equal length as the rows of a matrix of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(vectors), len(values) // len(vectors))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The runs ``start, start + 1, ...`` of the given lengths, one after another."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the row before it in any column."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return opens


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a list of items into slices of at most ``limit`` in size; a larger item stands alone."""
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        fitting = int(
            np.searchsorted(ends, ends[first] - sizes[first] + limit, "right")
        )
        stop = max(fitting, first + 1)
        yield slice(first, stop)
        first = stop
