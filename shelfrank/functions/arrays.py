"""Conversions between Arrow columns and NumPy arrays, for use inside Spark tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_numpy(column: ArrowColumn) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def to_matrix(vectors: ArrowColumn, dtype: type | None = None) -> np.ndarray:
    """Convert a column of equal-length vectors to a matrix. Packed vectors are read as ``dtype`` (default float32)."""
    if not len(vectors):
        return np.empty((0, 0), dtype)
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_list(vectors.type):
        values = np.asarray(to_numpy(vectors.flatten()), dtype)
    else:
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(vectors)], vectors),
            pa.scalar(b"", vectors.type),
        )
        values = np.frombuffer(joined[0].as_buffer(), dtype or np.float32)
    return values.reshape(len(vectors), -1)


def to_packed(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each matrix row as raw bytes, which Spark shuffles and stores several times faster than arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def pack_segments(rows: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Pack each consecutive segment of ``rows`` into one binary value."""
    offsets = pa.array(np.r_[0, np.cumsum(sizes)] * rows[:1].nbytes, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, offsets.buffers()[1], pa.py_buffer(rows.ravel())],
    )


def unpack_segments(segments: ArrowColumn, dtype: type) -> np.ndarray:
    """Unpack binary segments into a single flat array."""
    return np.frombuffer(b"".join(segment.as_buffer() for segment in segments), dtype)


def packed_segment_sizes(segments: ArrowColumn, dtype: type) -> np.ndarray:
    return to_numpy(pc.binary_length(segments)) // np.dtype(dtype).itemsize


def to_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Convert consecutive segments of ``values`` to a list column."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a list column."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(matrix, dtype=np.float64).sum(axis=1))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, leaving zero rows unchanged."""
    norms = row_norms(matrix)
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes."""
    return np.cumsum(sizes) - sizes


def positions_in_segments(sizes: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its segment."""
    return np.arange(sizes.sum()) - np.repeat(segment_offsets(sizes), sizes)


def segment_sums(
    values: np.ndarray, sizes: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(sizes), dtype or values.dtype)
    sums[sizes > 0] = np.add.reduceat(
        values, segment_offsets(sizes)[sizes > 0], dtype=sums.dtype
    )
    return sums


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the edges. ``roots`` and the result map each element to the smallest member of its set."""
    roots = roots.copy()
    endpoints = np.stack([left, right])
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def scatter_add_rows(sums: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add ``rows[i]`` to ``sums[indices[i]]`` in place, accumulating over repeated indices."""
    width = sums.shape[1]
    flat_indices = (indices[:, None] * width + np.arange(width)).ravel()
    np.add.at(
        sums.reshape(-1, copy=False),
        flat_indices,
        rows.astype(sums.dtype, copy=False).ravel(),
    )


def chunk_slices(length: int, size: int) -> Iterator[slice]:
    """Split ``range(length)`` into consecutive slices of at most ``size`` elements."""
    return (slice(start, min(start + size, length)) for start in range(0, length, size))


def weighted_chunk_slices(weights: np.ndarray, size: int) -> Iterator[slice]:
    """Split ``weights`` into consecutive non-empty slices, each summing to less than ``size`` plus its last weight."""
    starts = np.flatnonzero(np.diff(segment_offsets(weights) // size, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )
