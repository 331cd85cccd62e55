"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeledger.operators.in_task import runs_in_task


@runs_in_task
def portions(values: pa.Array, limit: int) -> Iterator[slice]:
    """Yield slices of a string or list array, each totalling at most ``limit`` bytes or elements.

    An oversized value gets its own slice. This bounds task memory regardless of Spark's batch size.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(len(indices), dtype=np.uint32)
    return indices


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack integer lists of at most ``width`` elements as the rows of a zero-padded matrix."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialise arrays to bytes, downcasting signed integers to the smallest dtype that fits."""
    buffer = io.BytesIO()
    for array in arrays:
        if array.dtype.kind == "i":
            magnitude = max(-int(array.min(initial=0)), int(array.max(initial=0)) + 1)
            array = array.astype(np.min_scalar_type(-magnitude))
        np.save(buffer, array)
    return buffer.getvalue()


def unpacked(value: bytes) -> list[np.ndarray]:
    """Deserialise the output of `pack_arrays`, upcasting signed integers to int64."""
    buffer, arrays = io.BytesIO(value), []
    while buffer.tell() < len(value):
        array = np.load(buffer)
        arrays.append(array.astype(np.int64) if array.dtype.kind == "i" else array)
    return arrays
