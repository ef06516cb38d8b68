"""Arrow binary columns as flat NumPy arrays and back, without a Python object per row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column end to end, and each row's first position in them
    (one more than there are rows). A null row is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    width = np.int64 if pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return values[at[0]:at[-1]], at - at[0]


def binary_column(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the bytes of ``values[starts[i]:starts[i + 1]]``."""
    width = values.dtype.itemsize
    offsets = (np.asarray(starts, np.int64) * width).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1,
        [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(np.ascontiguousarray(values).tobytes())],
    )
