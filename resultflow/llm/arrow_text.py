"""Working on the texts of an Arrow batch as one array of bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column with A-Z lower-cased, and the offsets of its texts (null: empty)."""
    column = column.fill_null("")
    large = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return LOWER[np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]], offsets - offsets[0]
