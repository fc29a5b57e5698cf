"""Rows of vectors packed into blocks, so that tasks compare many at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a list column as rows of doubles, shorter ones filled up with zeros, and which of them are whole.

    A vector that is null or holds a null or an infinite or undefined number isn't whole, and its row is zero.
    """
    length = np.asarray(pc.list_value_length(column).fill_null(0), dtype=np.int64)
    values = np.asarray(column.flatten().cast(pa.float64()).fill_null(np.nan))
    row = np.repeat(np.arange(len(column)), length)
    out = np.zeros((len(column), length.max(initial=0)))
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(length) - length, length)] = values
    whole = np.isfinite(out).all(axis=1) & ~np.asarray(column.is_null())
    out[~whole] = 0
    return out, whole


def parts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most so many rows."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
