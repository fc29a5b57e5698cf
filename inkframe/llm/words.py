"""Words of many texts at once, as 64-bit hashes.

A word is a run of bytes other than space and the ASCII controls 0x09 to 0x0D;
A-Z are lower-cased first.  All texts of an Arrow batch are hashed together with
numpy, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: White space and every other ASCII sign that is no letter.
NO_LETTER = np.array([not chr(byte).isalpha() if byte < 128 else False for byte in range(256)])
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_STEPS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], dtype=np.uint64)


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * _STEPS[0]
    h = (h ^ (h >> np.uint64(29))) * _STEPS[1]
    return h ^ (h >> np.uint64(32))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in a row, and where each text starts and ends; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    held = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = SPACE,
                longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and for each text where its words start and end in that list.

    ``between`` marks the bytes that separate words; only the first ``longest`` bytes of a word count.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = ~between[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    opens[first] = inside[first]
    closes[first[1:] - 1] = inside[first[1:] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):  # whole words, at most CHUNK_BYTES unless one word is longer
        at = starts[done]
        upto = max(int(np.searchsorted(ends, at + CHUNK_BYTES, side="right")), done + 1)
        size = int(ends[upto - 1] - at)
        room = max(CHUNK_BYTES, 1 << (size - 1).bit_length())
        sums = np.zeros(size + 1, np.uint64)
        letters = _LOWER[data[at : at + size]].astype(np.uint64) + np.uint64(1)
        np.cumsum(letters * _powers(_BASE, room)[:size], out=sums[1:])
        s, e = starts[done:upto] - at, ends[done:upto] - at
        e = e if longest is None else np.minimum(e, s + longest)
        hashes[done:upto] = (sums[e] - sums[s]) * _powers(pow(_BASE, -1, 1 << 64), room)[s]
        done = upto
    return mix(hashes), np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words; fewer words count as one run, no words as none."""
    if not len(words):
        return words
    runs = max(len(words) - length + 1, 1)
    out = np.full(runs, min(length, len(words)), np.uint64)
    for k in range(min(length, len(words))):
        out = (out ^ words[k : k + runs]) * _STEPS[2] + np.uint64(k)
        out ^= out >> np.uint64(31)
    return mix(out)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 16_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in pieces whose texts hold at most ``most_bytes``, or a single longer text."""
    texts = batch.column(column)
    sizes = np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64)
    total, start = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most_bytes:
            yield batch.slice(start, i - start)
            total, start = 0, i
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from slices(batch, column, most_bytes)
