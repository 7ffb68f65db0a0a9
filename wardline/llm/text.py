"""Texts of an Arrow batch as one byte array, and their words as index arrays.

Words are runs of bytes other than space and the ASCII controls tab to carriage
return.  Working on the concatenated UTF-8 bytes keeps per-character work in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = 2 << 20, max_rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of text and ``max_rows`` rows, or one row.

    Bounds the memory of whatever works on a slice, however long the texts are.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        start, done = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, min(start + max_rows, int(np.searchsorted(ends, done + max_bytes, side="right"))))
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])


def utf8(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, end to end, and the offsets between them; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    values = texts.buffers()[2]
    data = np.frombuffer(values, np.uint8)[offsets[0]:offsets[-1]] if values else np.zeros(0, np.uint8)
    return (LOWER[data] if lower else data), offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of its text."""
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def spaced_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes, each word followed by one space, and where each word starts.

    The starts end with the total length, so a run of words is one slice.
    """
    lengths = ends - starts + 1
    at = np.concatenate([[0], np.cumsum(lengths)])
    spaced = np.append(data, np.uint8(32))[np.arange(at[-1]) + np.repeat(starts - at[:-1], lengths)]
    spaced[at[1:] - 1] = 32
    return spaced, at


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte range, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = ends - starts
    hashes = scramble(left.astype(np.uint64))
    at, rest = starts, np.arange(len(starts))
    while len(rest):
        part = eight[at] & _FIRST_BYTES[np.minimum(left, 8)]
        hashes[rest] = scramble(hashes[rest] ^ part)
        more = left > 8
        at, left, rest = at[more] + 8, left[more] - 8, rest[more]
    return hashes


_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def scramble(values: np.ndarray) -> np.ndarray:
    """A fixed one-to-one mapping of 64-bit values that spreads their bits."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def per_text(values: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Sum of ``values`` for each text."""
    return np.bincount(text, weights=values, minlength=n_texts)
