"""Words and word shingles of whole Arrow text columns, as 64-bit hashes.

A column of texts is one long byte buffer with an offset for each row, so
words are found and hashed with a handful of numpy passes over that buffer
and no Python object is made for a text or a word. A word is a run of bytes
other than space and the ASCII control characters 9 to 13; A-Z count as a-z.

Two different words share a hash with a chance of about 2^-64.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text of a batch worked on at a time; bounds a task's memory, whatever the number of rows in a batch.
SLICE_BYTES = 8 << 20
# Bytes hashed in one go; bounds the temporary arrays whatever the texts' lengths.
PIECE_BYTES = 1 << 16
BASE = 0x9E3779B97F4A7C15
STEP = np.uint64(0xD6E8FEB86659FD93)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(20240726).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _FOLDED_CODES[97:123]


class Words(NamedTuple):
    """Words of a text column: row ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the column and each row's offsets into them; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(at) == 0:
        at = np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), at


def give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches; before the first and after the last one, memory no longer used goes back to the system.

    Spark keeps Python workers for later tasks, so what they hold on to is missing in all later stages.
    """
    trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)
    trim(0)
    yield from batches
    pa.default_memory_pool().release_unused()
    trim(0)


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds at most ``size`` bytes of ``text``, or a single row."""
    for batch in give_back(batches):
        _, offsets = text_buffer(batch["text"])
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return table(BASE), table(pow(BASE, -1, 1 << 64))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """Hashes of the byte spans ``start`` to ``end`` (both ascending) by their content."""
    hashes = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + PIECE_BYTES, "right")))
        a, b = int(start[i]), int(end[j - 1])
        power, inverse = _powers(max(PIECE_BYTES, 1 << (b - a).bit_length()))
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(codes[data[a:b]] * power[: b - a], out=sums[1:])
        s, e = start[i:j] - a, end[i:j] - a
        hashes[i:j] = (sums[e] - sums[s]) * inverse[s]
        i = j
    return mix(hashes)


def words_of(texts: pa.Array) -> Words:
    """Find and hash the words of every text."""
    data, offsets = text_buffer(texts)
    low, high = int(offsets[0]), int(offsets[-1])
    body = ~_IS_SPACE[data[low:high]]
    rows = offsets - low
    before = np.zeros_like(body)
    before[1:] = body[:-1]
    before[rows[:-1][rows[:-1] < len(body)]] = False
    start = np.flatnonzero(body & ~before)
    after = np.zeros_like(body)
    after[:-1] = body[1:]
    ends = rows[1:][(rows[1:] > 0)] - 1
    after[ends] = False
    end = np.flatnonzero(body & ~after) + 1
    hashes = hash_spans(data[low:high], start, end, _FOLDED_CODES)
    return Words(hashes, np.searchsorted(start, rows), start + low, end + low, data, offsets)


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``width`` words, repeats included.

    A row with fewer words has its whole sequence as its only shingle; a row
    without words has none.
    """
    n_words = np.diff(first)
    counts = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], counts)
    stop = np.repeat(first[1:], counts)
    value = np.zeros(len(at), np.uint64)
    for k in range(width):
        inside = at + k < stop
        step = value * STEP + hashes[np.minimum(at + k, len(hashes) - 1)] if len(at) else value
        value = np.where(inside, step, value)
    return mix(value), bounds


def distinct_per_row(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values, sorted."""
    values = values.copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a > 1:
            values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    heads = first[:-1][np.diff(first) > 0]
    keep[heads] = True
    return values[keep], np.concatenate([[0], np.cumsum(keep)])[first]


def take_rows(values: np.ndarray, first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the chosen rows, and for each the position of its row in ``rows``."""
    counts = first[rows + 1] - first[rows]
    bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(bounds[-1]) + np.repeat(first[rows] - bounds[:-1], counts)
    return values[at], np.repeat(np.arange(len(rows)), counts)
