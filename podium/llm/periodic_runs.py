"""Stretches of text in which a few words repeat over and over.

A run of period q has equal words q apart. Runs are looked for at block
lengths 1, 2, 4 and so on: a run that repeats its period four times holds a
whole aligned block that occurs again q words later, where q is at least the
block's length and less than twice that. One convolution for each block gives
its sum of squared differences to every such later place; where the sum is
zero, the block recurs, and the distance is a candidate period. Candidates are
then extended, word by word, to where the repetition ends.

Convolutions use a number-theoretic transform, which knows no rounding. Sums
are taken modulo a prime: a recurring block always gives zero, and a chance
zero falls away when its words are compared.

All texts of a slice are searched as one sequence, with a word of its own
between any two. Blocks with a word that does not return soon enough, and
blocks deep inside a run already found, can hold no new period and are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from podium.llm.word_hashes import hash_spans, slices, words_of

# 15 * 2**27 + 1, a prime for which 31 has the full order: transforms of up to 2**27 numbers.
PRIME, GENERATOR = 2013265921, 31
# Numbers transformed at a time.
TRANSFORMED = 1 << 18
# A run has at least this many words and repeats its period this often.
LEAST_LENGTH, LEAST_EXPONENT = 6, 4

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first ``size / 2`` powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % PRIME])
    return powers


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of every row; the inverse is not divided by the length."""
    count, size = rows.shape
    rest, done = size // 2, 1
    while rest:
        halves = rows.reshape(count, 2, rest, done)
        a, b = halves[:, 0], halves[:, 1]
        rows = np.empty((count, rest, 2, done), np.uint64)
        rows[:, :, 0] = (a + b) % PRIME
        rows[:, :, 1] = (a + PRIME - b) * _roots(2 * rest, inverse)[:, None] % PRIME
        rest, done = rest // 2, done * 2
    return rows.reshape(count, size)


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences, modulo PRIME, of each block to its window at every offset below the block's length.

    A block has B numbers and its window 2 B - 1, all below PRIME.
    """
    count, size = blocks.shape
    padded = np.zeros((2, count, 2 * size), np.uint64)
    padded[0, :, : 2 * size - 1] = windows
    padded[1, :, 0] = blocks[:, 0]
    padded[1, :, size + 1 :] = blocks[:, :0:-1]
    product = transform(padded[0]) * transform(padded[1]) % PRIME
    products = transform(product, inverse=True)[:, :size] * np.uint64(pow(2 * size, -1, PRIME)) % PRIME
    sums = np.zeros((count, 2 * size), np.uint64)
    np.cumsum(windows * windows % PRIME, axis=1, out=sums[:, 1:])
    squares = sums[:, size:] - sums[:, :size] + (blocks * blocks % PRIME).sum(1, dtype=np.uint64)[:, None]
    return (squares + 2 * (PRIME - products)) % PRIME


def next_distance(words: np.ndarray) -> np.ndarray:
    """How far on each word occurs again; a very large number where it doesn't."""
    order = np.argsort(words, kind="stable")
    distance = np.full(len(words), np.iinfo(np.int64).max)
    same = words[order[1:]] == words[order[:-1]]
    distance[order[:-1][same]] = np.diff(order)[same]
    return distance


def _equal_from(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step``, equal those ``period`` later."""
    found, size = 0, 32
    while True:
        low, high = (at + found, at + found + size) if step > 0 else (at - found - size + 1, at - found + 1)
        low, high = max(low, 0), min(high, len(words) - period)
        if low >= high:
            return found
        same = (words[low:high] == words[low + period : high + period])[::step]
        if not same.all():
            return found + int(same.argmin())
        found, size = found + len(same), size * 2


def recurring_blocks(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words that occur again from ``size`` to ``2 * size - 1`` words later, and those distances."""
    found = [np.zeros((2, 0), np.int64)]
    rows = max(1, TRANSFORMED // (2 * size))
    for part in (starts[i : i + rows] for i in range(0, len(starts), rows)):
        places = np.minimum(part[:, None] + np.arange(3 * size - 1), len(words) - 1)
        texts = words[places].astype(np.uint64)
        row, offset = np.nonzero(squared_differences(texts[:, :size], texts[:, size:]) == 0)
        found.append(np.stack([part[row], size + offset]))
    return tuple(np.concatenate(found, axis=1))


def find_runs(words: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of every run in a sequence of numbers below PRIME, by start and period.

    The last number must be one that occurs nowhere else.
    """
    longest = next_distance(words)
    covered = np.zeros(len(words), np.int64)
    runs, size = [], 1
    while LEAST_EXPONENT * size <= len(words):
        if size > 1:
            longest = longest[: len(longest) // 2 * 2].reshape(-1, 2).max(1)
        starts = np.flatnonzero(longest < 2 * size) * size
        starts = starts[covered[starts] < starts + 3 * size - 1]
        start, period = recurring_blocks(words, starts, size)
        new = covered[start] < start + period + size
        start, period = start[new], period[new]
        order = np.lexsort([start, period])
        start, period = start[order], period[order]
        # Successive blocks that recur at one distance belong to one repetition; a run has enough of them.
        head = np.ones(len(start), bool)
        head[1:] = (np.diff(start) != size) | (np.diff(period) != 0)
        heads = np.flatnonzero(head)
        blocks = np.diff(np.append(heads, len(start)))
        least = np.maximum(LEAST_LENGTH, LEAST_EXPONENT * period[heads]) - period[heads] - size + 1
        for at in heads[blocks >= least // size].tolist():
            first, q = int(start[at]), int(period[at])
            low = first - _equal_from(words, first - 1, q, -1)
            high = first + _equal_from(words, first, q, 1) + q
            if high - low >= max(LEAST_LENGTH, LEAST_EXPONENT * q):
                runs.append((low, high - low, q))
                covered[low:high] = np.maximum(covered[low:high], high)
        size *= 2
    return np.array(sorted(runs, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def _collapsed(text: str, runs: np.ndarray) -> str:
    """The words of ``text`` joined by one space, each run cut down to its first period."""
    words = _WORD.findall(text)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return " ".join(word for word, inside in zip(words, np.cumsum(change).tolist()) if not inside)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = words_of(batch["text"])
        counts = np.diff(found.first)
        # One place more for each text, for the word that parts it from the next.
        first = found.first + np.arange(len(found.first))
        numbers, ids = np.unique(hash_spans(found.data, found.start, found.end), return_inverse=True)
        words = np.empty(len(ids) + len(counts), np.int64)
        words[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
        words[first[1:] - 1] = len(numbers) + np.arange(len(counts))
        runs = find_runs(words)
        row = np.searchsorted(first, runs[:, 0], "right") - 1
        runs[:, 0] -= first[row]
        bounds = np.searchsorted(row, np.arange(len(counts) + 1))
        text = pc.fill_null(batch["text"], "").cast(pa.string())
        collapsed = pc.ascii_trim(pc.replace_substring_regex(text, r"[\x20\x09-\x0D]+", " "), " ")
        if len(runs):
            repeats = np.diff(bounds) > 0
            shorter = [_collapsed(text[i].as_py(), runs[bounds[i] : bounds[i + 1]]) for i in np.flatnonzero(repeats).tolist()]
            collapsed = pc.replace_with_mask(collapsed, pa.array(repeats), pa.array(shorter, pa.string()))
        parts = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], ["start", "length", "period"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": pa.array(counts, pa.int64()),
                "runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), parts),
                "collapsed": collapsed,
            }
        )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` text of every row of ``docs``.

    A run is a stretch of at least six words that repeats its smallest period four times or more and that
    no neighbouring word extends; it has ``start`` (word number from 0), ``length`` and ``period`` in words, and
    runs come by start and period. ``collapsed`` keeps each run's first period and joins all words by one
    space. Words are told apart exactly as written. A null or empty text has no words and no runs. Repeated rows each
    keep a row.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(_search, schema)
