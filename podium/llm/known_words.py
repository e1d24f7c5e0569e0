"""Token ids of words, worked out once for each distinct word and remembered."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

from podium.llm.word_hashes import hash_spans, take_rows

# Words remembered before starting afresh; bounds a task's memory.
MOST_WORDS = 1 << 21

Encoder = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def take_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the spans in a row, and where each begins there."""
    bounds = np.concatenate([[0], np.cumsum(end - start)])
    return data[np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], end - start)], bounds


class KnownWords:
    """Remembers what ``encode`` gives for each word, from one slice of text to the next."""

    def __init__(self, encode: Encoder) -> None:
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._words, self._at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._first, self._ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def ids(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at ``start`` to ``end`` in a row, and each word's number of ids."""
        codes, words = pd.factorize(hash_spans(data, start, end))
        example = np.empty(len(words), np.int64)
        example[codes[::-1]] = np.arange(len(codes))[::-1]
        if len(self._words) > MOST_WORDS:
            self._forget()
        place = np.minimum(np.searchsorted(self._words, words), max(0, len(self._words) - 1))
        new = self._words[place] != words if len(self._words) else np.ones(len(words), bool)
        if new.any():
            self._add(words[new], *self._encode(data, start[example[new]], end[example[new]]))
        rows = self._at[np.searchsorted(self._words, words)][codes]
        return take_rows(self._ids, self._first, rows)[0], self._first[rows + 1] - self._first[rows]

    def _add(self, words: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        at = np.concatenate([self._at, len(self._first) - 1 + np.arange(len(words))])
        self._ids = np.concatenate([self._ids, ids])
        self._first = np.concatenate([self._first, self._first[-1] + np.cumsum(counts)])
        words = np.concatenate([self._words, words])
        order = np.argsort(words, kind="stable")
        self._words, self._at = words[order], at[order]
