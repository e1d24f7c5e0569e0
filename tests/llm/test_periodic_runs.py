"""Word runs against a search that tries every period at every place."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from podium.llm.periodic_runs import PRIME, find_runs, periodic_runs, squared_differences

SCHEMA = "doc_id long, text string, runs string, start int, collapsed string"


def frame(spark, rows):
    """Documents with extra columns whose names the operator also uses inside."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], SCHEMA)


def all_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            end = i + q
            smaller = any(all(words[k] == words[k + p] for k in range(start, end - p)) for p in range(1, q))
            if end - start >= max(6, 4 * q) and not smaller:
                found.append((start, end - start, q))
            i = max(i, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def words_with_runs(pick):
    size, kinds = pick.randint(0, 150), pick.choice([1, 2, 3, 30])
    words = [pick.randrange(kinds) for _ in range(size)]
    for _ in range(pick.randint(0, 3) if size > 8 else 0):
        start, period = pick.randrange(size - 4), pick.randint(1, 14)
        for i in range(start + period, min(size, start + pick.randint(4, 90))):
            words[i] = words[i - period]
    return words


def test_runs_match_trying_every_period():
    pick = random.Random(8)
    for _ in range(500):
        words = words_with_runs(pick)
        assert [tuple(run) for run in find_runs(np.array([*words, 10_000])).tolist()] == all_runs(words)


@pytest.mark.parametrize("size", [1, 2, 8, 64])
def test_squared_differences_are_exact(size):
    pick = np.random.default_rng(size)
    blocks, windows = pick.integers(0, PRIME, (5, size)), pick.integers(0, PRIME, (5, 2 * size - 1))
    found = squared_differences(blocks.astype(np.uint64), windows.astype(np.uint64))
    for row in range(5):
        for offset in range(size):
            pairs = zip(blocks[row].tolist(), windows[row, offset : offset + size].tolist())
            assert found[row, offset] == sum((a - b) ** 2 for a, b in pairs) % PRIME


def test_documents_keep_each_period_once(spark):
    pick = random.Random(9)
    texts = [pick.choice(["", " ", "\n"]) + pick.choice([" ", "\n\t"]).join(f"w{w}" for w in words_with_runs(pick)) for _ in range(120)]
    # The end of one text and the start of the next would make a run together.
    texts += ["x y a a a", "a a a b", "Ab ab " * 3, "Ab ab " * 5, "é 日 " * 30_000, None, "", " \n", texts[3]]
    rows = [*enumerate(texts), (None, "go go go go go go")]
    found = {r.doc_id: r for r in periodic_runs(frame(spark, rows)).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        row, words = found[doc_id], re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 60_000, 2)] if len(words) == 60_000 else all_runs(words)
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert row.n_words == len(words) and [tuple(run) for run in row.runs] == runs
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_no_documents(spark):
    assert periodic_runs(frame(spark, [])).count() == 0
