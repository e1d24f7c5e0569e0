"""Texts rearranged so that a model learns to fill in their middle.

Two cuts part a text into prefix, middle and suffix, and the middle moves to
the end. The cuts are given as ranks among the text's units (characters, or
whatever a pattern matches), while a text is cut by code points. An indexable
skip list leads from one to the other: each node of a lane knows how many
units and how many code points lie between it and the next, and a search goes
down the lanes adding up widths until it stands exactly at the rank.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.word_hashes import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Nodes of a lane for each node of the lane above.
FAN = 8


class UnitIndex:
    """A skip list over a text's units, given each one's width in code points."""

    def __init__(self, widths: np.ndarray) -> None:
        self.size = len(widths)
        units, points = np.ones(len(widths), np.uint8), widths
        self._lanes = [(units, points)]
        while len(units) > FAN:
            towers = np.arange(0, len(units), FAN)
            units, points = np.add.reduceat(units, towers, dtype=np.int64), np.add.reduceat(points, towers, dtype=np.int64)
            self._lanes.append((units, points))

    def code_points_before(self, rank: int) -> int:
        """Code points in the first ``rank`` units."""
        node = passed = 0
        for units, points in reversed(self._lanes):
            node *= FAN
            while node < len(units) and rank >= units[node]:
                rank -= int(units[node])
                passed += int(points[node])
                node += 1
        return passed


def unit_widths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """Code points of each unit. A unit reaches to where the next match starts, the first one back to the text's start."""
    if unit is None:
        return np.ones(len(text), np.uint8)
    starts = [m.start() for m in unit.finditer(text)]
    if not starts:
        return np.array([len(text)] if text else [], np.int64)
    return np.diff([0, *starts[1:], len(text)])


def _draws(seed: int, doc_id: object) -> list[int]:
    """Four numbers of 32 bits that depend on the seed and the id alone."""
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: str, draws: list[int], plain_percent: int, suffix_first_percent: int, unit: re.Pattern | None) -> tuple:
    """Number of units, form, code points of prefix and middle, and the text in that form."""
    index = UnitIndex(unit_widths(text, unit))
    marked = any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or draws[2] % 100 >= 100 - plain_percent:
        return index.size, "plain", None, None, text
    first, last = sorted(d % (index.size + 1) for d in draws[:2])
    a, b = index.code_points_before(first), index.code_points_before(last)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < suffix_first_percent:
        return index.size, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return index.size, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(
    docs: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1, unit: str | None = None
) -> DataFrame:
    """Each document as a fill-in-the-middle example: ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle), or ``plain`` for
    ``plain_percent`` of the texts, which stay as they are, as do empty ones and those that already
    hold a mark. ``unit`` is a pattern for what may not be cut, such as ``\\S+``; without it, texts are
    cut between any two characters. ``n`` counts the units. A null text reads as empty. Repeated rows
    each keep a row, with equal cuts, since these depend on the seed and the id alone.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    pattern = None if unit is None else re.compile(unit)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [
                rearrange(text or "", _draws(seed, doc_id), plain_percent, suffix_first_percent, pattern)
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
            ]
            n, form, prefix, middle, output = zip(*rows)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n": pa.array(n, pa.int64()),
                    "form": pa.array(form, pa.string()),
                    "prefix_chars": pa.array(prefix, pa.int64()),
                    "middle_chars": pa.array(middle, pa.int64()),
                    "output": pa.array(output, pa.string()),
                }
            )

    schema = f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select("doc_id", "text").mapInArrow(convert, schema)


def original_text(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The text that an example was made from, put together from its marks alone."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    before, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    psm = F.concat(F.substring_index(F.substring(before, len(PREFIX) + 1, 1 << 30), SUFFIX, 1), middle, F.substring_index(before, SUFFIX, -1))
    spm = F.concat(F.substring_index(before, PREFIX, -1), middle, F.substring_index(F.substring(before, len(SUFFIX) + 1, 1 << 30), PREFIX, 1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
