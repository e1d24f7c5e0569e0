"""Putting roster lines right whose senders don't quote commas inside fields.

Such a comma cuts a field in two and shifts all that follow. The line can still
be read, since several fields can't hold a comma and are known by their looks:
codes of three capital letters, numbers, lists in brackets. They hold the line in place,
and the pieces between them are shared out among the names there. A comma inside a name is mostly followed
by a space, while a field hardly ever starts with one, so the repairs with the fewest such fields count.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.text import BYTE_ORDER_MARK
from podium.sinks.text import guard_output
from podium.sources.roster_lines import HEADER_FIELD, POSITION, ROSTER_LAYOUT, line_text

WIDTH = len(ROSTER_LAYOUT)
# Fields between the fixed ones that may hold commas: names, and countries with nationalities.
_NAMES, _PLACES = 3, 4


def _is_country_code(piece: str) -> bool:
    return len(piece) == 3 and piece.isascii() and piece.isalpha() and piece.isupper()


def _share_out(spaced: list[bool], first: int, end: int, fields: int) -> tuple[int, int, list[int]]:
    """Ways to join the pieces from ``first`` up to ``end`` into ``fields``, with as few as can be starting with a space.

    Returns how many do, the number of ways, and where the fields start in one of them.
    """
    plain = [i for i in range(first + 1, end) if not spaced[i]]
    others = [i for i in range(first + 1, end) if spaced[i]]
    short = max(0, fields - 1 - len(plain))
    ways = comb(len(others), short) if short else comb(len(plain), fields - 1)
    return spaced[first] + short, ways, [first, *sorted(plain[: fields - 1] + others[:short])]


def repair_line(text: str) -> tuple[str, list[str] | None]:
    """``whole``, ``repaired``, ``ambiguous`` or ``none``, and the line's fields if there is one way to read it."""
    pieces = text.split(",")
    count = len(pieces)
    if count < WIDTH or not (pieces[0].isascii() and pieces[0].isdigit()) or not pieces[-2].endswith("]"):
        return "none", None
    spaced = [piece.startswith(" ") for piece in pieces]
    codes = [i for i in range(_NAMES + 3, count - 5) if _is_country_code(pieces[i])]
    lists = [i for i in range(1, count - 1) if pieces[i].startswith("[") and pieces[i - 1].endswith("]")]
    least, ways, starts = count, 0, []
    for last in codes:
        # The nationality's code is followed by height, weight and the first list.
        events = [i for i in lists if i > last + 3] if pieces[last + 3].startswith("[") else []
        for code in codes if events else []:
            if code + _PLACES >= last:
                break
            names, places = _share_out(spaced, 1, code - 2, _NAMES), _share_out(spaced, code + 1, last, _PLACES)
            single = [code - 2, code - 1, last + 1, last + 2, count - 1]
            cost = names[0] + places[0] + sum(spaced[i] for i in single)
            if cost < least:
                least, ways = cost, 0
                starts = [0, *names[2], code - 2, code - 1, code, *places[2], last, last + 1, last + 2, last + 3, events[0], count - 1]
            if cost == least:
                ways += names[1] * places[1] * len(events)
    if ways != 1:
        return ("ambiguous" if ways else "none"), None
    fields = [",".join(pieces[a:b]) for a, b in zip(starts, [*starts[1:], count])]
    return ("whole" if count == WIDTH else "repaired"), fields


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [repair_line(text) for text in batch["line"].to_pylist()]
        status, fields = ([row[k] for row in found] for k in (0, 1))
        yield pa.record_batch(
            {"line_id": batch["line_id"], "line": batch["line"], "status": pa.array(status, pa.string()), "fields": pa.array(fields, pa.list_(pa.string()))}
        )


def repair_lines(lines: DataFrame) -> DataFrame:
    """``line_id``, ``line``, ``status`` and ``fields`` of every line but headers; no character is lost or moved.

    ``fields`` has the WIDTH fields of a line that can be read in one way, else it is null.
    """
    texts = lines.select("line_id", line_text("line").alias("line")).where("line is not null")
    first = F.substring_index("line", ",", 1)
    rows = texts.where(~first.isin(HEADER_FIELD, BYTE_ORDER_MARK + HEADER_FIELD))
    return rows.mapInArrow(_repair, "line_id long, line string, status string, fields array<string>")


def named_fields(repaired: DataFrame, *names: str) -> DataFrame:
    """``line_id``, ``status`` and the fields called ``names``, untrimmed."""
    return repaired.select("line_id", "status", *[F.get("fields", F.lit(POSITION[name])).alias(name) for name in names])


def write_repaired(lines: DataFrame, source: str, good_out: str, aside_out: str) -> None:
    """Write readable lines as CSV text with commas quoted, and the others with their status as Parquet."""
    guard_output(good_out, source)
    guard_output(aside_out, source, good_out)
    repaired = repair_lines(lines)
    quoted = lambda f: F.when(f.rlike('[,"]'), F.concat(F.lit('"'), F.replace(f, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(f)
    good = repaired.where("fields is not null").select(F.array_join(F.transform("fields", quoted), ",").alias("line"))
    good.write.mode("overwrite").text(good_out)
    repaired.where("fields is null").select("line_id", "status", "line").write.mode("overwrite").parquet(aside_out)
