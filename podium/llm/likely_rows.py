"""Setting aside rows that surely have no match, before their texts are shuffled.

The ids looked for are hashed to bits of a table of at most SLOTS rows, however
many ids there are, so it can always be broadcast. Rows whose bit is not set have
no match. The others still need an ordinary join: some hit a bit by chance, and the
more ids there are, the more do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 18


def _place(ids: Column) -> tuple[Column, Column]:
    """Slot and bit of each id."""
    code = F.xxhash64(ids.cast("long"))
    return F.pmod(code, F.lit(SLOTS)), F.pmod(F.shiftright(code, 32), F.lit(64)).cast("int")


def split_by_ids(rows: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``column`` may be among ``ids`` (its first column, bigint), and those where it is not.

    Both read ``rows`` anew. A null may land in either.
    """
    slot, bit = _place(F.col(ids.columns[0]))
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marks = F.broadcast(ids.select(slot.alias("slot"), mark.alias("mark")).groupBy("slot").agg(F.bit_or("mark").alias("marks")))
    slot, bit = _place(rows[column])
    hit = (marks["slot"] == slot) & (F.getbit(marks["marks"], bit) == 1)
    return rows.join(marks, hit, "left_semi"), rows.join(marks, hit, "left_anti")
