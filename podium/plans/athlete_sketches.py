"""How many different athletes each delegation delivered in any period, without reading roster lines again.

One sketch is saved for each delegation and delivery day. Sketches can be joined
without counting anybody twice, so those of a period's days answer for the period,
and newly loaded lines are added to the saved ones; adding a line again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.values import utc_day
from podium.plans.quality import coded_lines

# Logarithm of a sketch's size. The standard error is about 0.8 %; small numbers are practically exact.
SKETCH_SIZE = 14
DAYS = 28


def daily_sketches(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``delegation_code``, ``day`` and a ``sketch`` of the athlete codes in the files delivered then.

    Lines are reduced to one sketch per file before files are looked up; lines of unannounced files are left out.
    """
    per_file = coded_lines(lines).groupBy("file_name").agg(F.hll_sketch_agg("code", F.lit(SKETCH_SIZE)).alias("sketch"))
    delivered = files.select("file_name", "delegation_code", utc_day("delivered_at").alias("day"))
    return _joined(per_file.join(delivered, "file_name"), "delegation_code", "day")


def _joined(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"))


def add_lines(saved: DataFrame, new_lines: DataFrame, files: DataFrame) -> DataFrame:
    """The ``saved`` sketches with newly loaded lines added."""
    return _joined(saved.unionByName(daily_sketches(new_lines, files)), "delegation_code", "day")


def distinct_athletes(sketches: DataFrame, days: int = DAYS) -> DataFrame:
    """Estimated number of different athletes per delegation in the ``days`` days up to each ``last_day``.

    Last days run from the first day with a sketch to the last one. The work depends on the
    number of delegations and days, not on that of lines.
    """
    last = sketches.agg(F.max("day").alias("end"))
    until = F.least(F.date_add("day", days - 1), "end")
    spread = sketches.join(F.broadcast(last)).select("delegation_code", "sketch", F.explode(F.sequence("day", until)).alias("last_day"))
    found = _joined(spread, "last_day", "delegation_code")
    return found.select("last_day", "delegation_code", F.hll_sketch_estimate("sketch").alias("athletes"))
