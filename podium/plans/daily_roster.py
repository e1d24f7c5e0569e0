"""Each delegation's roster as it stood at the end of every day.

The roster of a day isn't worked out from all lines before it. An athlete's new line
changes the counts on its own day only: it adds to its delegation and takes away
what the line before it had added. Adding these changes up from day to day gives every day's roster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.text import trim_spaces
from podium.functions.values import positive_number, utc_day
from podium.plans.quality import classify_lines
from podium.sources.roster_lines import POSITION, csv_value

_SUMS = ("athletes", "measured", "heights", "height_sum", "height_rest")


def standing_lines(lines: DataFrame) -> DataFrame:
    """Per athlete code and day with loads, what the latest acceptable line of that day says."""
    read = lambda name: csv_value("fields", POSITION[name])
    rows = classify_lines(lines, "loaded_at").where("reason is null").select(
        read("code").try_cast("long").alias("code"), "loaded_at", "line_id",
        F.struct(
            trim_spaces(read("country_code")).alias("delegation"),
            positive_number(read("height")).alias("height"),
            positive_number(read("weight")).alias("weight"),
        ).alias("line"),
    )
    latest = F.max_by("line", F.struct("loaded_at", "line_id")).alias("line")
    return rows.where("code is not null").groupBy("code", utc_day("loaded_at").alias("day")).agg(latest)


def _counted(line: str, sign: int) -> Column:
    """What a line adds to its delegation's sums, or takes away.

    Heights are added up as exact decimals, so that taking one away leaves no trace; what a decimal can't hold is kept apart.
    """
    height, weight = F.col(f"{line}.height"), F.col(f"{line}.weight")
    exact = F.coalesce(height.try_cast("decimal(28,10)"), F.lit(0).cast("decimal(28,10)"))
    number = lambda condition: condition.cast("long") * sign
    return F.struct(
        F.col(f"{line}.delegation").alias("delegation"), F.lit(sign).cast("long").alias("athletes"),
        number(height.isNotNull() & weight.isNotNull()).alias("measured"), number(height.isNotNull()).alias("heights"),
        (exact * sign).cast("decimal(28,10)").alias("height_sum"),
        (F.coalesce(height - exact.cast("double"), F.lit(0.0)) * sign).alias("height_rest"),
    )


def _result(day: Column) -> list[Column]:
    total = F.col("height_sum").cast("double") + F.col("height_rest")
    return [day, F.col("delegation"), F.col("athletes"), F.col("measured"), F.try_divide(total, F.col("heights")).alias("mean_height")]


def roster_on_each_day(lines: DataFrame) -> DataFrame:
    """Athletes, measured athletes and mean height per delegation at the end of each day from the first load to the last.

    An athlete has at most one row a day here, so none is too much for one task, and the running sums are over
    one row for each delegation and day.
    """
    standing = standing_lines(lines)
    changed = standing.withColumn("before", F.lag("line").over(Window.partitionBy("code").orderBy("day")))
    both = F.filter(F.array(_counted("line", 1), _counted("before", -1)), lambda part: (part["athletes"] > 0) | F.col("before").isNotNull())
    changes = changed.select("day", F.inline(both)).groupBy("delegation", "day").agg(*[F.sum(c).alias(c) for c in _SUMS])
    along = Window.partitionBy("delegation").orderBy("day")
    last = standing.agg(F.max("day").alias("last"))
    held = changes.select("delegation", "day", F.lead("day").over(along).alias("next"), *[F.sum(c).over(along).alias(c) for c in _SUMS])
    held = held.where("athletes > 0").join(F.broadcast(last))
    until = F.coalesce(F.date_sub("next", 1), "last")
    return held.select("*", F.explode(F.sequence("day", until)).alias("of")).select(*_result(F.col("of").alias("day")))


def roster_on_day(lines: DataFrame, day: dt.date) -> DataFrame:
    """The same for a single day, from the lines loaded by its end."""
    loaded = lines.where(utc_day("loaded_at") <= F.lit(day))
    latest = standing_lines(loaded).groupBy("code").agg(F.max_by("line", "day").alias("line"))
    sums = latest.select(F.inline(F.array(_counted("line", 1)))).groupBy("delegation").agg(*[F.sum(c).alias(c) for c in _SUMS])
    return sums.select(*_result(F.lit(day).alias("day")))
