"""Heights and weights far outside the usual range, and heights that were typed in metres.

The usual range comes from exact quartiles. There are only four groups to rank
(two measures, two genders), each of them huge, so none is sorted: values are
counted first by whole number, which tells in which whole number a quartile
lies and how many values come before it, and then one by one within that number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.text import gender_reading
from podium.functions.values import positive_number

GROUP = ("measure", "gender")
# How many times the distance between the quartiles a value may lie outside them.
REACH = 3


def exact_quartiles(values: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """One row per group with ``q1`` and ``q3``: the values at ranks ceil(n / 4) and ceil(3 n / 4), repeats counted.

    ``value`` must not be null. No task sees more than a group's different whole numbers, or the different
    values of one whole number.
    """
    counts = values.groupBy(*group, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    whole = counts.groupBy(*group, F.floor("_value").alias("_whole")).agg(F.sum("_n").alias("_n"))
    ordered = Window.partitionBy(*group).orderBy("_whole")
    whole = whole.select(
        *group, "_whole", (F.sum("_n").over(ordered) - F.col("_n")).alias("_before"), F.sum("_n").over(ordered).alias("_through"),
        F.sum("_n").over(Window.partitionBy(*group)).alias("_all"),
    )
    ranks = F.array(*[F.struct(F.lit(name).alias("_name"), F.expr(f"({k} * _all + 3) div 4").alias("_rank")) for name, k in (("q1", 1), ("q3", 3))])
    sought = whole.select("*", F.inline(ranks)).where("_rank > _before and _rank <= _through").drop("_through", "_all")
    inside = counts.withColumn("_whole", F.floor("_value")).join(sought, [*group, "_whole"])
    through = F.sum("_n").over(Window.partitionBy(*group, "_name").orderBy("_value")) + F.col("_before")
    reached = inside.select("*", through.alias("_through")).where("_through >= _rank")
    return reached.groupBy(*group).agg(*[F.min(F.when(F.col("_name") == name, F.col("_value"))).alias(name) for name in ("q1", "q3")])


def suspect_measures(athletes: DataFrame) -> DataFrame:
    """Heights and weights outside the usual range of the athlete's gender, with the range and the height in centimetres.

    The range reaches REACH times the distance between the quartiles beyond them. ``corrected`` is set only
    where a height, read as metres, falls into the range.
    """
    typed = [F.struct(F.lit(c).alias("measure"), positive_number(c).alias("value")) for c in ("height", "weight")]
    known = athletes.select("athlete_code", gender_reading("gender").alias("gender"), F.inline(F.array(*typed)))
    known = known.where("gender is not null and value is not null")
    spread = REACH * (F.col("q3") - F.col("q1"))
    limits = exact_quartiles(known, GROUP, "value").select(*GROUP, (F.col("q1") - spread).alias("low"), (F.col("q3") + spread).alias("high"))
    # At most four rows: two measures, two genders.
    judged = known.join(F.broadcast(limits), [*GROUP]).where("value < low or value > high")
    metres = 100 * F.col("value")
    fits = (F.col("measure") == "height") & metres.between(F.col("low"), F.col("high"))
    return judged.select("athlete_code", "measure", "gender", "value", "low", "high", F.when(fits, metres).alias("corrected"))
