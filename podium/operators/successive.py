"""Runs of equal values among the successive rows of a key.

A window over all rows of a key would put a key that holds a third of a table
into one task. Here a window spans one key and one hour; what carries over from
hour to hour is a single row each, and only those rows are put in order for the
whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_runs(rows: DataFrame, key: str, at: str, tie: str, value: str, others: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``run``, counted from 1 within a key, and ``opens``, true on the first row of each run.

    A key's rows are taken in order of the timestamp ``at`` and then ``tie``, which must be unique within
    a key and time. Successive rows with an equal ``value`` (character for character, null equal to null) are one run.
    Rows without a key or time are left out.

    The rows are needed twice, for themselves and for what carries over. With the names of their remaining
    columns in ``others``, which then order rows of equal ``tie``, both need the same columns, and Spark reads and
    shuffles the rows once.
    """
    rows = rows.withColumn("_hour", F.floor(F.unix_seconds(at) / 3600))
    # The join below drops these rows anyway; dropped here, they are missing from both of its sides.
    rows = rows.where(F.col(key).isNotNull() & F.col("_hour").isNotNull())
    within = Window.partitionBy(key, "_hour").orderBy(at, tie, *others)
    place = F.row_number().over(within)
    differs = ~F.equal_null(F.lag(value).over(within), F.col(value))
    rows = rows.select("*", (place == 1).alias("_heads"), (differs & (place > 1)).alias("_differs"))
    order = F.struct(at, tie, *others)
    hours = rows.groupBy(key, "_hour").agg(
        F.min_by(F.struct(value), order).alias("_first"),
        F.max_by(F.struct(value), order).alias("_last"),
        F.count_if("_differs").alias("_inside"),
    )
    by_hour = Window.partitionBy(key).orderBy("_hour")
    # The values are in structs, so a missing earlier hour differs from one that ended with null.
    hours = hours.withColumn("_goes_on", F.equal_null(F.lag("_last").over(by_hour), F.col("_first")))
    opened = F.sum(F.col("_inside") + F.when(F.col("_goes_on"), 0).otherwise(1)).over(by_hour)
    hours = hours.select(F.col(key).alias("_key"), F.col("_hour").alias("_of"), "_goes_on", (opened - F.col("_inside")).alias("_base"))
    joined = rows.join(hours, (F.col(key) == F.col("_key")) & (F.col("_hour") == F.col("_of")))
    running = F.sum(F.col("_differs").cast("long")).over(within)
    numbered = joined.select(
        "*", (F.col("_base") + running).alias("run"), (F.col("_differs") | (F.col("_heads") & ~F.col("_goes_on"))).alias("opens")
    )
    return numbered.drop("_hour", "_heads", "_differs", "_key", "_of", "_goes_on", "_base")
