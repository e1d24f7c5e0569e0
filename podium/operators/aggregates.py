"""Grouped and whole-table aggregations.

All of them are plain ``groupBy``/``agg`` plans, so Spark runs a partial
aggregate inside every map task and shuffles at most one row per group and
task. A key that holds a third of the rows therefore costs no more in the
shuffle than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.formatting import percentage


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Row count per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def drop_empty_aggregate(df: DataFrame, column: str) -> DataFrame:
    """Turn the one NULL row of a whole-table aggregate over nothing into no row."""
    return df.where(F.col(column).isNotNull())


def global_min(df: DataFrame, column: Column | str, name: str) -> DataFrame:
    """Whole-table minimum; no row when there are no values."""
    return drop_empty_aggregate(df.agg(F.min(_col(column)).alias(name)), name)


def global_max(df: DataFrame, column: Column | str, name: str) -> DataFrame:
    """Whole-table maximum of a number or a date; no row when there are no values."""
    return drop_empty_aggregate(df.agg(F.max(_col(column)).alias(name)), name)


def global_mean(df: DataFrame, column: Column | str, name: str) -> DataFrame:
    """Whole-table arithmetic mean; no row when there are no values."""
    return drop_empty_aggregate(df.agg(F.avg(_col(column)).alias(name)), name)


def gender_counts(gender: Column | str) -> list[Column]:
    """``men`` and ``women`` counts of a column already read as ``male``/``female``/null."""
    g = _col(gender)
    return [
        F.count_if(g == "male").alias("men"),
        F.count_if(g == "female").alias("women"),
    ]


def category_share(
    df: DataFrame,
    keys: Sequence[str],
    category: Column | str,
    target: str,
    categories: Sequence[str],
    name: str,
) -> DataFrame:
    """Share of ``target`` among the recognised ``categories`` per group, in percent.

    Groups with no recognised value are kept with a null share. The result
    carries ``part`` and ``total`` counts so a label can be built exactly.
    """
    c = _col(category)
    return (
        df.groupBy(*keys)
        .agg(
            F.count_if(c == target).alias("part"),
            F.count_if(c.isin(*categories)).alias("total"),
        )
        .withColumn(name, percentage("part", "total"))
    )
