"""Naming the fields of cut lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_fields(df: DataFrame, positions: Mapping[str, int], fields: str = "fields") -> DataFrame:
    """``df`` plus named columns for 0-based field positions; ``''`` where a line is too short."""
    f = F.col(fields)
    named = [F.coalesce(F.get(f, F.lit(i)), F.lit("")).alias(name) for name, i in positions.items()]
    return df.select("*", *named)


def project_last_field(df: DataFrame, name: str, fields: str = "fields") -> DataFrame:
    """``df`` with its last field as ``name`` when a line has at least two fields, else ``''``."""
    f = F.col(fields)
    last = F.when(F.size(f) > 1, F.get(f, F.size(f) - 1)).otherwise(F.lit(""))
    return df.withColumn(name, last)
