"""Row filters that the roster reports compose."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.values import parse_number


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filter_min_fields(df: DataFrame, n: int, fields: str = "fields") -> DataFrame:
    """Drop lines with fewer than ``n`` fields."""
    return df.where(F.size(F.col(fields)) >= n)


def filter_present(df: DataFrame, column: Column | str, placeholders: Sequence[str] = ()) -> DataFrame:
    """Drop null or empty values and placeholders such as ``0``."""
    c = _col(column)
    return df.where(c.isNotNull() & ~c.isin("", *placeholders))


def filter_numeric(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Keep rows where every listed text column holds a plain decimal number."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & parse_number(c).isNotNull()
    return df.where(cond)


def filter_range(
    df: DataFrame,
    columns: Sequence[Column | str],
    above: float | None = 0.0,
    below: float | None = None,
) -> DataFrame:
    """Keep rows with every listed measure strictly inside ``(above, below)``."""
    cond = F.lit(True)
    for c in columns:
        c = _col(c)
        if above is not None:
            cond = cond & (c > above)
        if below is not None:
            cond = cond & (c < below)
    return df.where(cond)
