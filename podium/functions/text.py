"""Text cleaning expressions shared by the roster reports.

Every function maps a Column to a Column and uses only Spark's built-in
functions, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a Java-style trim() strips from both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

BYTE_ORDER_MARK = "﻿"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(c: Column | str) -> Column:
    """Remove every double quote, not only enclosing ones."""
    return F.translate(_col(c), '"', "")


def trim_text(c: Column | str) -> Column:
    """Strip characters up to U+0020 (spaces, tabs, control characters) from both ends.

    Spark's own ``trim`` removes only spaces, so tabs would survive it.
    """
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def trim_spaces(c: Column | str) -> Column:
    """Strip ASCII spaces from both ends."""
    return F.btrim(_col(c), F.lit(" "))


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return left by CRLF line ends."""
    c = _col(c)
    return F.when(c.endswith("\r"), F.left(c, F.length(c) - 1)).otherwise(c)


def strip_bom(c: Column | str) -> Column:
    """Remove one leading U+FEFF byte-order mark."""
    c = _col(c)
    return F.when(c.startswith(BYTE_ORDER_MARK), F.substring(c, 2, 1 << 30)).otherwise(c)


def is_blank_line(c: Column | str) -> Column:
    """True for a line that is empty or holds only commas."""
    return _col(c).rlike(r"\A,*\z")


def collapse_spaces(c: Column | str) -> Column:
    """Replace every inner run of white space with one space."""
    return F.regexp_replace(_col(c), r"\s+", " ")


def gender_reading(c: Column | str, trim: bool = True) -> Column:
    """Read a gender field as ``male``, ``female`` or null.

    Case is ignored. With ``trim`` the value is first stripped of characters
    up to U+0020, so `` Male`` and ``\\tFemale`` are recognised; without it
    they are not.
    """
    c = _col(c)
    v = F.lower(trim_text(c) if trim else c)
    return F.when(v.isin("male", "female"), v)


def clean_country(c: Column | str) -> Column:
    """Country as the snapshot reports key it: quotes removed, no trimming, case kept.

    Null, empty and the placeholder ``0`` become null so a plain
    ``isNotNull`` filter drops them.
    """
    v = strip_quotes(c)
    return F.when(~v.isin("", "0"), v)


def match_category(c: Column | str, value: str) -> Column:
    """Case-insensitive equality with ``value`` (no trimming)."""
    return F.lower(_col(c)) == value.lower()
