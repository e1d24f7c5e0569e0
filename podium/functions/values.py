"""Parsing and arithmetic on roster values: numbers, dates, ages and BMI."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.functions.text import trim_spaces

# Opening day of the 2024 games: the default day on which ages are taken.
GAMES_OPENING_DAY = "2024-07-26"

# A roster number: optional sign, digits with at most one decimal point, no
# letters and no exponent, so ``1e2``, ``NaN``, ``72kg`` and ``-`` are rejected.
NUMERIC_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"

# A birth date exactly as ``yyyy-MM-dd``.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Text to double, or null unless the trimmed text is a plain decimal number.

    A bare ``try_cast`` is too lenient (it takes ``1e2``, ``NaN`` and
    ``180f``), so the pattern guards it.
    """
    v = trim_spaces(_col(c))
    return F.when(v.rlike(NUMERIC_PATTERN), v.try_cast("double"))


def positive_number(c: Column | str) -> Column:
    """A parsed number above zero, else null (zero means "not measured")."""
    v = parse_number(c)
    return F.when(v > 0, v)


def parse_date(c: Column | str) -> Column:
    """Text to date when it is exactly ``yyyy-MM-dd`` and a real calendar day."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def utc_day(at: Column | str) -> Column:
    """The day of a timestamp in UTC, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(at)) / 86400).cast("int"))


def as_of_date(as_of: str | dt.date | None) -> Column:
    """A date literal for ``as_of``; today's date when it is None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, dt.date):
        as_of = as_of.isoformat()
    return F.lit(dt.date.fromisoformat(str(as_of)))


def _ymd(d: Column) -> Column:
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def age_years(birth: Column | str, as_of: str | dt.date | None = GAMES_OPENING_DAY) -> Column:
    """Completed calendar years from ``birth`` to ``as_of``, truncated toward zero.

    Comparing ``year*10000 + month*100 + day`` numbers gives the exact
    birthday rule: a birthday on ``as_of`` counts, and someone born on
    29 February turns a year older on 1 March in other years.
    """
    diff = _ymd(as_of_date(as_of)) - _ymd(_col(birth))
    return (diff / 10000).cast("long")


def bmi(height_cm: Column | str, weight_kg: Column | str) -> Column:
    """Body-mass index: weight over height in metres squared."""
    h = _col(height_cm) / 100.0
    return F.try_divide(_col(weight_kg), h * h)


def bmi_category(b: Column | str) -> Column:
    """``under`` below 18.5, ``normal`` below 25, ``over`` below 30, else ``obese``."""
    b = _col(b)
    return (
        F.when(b < 18.5, "under")
        .when(b < 25.0, "normal")
        .when(b < 30.0, "over")
        .when(b >= 30.0, "obese")
    )
