"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from podium.functions.formatting import float_text, format_share
from podium.functions.values import age_years, parse_date, parse_number
from podium.sources.roster_lines import csv_fields, has_closed_quotes, split_fields

NUMBER = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)")


def py_number(text):
    t = text.strip(" ")
    return float(t) if NUMBER.fullmatch(t) else None


def py_split(text):
    fields = text.rstrip(",").split(",")
    return fields


def py_age(birth, as_of):
    years = as_of.year - birth.year - ((as_of.month, as_of.day) < (birth.month, birth.day))
    if years < 0:
        # Completed years truncate toward zero for births after the as-of day.
        years = -(birth.year - as_of.year - ((birth.month, birth.day) < (as_of.month, as_of.day)))
    return years


def py_share(part, total, label):
    if total == 0:
        return "No athletes"
    exact = Fraction(100 * part, total)
    hundredths = int(exact * 100 + Fraction(1, 2))
    return f"{label}: {hundredths // 100}.{hundredths % 100:02d}%"


def run(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr("v")).collect()]


NUMBER_TEXT = st.one_of(
    st.from_regex(r"\A *[+-]?[0-9]{0,4}\.?[0-9]{0,3} *\Z"),
    st.sampled_from(["1e2", "NaN", "Infinity", "180f", "-", "1.2.3", "72kg", "", " ", "0x1A", "+.5", "5."]),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=40))
def test_number_rule(spark, values):
    assert run(spark, values, parse_number) == [py_number(v) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(min_value=1e-3, max_value=9e6, allow_nan=False), min_size=1, max_size=50))
def test_float_text_is_shortest(spark, values):
    want = []
    for v in values:
        s = np.format_float_positional(np.float32(v), unique=True)
        want.append(s + "0" if s.endswith(".") else s)
    assert run(spark, values, float_text, "v double") == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(0, 5000)), min_size=1, max_size=40))
def test_share_label_rounds_half_up(spark, pairs):
    rows = [(min(a, a + b), a + b) for a, b in pairs]
    df = spark.createDataFrame(rows, "part long, total long")
    got = [r[0] for r in df.select(format_share("part", "total", "Female")).collect()]
    assert got == [py_share(p, t, "Female") for p, t in rows]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.dates(dt.date(1900, 1, 1), dt.date(2030, 12, 31)), min_size=1, max_size=40),
       st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)))
def test_age_rule(spark, births, as_of):
    got = run(spark, [b.isoformat() for b in births], lambda c: age_years(parse_date(c), as_of))
    assert got == [py_age(b, as_of) for b in births]


@pytest.mark.parametrize("text", ["2001-02-30", "2001-2-3", "01/02/2001", "2001-02-03 ", "", "2001-02-03T00:00"])
def test_bad_dates(spark, text):
    assert run(spark, [text], parse_date) == [None]


LINE = st.lists(
    st.one_of(st.text(alphabet="ab ,\"", max_size=6), st.sampled_from(["", "x", '"q,r"', '"a""b"'])),
    max_size=8,
).map(lambda parts: ",".join(parts))


@settings(max_examples=40, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=30))
def test_plain_split(spark, lines):
    assert run(spark, lines, split_fields) == [py_split(t) for t in lines]


@settings(max_examples=40, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=30))
def test_csv_split_matches_lenient_csv_reader(spark, lines):
    got = run(spark, lines, csv_fields)
    closed = run(spark, lines, has_closed_quotes)
    for text, fields, ok in zip(lines, got, closed):
        # Fields always equal the lenient reader's; an empty line is one empty field.
        assert fields == (next(csv.reader([text])) or [""]), text
        try:
            next(csv.reader([text], strict=True))
            assert ok, text
        except csv.Error as err:
            # The strict reader names only the first problem of a line.
            if "unexpected end of data" in str(err):
                assert not ok, text


@settings(max_examples=30, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=30), st.integers(0, 5))
def test_single_field_matches_full_split(spark, lines, position):
    from podium.sources.roster_lines import csv_field_at

    df = spark.createDataFrame([(t,) for t in lines], "v string")
    got = df.select(csv_field_at("v", position), csv_fields("v")).collect()
    for one, every in got:
        assert one == (every[position] if position < len(every) else None)


def test_numeric_filter_and_category_match(spark):
    from podium.functions.text import match_category
    from podium.operators.filters import filter_numeric

    df = spark.createDataFrame([(" 181 ", "Male"), ("1e2", "MALE"), (None, "male "), ("72kg", None)], "height string, gender string")
    assert [r.height for r in filter_numeric(df, "height").collect()] == [" 181 "]
    assert df.where(match_category("gender", "male")).count() == 2
