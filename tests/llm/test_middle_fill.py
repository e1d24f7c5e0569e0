"""Fill-in-the-middle examples: cuts against plain slicing, and exact round trips."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from podium.llm.middle_fill import UnitIndex, fill_in_middle, original_text, unit_widths

SCHEMA = "doc_id long, text string, n string, form int, output string"


def frame(spark, rows):
    """Documents with extra columns whose names the operator also uses inside."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], SCHEMA)


def test_index_finds_every_rank():
    pick = random.Random(3)
    for size in (0, 1, 7, 8, 9, 64, 65, 700):
        widths = [pick.randint(1, 9) for _ in range(size)]
        index = UnitIndex(np.array(widths, np.int64))
        assert [index.code_points_before(rank) for rank in range(size + 1)] == [sum(widths[:rank]) for rank in range(size + 1)]


@pytest.mark.parametrize("text", ["", "  one two\nthree ", "one", "...", "日本 é ü"])
def test_units_cover_the_text(text):
    widths = unit_widths(text, re.compile(r"\w+"))
    assert sum(widths) == len(text)
    assert len(unit_widths(text, None)) == len(text)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    prose = lambda n: "".join(pick.choice("ab é日\n<P>SM😀") for _ in range(n))
    rows = [(i, prose(pick.choice([1, 2, 5, 40, 400]))) for i in range(300)]
    return rows + [(300, None), (301, ""), (302, "a <M> b"), (303, "long é " * 50_000), (304, rows[5][1]), (None, "no id at all")]


@pytest.mark.parametrize("unit", [None, r"\S+"])
def test_texts_come_back_and_cuts_fall_between_units(spark, texts, unit):
    made = fill_in_middle(frame(spark, texts), plain_percent=10, suffix_first_percent=50, unit=unit)
    found = {r.doc_id: r for r in made.withColumn("restored", original_text()).collect()}
    assert len(found) == len(texts)
    forms = {"psm": 0, "spm": 0, "plain": 0}
    for doc_id, text in texts:
        row, text = found[doc_id], text or ""
        assert row.restored == text
        forms[row.form] += 1
        if row.form == "plain":
            assert row.output == text and row.prefix_chars is None
            continue
        a, b = row.prefix_chars, row.prefix_chars + row.middle_chars
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        assert row.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if row.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
        starts = {m.start() for m in re.finditer(unit, text)} | {0, len(text)} if unit else range(len(text) + 1)
        assert a in starts and b in starts
    assert forms["psm"] > 60 and forms["spm"] > 60 and 10 < forms["plain"] < 120
    assert found[302].form == found[300].form == "plain"


def test_shares_of_forms_and_repeated_rows(spark):
    rows = [(i, "some text to be cut") for i in range(2000)]
    counts = dict(fill_in_middle(frame(spark, rows)).groupBy("form").count().collect())
    assert counts["plain"] == pytest.approx(200, abs=60) and counts["spm"] == pytest.approx(360, abs=80)
    twice = fill_in_middle(frame(spark, [(7, "repeated row")] * 2)).collect()
    assert len(twice) == 2 and twice[0] == twice[1]
    assert fill_in_middle(frame(spark, [])).count() == 0
