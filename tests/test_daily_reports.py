"""Rosters of single days, and athletes per period estimated from sketches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from podium.functions.values import utc_day
from podium.plans.athlete_sketches import add_lines, daily_sketches, distinct_athletes
from podium.plans.daily_roster import roster_on_day, roster_on_each_day
from podium.plans.quality import coded_lines
from podium.sources.tables import ROSTER_LINES_SCHEMA, read_table


def line(code, country, height, weight="60"):
    """A complete roster line made up for the test."""
    return f"{code},ANA,A,A,Female,Athlete,{country},C,C,C,C,BRA,{height},{weight},[],[],2000-01-02"


def test_roster_follows_moves_and_corrections(spark):
    at = lambda day, hour=0: dt.datetime(2024, 7, day, hour)
    found = [
        (line(1, "BRA", 170), at(1)), (line(2, "BRA", "0"), at(1, 23)), (line(1, " NOR ", "180.5", "NA"), at(2)),
        (line(1, "NOR", "180.5", ""), at(3)), (line(2, "", 160), at(5, 1)), (line(2, "BRA", 165), at(5)), ("code,x", at(9)),
    ]
    lines = spark.createDataFrame([(i, "f", i, text, when) for i, (text, when) in enumerate(found)], ROSTER_LINES_SCHEMA)
    day = lambda n: dt.date(2024, 7, n)
    assert sorted(map(tuple, roster_on_each_day(lines).collect())) == [
        (day(1), "BRA", 2, 1, 170.0), (day(2), "BRA", 2, 1, 170.0), (day(3), "BRA", 1, 0, None), (day(3), "NOR", 1, 0, 180.5),
        (day(4), "BRA", 1, 0, None), (day(4), "NOR", 1, 0, 180.5), (day(5), "", 1, 1, 160.0), (day(5), "NOR", 1, 0, 180.5),
    ]
    assert sorted(map(tuple, roster_on_day(lines, day(4)).collect())) == [(day(4), "BRA", 1, 0, None), (day(4), "NOR", 1, 0, 180.5)]
    assert roster_on_each_day(lines.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return read_table(spark, sf001, "roster_lines"), read_table(spark, sf001, "roster_files")


@pytest.mark.parametrize("days", [1, 28])
def test_estimates_are_close_and_survive_late_lines(spark, tables, tmp_path, days):
    lines, files = tables
    late = F.col("line_id") % 3 == 0
    daily_sketches(lines.where(~late), files).write.parquet(str(tmp_path / "saved"))
    # Lines of both loads are added again, which must not change anything.
    sketches = add_lines(spark.read.parquet(str(tmp_path / "saved")), lines.where(late | (F.col("line_id") % 5 == 0)), files)
    found = {(r.last_day, r.delegation_code): r.athletes for r in distinct_athletes(sketches, days).collect()}
    seen = coded_lines(lines).join(files.select("file_name", "delegation_code", utc_day("delivered_at").alias("day")), "file_name")
    rows = seen.select("code", "delegation_code", "day").distinct().collect()
    end, exact = max(r.day for r in rows), {}
    for r in rows:
        for k in range(days):
            if r.day + dt.timedelta(k) <= end:
                exact.setdefault((r.day + dt.timedelta(k), r.delegation_code), set()).add(r.code)
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - len(codes)) <= max(1, 0.05 * len(codes)) for k, codes in exact.items())
