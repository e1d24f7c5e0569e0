"""Nightly loads: an account by hand, equal results night by night and at once, and loads that stop halfway."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from podium.plans import nightly_load
from podium.plans.nightly_load import (
    check_lines,
    count_lines,
    current_roster,
    folders_in_use,
    load_night,
    loaded_files,
    quarantined_lines,
)
from podium.sources.tables import ROSTER_LINES_SCHEMA, table_path

A, B = "incoming/BRA/a.csv", "incoming/BRA/b.csv"


def line(code, name="ANA", weight="60"):
    """A complete roster line made up for the test."""
    return f"{code},{name},A,A,Female,Athlete,BRA,Brazil,Brazil,Brazil,Brazil,BRA,170,{weight},['Judo'],['E'],2000-01-02"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def day(n, hour=1):
    return dt.datetime(2024, 7, n, hour)


@pytest.fixture()
def source(spark, scratch):
    found = [
        (1, A, 1, "code,name", day(1)), (2, A, 2, line(7), day(1)), (3, A, 3, line("007"), day(1)), (4, A, 4, ",,", day(1)),
        (5, B, 1, line(7) + "\r", day(2)), (6, B, 2, line(8), day(2)), (7, B, 3, line(8, weight="60kg"), day(2)),
        (8, A, 2, line(7), day(3)), (9, B, 2, line(8), day(3)), (10, B, 4, line("9" * 30), day(3)),
    ]
    path = os.path.join(scratch, "lines")
    spark.createDataFrame(found, ROSTER_LINES_SCHEMA).write.parquet(path)
    return path


# Line 3 spells the code with zeros, so it and line 5 change the athlete's text; line 8 repeats line 5.
COUNTED = [(A, 5, 1, 1, 1, 1, 1), (B, 5, 0, 1, 2, 1, 1)]


def test_every_line_is_counted(spark, source, scratch):
    work = os.path.join(scratch, "work")
    assert load_night(spark, source, work) and not load_night(spark, source, work)
    assert rows(loaded_files(spark, work)) == COUNTED
    assert rows(quarantined_lines(spark, work)) == [(4, A, 4, "blank"), (7, B, 3, "bad_weight")]
    assert rows(current_roster(spark, work).select("code", "line_id")) == [("7", 8), ("8", 9), ("9" * 30, 10)]


def test_counting_reads_accepted_lines_once(spark, source, scratch):
    checked = os.path.join(scratch, "checked")
    check_lines(spark.read.parquet(source)).write.partitionBy("sort").parquet(checked)
    counts = count_lines(spark.read.parquet(checked), None)
    assert rows(counts.select("file_name", *nightly_load.COUNTS)) == [(name, *counted) for name, _, *counted in COUNTED]
    counts.collect()
    scans = [x for x in counts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines() if "FileScan" in x]
    assert len(scans) == 2 and sum("NOT (sort" in x for x in scans) == 1


def test_lines_without_a_load_time_are_left_out(spark, source, scratch):
    work, path = os.path.join(scratch, "work"), os.path.join(scratch, "timeless")
    timeless = spark.createDataFrame([(11, A, 9, line(9), None)], ROSTER_LINES_SCHEMA)
    timeless.write.parquet(path)
    assert not load_night(spark, path, work)
    spark.read.parquet(source).unionByName(timeless).write.mode("append").parquet(path)
    assert load_night(spark, path, work) and not load_night(spark, path, work)
    assert rows(loaded_files(spark, work)) == COUNTED


def test_a_stopped_load_changes_nothing(spark, source, scratch, monkeypatch):
    work = os.path.join(scratch, "work")
    load_night(spark, source, work, until=day(2, 0))
    before, places = rows(loaded_files(spark, work)), folders_in_use(spark, work)
    with monkeypatch.context() as broken:
        broken.setattr(nightly_load, "run_roster_jobs", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_night(spark, source, work, until=day(3, 0))
    assert rows(loaded_files(spark, work)) == before and folders_in_use(spark, work) == places
    for night in (3, 4, 5):
        load_night(spark, source, work, until=day(night, 0))
    assert rows(loaded_files(spark, work)) == COUNTED
    assert current_roster(spark, work).count() == 3


def test_reports_follow_the_day_and_the_lines(spark, source, scratch):
    work = os.path.join(scratch, "work")
    mean_age = lambda: spark.read.text(os.path.join(nightly_load.latest_entry(spark, work)[1]["reports"], "mean_age")).first()[0]
    load_night(spark, source, work, as_of="2024-07-26")
    assert mean_age().endswith("24.0")
    assert load_night(spark, source, work, as_of="2030-07-26")
    assert mean_age().endswith("30.0") and rows(loaded_files(spark, work)) == COUNTED


def test_night_by_night_equals_all_at_once(spark, sf0001, scratch):
    lines, nightly, once = table_path(sf0001, "roster_lines"), os.path.join(scratch, "a"), os.path.join(scratch, "b")
    for night in (dt.datetime(2024, 6, 20), dt.datetime(2024, 7, 15), None):
        load_night(spark, lines, nightly, until=night)
    load_night(spark, lines, once)
    assert rows(loaded_files(spark, nightly)) == rows(loaded_files(spark, once))
    columns = ["code", "line_id", "file_name", "loaded_at", "line"]
    assert rows(current_roster(spark, nightly).select(columns)) == rows(current_roster(spark, once).select(columns))
    assert rows(quarantined_lines(spark, nightly)) == rows(quarantined_lines(spark, once))
