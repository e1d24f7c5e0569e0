"""Overdue files and loading bursts: limits by hand, and equal results for any order of arrival and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from podium.sources.tables import ROSTER_FILES_SCHEMA, ROSTER_LINES_SCHEMA, read_table
from podium.streaming.load_watch import file_facts, load_bursts, load_facts, overdue_files, run_load_bursts, run_overdue_files

DAY = dt.datetime(2024, 7, 1)


def after(**time):
    return DAY + dt.timedelta(**time)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def loads(spark, found):
    """Roster lines made up for the test from (file name, load time)."""
    return spark.createDataFrame([(i, name, i, "1,x", at) for i, (name, at) in enumerate(found)], ROSTER_LINES_SCHEMA)


def test_a_file_is_overdue_after_exactly_the_hours_allowed(spark):
    files = [(name, "BRA", i, DAY, None, None, "utf-8", "x") for i, name in enumerate(["early", "at_limit", "late", "never", "mended"])]
    lines = [
        ("early", after(hours=-5)), ("at_limit", after(hours=24)), ("late", after(hours=24, microseconds=1)), ("late", after(hours=30)),
        ("mended", after(hours=40)), ("mended", after(hours=3)), ("unannounced", DAY),
    ]
    facts = file_facts(spark.createDataFrame(files, ROSTER_FILES_SCHEMA), loads(spark, lines))
    assert rows(overdue_files(facts)) == [("late", "BRA", DAY, after(hours=24, microseconds=1)), ("never", "BRA", DAY, None)]
    assert len(rows(overdue_files(facts, hours=2))) == 4


def test_a_burst_ends_with_a_pause_longer_than_allowed(spark):
    a, b = "incoming/BRA/a.csv", "incoming/BRA/b.csv"
    lines = [
        (a, after(minutes=0)), (b, after(minutes=30)), (a, after(minutes=60)), (a, after(minutes=60)),
        (a, after(minutes=90, microseconds=1)), ("other.csv", after(minutes=1)), ("incoming/", after(minutes=2)),
    ]
    assert rows(load_bursts(load_facts(loads(spark, lines)))) == [
        ("BRA", after(minutes=0), after(minutes=60), 4, 2),
        ("BRA", after(minutes=90, microseconds=1), after(minutes=90, microseconds=1), 1, 1),
        (None, after(minutes=1), after(minutes=2), 2, 2),
    ]


@pytest.fixture(scope="module")
def arrivals(spark, sf0001, tmp_path_factory):
    """Both tables in random order, each cut into Parquet files."""
    staged = {}
    for name, count in (("roster_lines", 4), ("roster_files", 3)):
        folder = str(tmp_path_factory.mktemp(name))
        read_table(spark, sf0001, name).orderBy(F.rand(3)).repartition(count).write.mode("overwrite").parquet(folder)
        staged[name] = sorted(os.path.join(folder, p) for p in os.listdir(folder) if p.endswith(".parquet"))
    return staged


@pytest.mark.parametrize("lines_first", [True, False])
def test_lists_grow_across_restarts_to_the_same_end(spark, sf0001, arrivals, tmp_path, lines_first):
    lines, files = read_table(spark, sf0001, "roster_lines"), read_table(spark, sf0001, "roster_files")
    folders = {name: tmp_path / name for name in arrivals}
    for folder in folders.values():
        folder.mkdir()
    order = ["roster_lines", "roster_files"] if lines_first else ["roster_files", "roster_lines"]
    for name in order:
        for part in arrivals[name]:
            os.link(part, folders[name] / os.path.basename(part))
        overdue = run_overdue_files(spark, str(folders["roster_files"]), str(folders["roster_lines"]), str(tmp_path / "overdue"), files_per_batch=2)
        bursts = run_load_bursts(spark, str(folders["roster_lines"]), str(tmp_path / "bursts"), files_per_batch=1)
    assert rows(overdue) == rows(overdue_files(file_facts(files, lines)))
    assert rows(bursts) == rows(load_bursts(load_facts(lines)))
    assert bursts.agg(F.sum("lines")).first()[0] == lines.count()
