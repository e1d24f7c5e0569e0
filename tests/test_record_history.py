"""Histories of roster lines: hand-worked versions, and upkeep with late lines against a history built anew."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from podium.operators.successive import number_runs
from podium.plans import record_history as plans
from podium.plans.record_history import COLUMNS, record_history, update_history
from podium.sources.tables import ROSTER_LINES_SCHEMA, read_table

START = dt.datetime(2024, 7, 1)


def minutes(n):
    return START + dt.timedelta(minutes=n)


def lines(spark, rows):
    """Roster lines made up for the test from (line_id, minute, text)."""
    return spark.createDataFrame([(i, "incoming/BRA/a.csv", 1, text, minutes(at)) for i, at, text in rows], ROSTER_LINES_SCHEMA)


def history(df):
    return sorted(tuple(r) for r in df.select(*COLUMNS).collect())


def test_versions_by_hand(spark):
    rows = [
        (1, 0, "7,ANA"), (2, 5, "7,ANA\r"), (3, 200, "7,ANA B"), (4, 200, "7,ANA"), (5, 90, "7,ANA"),
        (6, 1, "8,LEO"), (7, 0, "code,name"), (8, 0, ",,"), (9, 0, "99999999999999999999,BIG"), (10, 2, '"8",LEO'),
    ]
    assert history(record_history(lines(spark, rows))) == [
        (7, 1, "7,ANA", minutes(0), minutes(200), 3),
        (7, 2, "7,ANA B", minutes(200), minutes(200), 1),
        (7, 3, "7,ANA", minutes(200), None, 1),
        (8, 1, "8,LEO", minutes(1), minutes(2), 1),
        (8, 2, '"8",LEO', minutes(2), None, 1),
    ]
    assert history(record_history(lines(spark, []))) == []


@pytest.mark.parametrize("busy", [0, 20, 1000])
def test_busy_codes_have_the_same_versions(spark, monkeypatch, busy):
    pick = random.Random(5)
    texts = [(f"{pick.choice('1112345')},{pick.choice('AB')}", pick.randrange(3000)) for _ in range(150)]
    want = []
    for code in "12345":
        own = sorted((at, i, text) for i, (text, at) in enumerate(texts) if text[0] == code)
        heads = [n for n, (_, _, text) in enumerate(own) if n == 0 or own[n - 1][2] != text]
        for version, (n, end) in enumerate(zip(heads, [*heads[1:], len(own)]), 1):
            until = minutes(own[end][0]) if end < len(own) else None
            want.append((int(code), version, own[n][2], minutes(own[n][0]), until, end - n))
    monkeypatch.setattr(plans, "BUSY_CODE", busy)
    assert history(record_history(lines(spark, [(i, at, text) for i, (text, at) in enumerate(texts)]))) == want


@pytest.mark.parametrize("busy", [0, 1000])
def test_lines_without_a_load_time_have_no_version(spark, monkeypatch, busy):
    monkeypatch.setattr(plans, "BUSY_CODE", busy)
    timed = lines(spark, [(1, 0, "7,ANA"), (2, 5, "7,ANA B")])
    timeless = lines(spark, [(3, 0, "7,ANA C"), (4, 0, "8,LEO")]).withColumn("loaded_at", F.lit(None).cast("timestamp"))
    assert history(record_history(timed.unionByName(timeless))) == [
        (7, 1, "7,ANA", minutes(0), minutes(5), 1), (7, 2, "7,ANA B", minutes(5), None, 1),
    ]


def test_lines_are_shuffled_once(spark):
    found = record_history(lines(spark, [(i, i, f"{i % 7},ANA") for i in range(50)])).select(*COLUMNS)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan


def test_runs_of_one_busy_key(spark):
    pick = random.Random(2)
    rows = [(pick.choice(["a", "b"]), minutes(pick.randrange(3000)), i, pick.choice(["x", "x", "y", None])) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, at timestamp, id long, v string")
    found = {r.id: (r.run, r.opens) for r in number_runs(df, "k", "at", "id", "v").collect()}
    want = {}
    for key in "ab":
        run, before = 0, object()
        for _, _, i, v in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2])):
            opens = v != before
            run, before = run + opens, v
            want[i] = (run, opens)
    assert found == want


@pytest.mark.parametrize("seed", range(4))
def test_upkeep_equals_a_new_history(spark, seed):
    pick = random.Random(seed)
    rows = [(i, pick.randrange(400), f"{pick.randrange(12)},{pick.choice('AB')}") for i in range(150)]
    pick.shuffle(rows)
    old, new = lines(spark, rows[:100]), lines(spark, rows[100:])
    updated = update_history(record_history(old), new, lines(spark, rows))
    again = record_history(lines(spark, rows))
    assert sorted(map(tuple, updated.select(*again.columns).collect())) == sorted(map(tuple, again.collect()))


def test_written_history_kept_up_to_date(spark, odd_dir, tmp_path):
    table = read_table(spark, odd_dir, "roster_lines")
    late = F.crc32(F.col("line_id").cast("string")) % 5 == 0
    record_history(table.where(~late)).write.parquet(str(tmp_path / "history"))
    updated = update_history(spark.read.parquet(str(tmp_path / "history")), table.where(late), table)
    assert history(updated) == history(record_history(table))
