"""Streaming reports end equal to their batch counterparts, across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from podium.plans import quality
from podium.plans import roster_jobs as rj
from podium.sources.tables import read_table
from podium.streaming.roster_stream import STREAMS, run_stream_report

AS_OF = "2024-07-26"


@pytest.fixture(scope="module")
def table(spark, sf001):
    return read_table(spark, sf001, "roster_lines")


@pytest.fixture(scope="module")
def shuffled_files(spark, table, tmp_path_factory):
    """The roster lines in random order, cut into six Parquet files."""
    folder = str(tmp_path_factory.mktemp("arrivals"))
    table.orderBy(F.rand(7)).repartition(6).write.mode("overwrite").parquet(folder)
    return folder


def _rows(df, cols=None):
    if cols:
        df = df.select(*cols)
    return sorted(tuple(r) for r in df.collect())


def _expected(name, table):
    if name == "athletes_per_country_stream":
        return rj.athletes_per_country(table)
    if name == "tallest_by_country_stream":
        return rj.tallest_by_country(table)
    if name == "mean_bmi_stream":
        return rj.athlete_bmi(table).agg(F.count("*").alias("lines"), F.avg("bmi").alias("mean_bmi"))
    if name == "current_roster_stream":
        return quality.latest_athlete_lines(table)
    if name == "hourly_load_counts_stream":
        delegation = F.regexp_extract("file_name", r"incoming/([^/]*)/", 1)
        return table.groupBy(
            F.timestamp_seconds(F.floor(F.unix_seconds("loaded_at") / 3600) * 3600).alias("hour_start"),
            F.when(F.col("file_name").rlike(r"incoming/[^/]*/"), delegation).alias("delegation"),
        ).agg(F.count("*").alias("lines"))
    raise KeyError(name)


def _close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float):
                assert u == pytest.approx(v, rel=1e-9)
            else:
                assert u == v


@pytest.mark.parametrize("name", [n for n in STREAMS if n != "lines_per_file_stream"])
def test_stream_matches_batch(spark, table, shuffled_files, tmp_path, name):
    got = run_stream_report(spark, name, shuffled_files, str(tmp_path / "work"), files_per_batch=2)
    want = _expected(name, table)
    _close(_rows(got, want.columns), _rows(want))


def test_lines_per_file_stream(spark, table, shuffled_files, tmp_path):
    got = run_stream_report(spark, "lines_per_file_stream", shuffled_files, str(tmp_path / "w"), files_per_batch=2)
    text = F.when(F.col("line").endswith("\r"), F.expr("left(line, length(line) - 1)")).otherwise(F.col("line"))
    first = F.substring_index(text, ",", 1)
    want = table.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.count_if(first.isin("code", "﻿code")).alias("header_lines"),
        F.count_if(text.rlike(r"\A,*\z")).alias("blank_lines"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    assert _rows(got, want.columns) == _rows(want)


def test_restart_neither_loses_nor_doubles(spark, table, tmp_path):
    source = tmp_path / "incoming"
    staged = str(tmp_path / "staged")
    table.repartition(4).write.mode("overwrite").parquet(staged)
    parts = sorted(p for p in os.listdir(staged) if p.endswith(".parquet"))
    source.mkdir()
    work = str(tmp_path / "work")
    for i, part in enumerate(parts):
        os.link(os.path.join(staged, part), source / part)
        got = run_stream_report(spark, "athletes_per_country_stream", str(source), work, files_per_batch=1)
        if i == 1:
            # A second run over the same arrivals changes nothing.
            again = run_stream_report(spark, "athletes_per_country_stream", str(source), work)
            assert _rows(again) == _rows(got)
    assert _rows(got) == _rows(rj.athletes_per_country(table))


def test_upsert_roster_merges_each_file_once(spark, table, tmp_path):
    from podium.jobs import upsert_roster

    staged = str(tmp_path / "staged")
    table.repartition(3).write.mode("overwrite").parquet(staged)
    parts = sorted(p for p in os.listdir(staged) if p.endswith(".parquet"))
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    work = str(tmp_path / "work")
    for part in parts:
        os.link(os.path.join(staged, part), arrivals / part)
        upsert_roster(spark, str(arrivals), work)
    current = upsert_roster(spark, str(arrivals), work)
    assert _rows(current) == _rows(quality.latest_athlete_lines(table))


def test_stream_starts_on_an_empty_folder(spark, table, tmp_path):
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    work = str(tmp_path / "work")
    first = run_stream_report(spark, "athletes_per_country_stream", str(arrivals), work)
    assert first.count() == 0
    staged = str(tmp_path / "staged")
    table.write.parquet(staged)
    for part in os.listdir(staged):
        if part.endswith(".parquet"):
            os.link(os.path.join(staged, part), arrivals / part)
    got = run_stream_report(spark, "athletes_per_country_stream", str(arrivals), work)
    assert _rows(got) == _rows(rj.athletes_per_country(table))


@pytest.mark.parametrize("name", ["hourly_load_counts_stream", "lines_per_file_stream"])
def test_stream_times_do_not_depend_on_session_zone(spark, shuffled_files, tmp_path, name):
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    utc = run_stream_report(spark, name, shuffled_files, str(tmp_path / "utc"))
    utc_rows = _rows(utc.select(*[F.unix_micros(c).alias(c) if c.endswith(("_at", "_start")) else c for c in utc.columns]))
    spark.conf.set(key, "America/Sao_Paulo")
    try:
        other = run_stream_report(spark, name, shuffled_files, str(tmp_path / "other"))
        other_rows = _rows(
            other.select(*[F.unix_micros(c).alias(c) if c.endswith(("_at", "_start")) else c for c in other.columns])
        )
    finally:
        spark.conf.set(key, before)
    assert other_rows == utc_rows


def test_upsert_replaces_rows_with_null_keys(spark, tmp_path):
    from podium.streaming.roster_stream import publish_upsert, read_published

    sink = publish_upsert(str(tmp_path / "table"), ["hour", "delegation"])
    for batch, count in enumerate((2, 3)):
        sink(spark.createDataFrame([(1, None, count), (2, "BRA", count)], "hour int, delegation string, lines int"), batch)
    assert sorted(tuple(r) for r in read_published(spark, str(tmp_path / "table")).collect()) == [(1, None, 3), (2, "BRA", 3)]


def test_file_line_numbers_count_whatever_they_are(spark, tmp_path):
    import datetime as dt

    from podium.plans.quality import lines_per_file
    from podium.sources.tables import ROSTER_LINES_SCHEMA
    from podium.streaming.roster_stream import run_stream_report

    at = dt.datetime(2024, 7, 1)
    rows = [(n, "incoming/BRA/a.csv", no, "1,x", at) for n, no in enumerate((1, 1, -5, 2**31 - 1, None))]
    lines = spark.createDataFrame(rows, ROSTER_LINES_SCHEMA)
    lines.write.parquet(str(tmp_path / "in"))
    streamed = run_stream_report(spark, "lines_per_file_stream", str(tmp_path / "in"), str(tmp_path / "work")).collect()
    assert [r.distinct_lines for r in streamed] == [r.distinct_lines for r in lines_per_file(lines).collect()] == [3]
