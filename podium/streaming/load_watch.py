"""Watching deliveries while they arrive: files that are overdue, and bursts of loading.

Both keep small, order-free facts in the stream's state (per file, or per file
and half hour) and publish those after each batch, together with the list that
follows from them. Late rows change the facts, so nothing is ever dropped, and
bursts need no merging: they are read off the facts anew.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.sources.tables import ROSTER_FILES_SCHEMA
from podium.streaming.roster_stream import publish_view, read_line_stream, read_published, run_until_caught_up

HOURS_ALLOWED = 24
LONGEST_PAUSE_MINUTES = 30


def _run(spark: SparkSession, facts: DataFrame, keys: list[str], view, work_dir: str) -> DataFrame:
    """Bring the facts and the view of them up to date, and return the view."""
    views = os.path.join(work_dir, "list")
    sink = publish_view(os.path.join(work_dir, "facts"), keys, view, views)
    run_until_caught_up(facts, "update", sink, os.path.join(work_dir, "checkpoint"))
    found = read_published(spark, views)
    return view(spark.createDataFrame([], facts.schema)) if found is None else found


def file_facts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file name: its announcement, if read yet, and when its first line was loaded, if any."""
    told = F.struct("delivered_at", "delegation_code")
    announced = files.select("file_name", told.alias("announced"), F.lit(None).cast("timestamp").alias("loaded_at"))
    arrived = lines.select("file_name", F.lit(None).cast(announced.schema["announced"].dataType).alias("announced"), "loaded_at")
    both = announced.unionByName(arrived).groupBy("file_name")
    return both.agg(F.min("announced").alias("announced"), F.min("loaded_at").alias("first_loaded_at"))


def overdue_files(facts: DataFrame, hours: int = HOURS_ALLOWED) -> DataFrame:
    """Announced files without a line loaded at most ``hours`` after delivery."""
    in_time = F.unix_micros("first_loaded_at") <= F.unix_micros("announced.delivered_at") + hours * 3_600_000_000
    late = facts.where(F.col("announced").isNotNull() & ~F.coalesce(in_time, F.lit(False)))
    return late.select("file_name", "announced.delegation_code", "announced.delivered_at", "first_loaded_at")


def run_overdue_files(
    spark: SparkSession, files: str, lines: str, work_dir: str, hours: int = HOURS_ALLOWED, files_per_batch: int | None = None
) -> DataFrame:
    """Read everything that has arrived under ``files`` (announcements) and ``lines``, and return the overdue files.

    Both are streams and may come in any order. Running again with the same ``work_dir`` goes on where the last run stopped.
    """
    announced = read_line_stream(spark, files, files_per_batch, ROSTER_FILES_SCHEMA)
    facts = file_facts(announced, read_line_stream(spark, lines, files_per_batch))
    return _run(spark, facts, ["file_name"], lambda found: overdue_files(found, hours), work_dir)


def load_facts(lines: DataFrame, pause: int = LONGEST_PAUSE_MINUTES) -> DataFrame:
    """Lines and first and last load per delegation, file and span of ``pause`` minutes.

    Lines within one span are less than ``pause`` apart, so they always belong to one burst.
    """
    folder = F.when(F.col("file_name").rlike("incoming/[^/]*/"), F.regexp_extract("file_name", "incoming/([^/]*)/", 1))
    span = F.floor(F.unix_micros("loaded_at") / F.lit(pause * 60_000_000))
    return lines.groupBy(folder.alias("delegation"), "file_name", span.alias("span")).agg(
        F.min("loaded_at").alias("started_at"), F.max("loaded_at").alias("ended_at"), F.count(F.lit(1)).alias("lines")
    )


def load_bursts(facts: DataFrame, pause: int = LONGEST_PAUSE_MINUTES) -> DataFrame:
    """Each delegation's bursts: stretches of loading without a pause of more than ``pause`` minutes.

    A delegation has one row for each span when its bursts are told apart, however many lines and files it sent.
    """
    spans = facts.groupBy("delegation", "span").agg(F.min("started_at").alias("start"), F.max("ended_at").alias("end"))
    ordered = Window.partitionBy("delegation").orderBy("span")
    rest = F.unix_micros("start") - F.unix_micros(F.lag("end").over(ordered))
    spans = spans.select("delegation", "span", F.coalesce(rest > pause * 60_000_000, F.lit(True)).cast("int").alias("opens"))
    spans = spans.select(F.col("delegation").alias("of"), F.col("span").alias("at"), F.sum("opens").over(ordered).alias("burst"))
    placed = facts.join(spans, F.equal_null("delegation", "of") & (F.col("span") == F.col("at")))
    per_file = placed.groupBy("delegation", "burst", "file_name").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("lines").alias("lines")
    )
    found = per_file.groupBy("delegation", "burst").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("lines").alias("lines"), F.count("file_name").alias("files")
    )
    return found.drop("burst")


def run_load_bursts(
    spark: SparkSession, lines: str, work_dir: str, pause: int = LONGEST_PAUSE_MINUTES, files_per_batch: int | None = None
) -> DataFrame:
    """Read everything that has arrived under ``lines`` and return all bursts so far; see ``run_overdue_files`` on restarts."""
    facts = load_facts(read_line_stream(spark, lines, files_per_batch), pause)
    return _run(spark, facts, ["delegation", "file_name", "span"], lambda found: load_bursts(found, pause), work_dir)
