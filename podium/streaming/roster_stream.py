"""Keeping roster reports up to date while roster lines arrive.

Roster lines are read as a stream of Parquet files (``roster_lines``
rows), in any order and batch sizes. Every report keeps its running state
in Structured Streaming's state store, checkpointed under a shared folder,
so a stopped job restarts from the last committed batch without losing or
double counting a line. No watermark is set: late lines always count.

After each micro-batch the current table is published as a new version
``<published>/<batch id>``. A version is written from the batch's own
output (and, for upserts, the previous version), so when a batch is
replayed after a failure it rewrites exactly the same version; readers
take the newest complete version. A large upserted table is kept in parts: a
version holds only the parts that its batch changed, and a note of where the others lie.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from podium.operators.filters import filter_min_fields
from podium.operators.ranking import best_per_group
from podium.plans import quality
from podium.plans.roster_jobs import athlete_bmi
from podium.sinks.parts import read_note, read_parts, update_parts, write_note
from podium.functions.text import is_blank_line, strip_quotes
from podium.functions.values import parse_number
from podium.sources.roster_lines import field, is_csv_header, line_text, split_rows
from podium.sources.tables import ROSTER_LINES_SCHEMA

_VERSION_DIGITS = 20
# Note in a version's folder that says where the table's parts lie; written last, so it marks a complete version.
_PLACES = "_places"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None, schema: StructType = ROSTER_LINES_SCHEMA
) -> DataFrame:
    """Roster lines (or rows of another ``schema``) arriving as Parquet files under ``path`` (a folder or one file).

    A streaming file source watches a folder; for a single file it watches
    the file's folder, limited to that file name. The schema is fixed, so
    the stream can start before the first file arrives.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    _, p, fs = _fs(spark, path)
    if fs.isFile(p):
        reader = reader.option("pathGlobFilter", p.getName())
        path = p.getParent().toString()
    return reader.parquet(path)


def published_versions(spark: SparkSession, published: str) -> list[int]:
    """Batch ids of the complete published versions, oldest first."""
    jvm, root, fs = _fs(spark, published)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _PLACES)):
            out.append(int(name))
    return sorted(out)


def _version_path(published: str, batch_id: int) -> str:
    return os.path.join(published, str(batch_id).zfill(_VERSION_DIGITS))


def read_published(spark: SparkSession, published: str) -> DataFrame | None:
    """The newest complete published table, or None before the first batch."""
    versions = published_versions(spark, published)
    return read_parts(spark, _places(spark, published, versions[-1])) if versions else None


def _places(spark: SparkSession, published: str, batch_id: int) -> dict[str, str]:
    return read_note(spark, os.path.join(_version_path(published, batch_id), _PLACES))


def publish_whole(published: str) -> Callable[[DataFrame, int], None]:
    """Sink for complete-mode output: each batch is the whole table."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        path = _version_path(published, batch_id)
        batch.write.mode("overwrite").parquet(path)
        write_note(batch.sparkSession, os.path.join(path, _PLACES), {"0": path})

    return sink


def publish_upsert(published: str, keys: list[str], parts: int = 1) -> Callable[[DataFrame, int], None]:
    """Sink for update-mode output: changed rows replace the rows with the same keys, in the parts that have such rows."""

    def replace(standing: DataFrame | None, batch: DataFrame) -> DataFrame:
        if standing is None:
            return batch
        changed = batch.select(*[F.col(k).alias(f"changed_{k}") for k in keys])
        same = [F.equal_null(F.col(k), F.col(f"changed_{k}")) for k in keys]
        return standing.join(changed, same, "left_anti").unionByName(batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, _version_path(published, batch_id)
        earlier = [v for v in published_versions(spark, published) if v < batch_id]
        places = _places(spark, published, earlier[-1]) if earlier else {}
        # Without parts to find out first, the batch is read by a single job.
        batch = batch.persist() if parts > 1 else batch
        try:
            places = update_parts(spark, places, batch, keys, parts, path, replace)
        finally:
            batch.unpersist()
        write_note(spark, os.path.join(path, _PLACES), places)

    return sink


def publish_view(
    published: str, keys: list[str], view: Callable[[DataFrame], DataFrame], views: str
) -> Callable[[DataFrame, int], None]:
    """Like ``publish_upsert``, and after each batch publishes ``view`` of the whole table under ``views``."""
    upsert, whole = publish_upsert(published, keys), publish_whole(views)

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id)
        whole(view(read_parts(batch.sparkSession, _places(batch.sparkSession, published, batch_id))), batch_id)

    return sink


def run_until_caught_up(
    stream: DataFrame,
    mode: str,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> None:
    """Process everything available now, committing batch by batch, then stop."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Running reports: each returns (streaming DataFrame, output mode, key columns or None).


def athletes_per_country_stream(lines: DataFrame) -> tuple[DataFrame, str, list[str] | None]:
    """Running line count per country (plain split field 7, quotes removed)."""
    rows = filter_min_fields(split_rows(lines), 8)
    country = strip_quotes(field("fields", 7)).alias("country")
    counts = rows.select(country).where(F.col("country") != "").groupBy("country").agg(
        F.count(F.lit(1)).alias("athletes")
    )
    return counts, "update", ["country"]


def tallest_by_country_stream(lines: DataFrame) -> tuple[DataFrame, str, list[str] | None]:
    """Running tallest line per country; ties to the smallest name, so order does not matter."""
    rows = filter_min_fields(split_rows(lines), 13)
    cand = rows.select(
        strip_quotes(field("fields", 7)).alias("country"),
        field("fields", 1).alias("name"),
        parse_number(field("fields", 12)).alias("max_height"),
    ).where(F.col("max_height").isNotNull() & (F.col("name") != ""))
    best = best_per_group(cand, ["country"], [("max_height", "desc"), ("name", "asc")])
    return best, "update", ["country"]


def mean_bmi_stream(lines: DataFrame) -> tuple[DataFrame, str, list[str] | None]:
    """Running count and mean of per-line BMIs."""
    bmis = athlete_bmi(lines)
    agg = bmis.agg(F.count(F.lit(1)).alias("lines"), F.avg("bmi").alias("mean_bmi"))
    return agg, "complete", None


def hourly_load_counts_stream(lines: DataFrame) -> tuple[DataFrame, str, list[str] | None]:
    """Running lines per loading hour (UTC) and delegation folder of the file name."""
    delegation = F.regexp_extract("file_name", r"incoming/([^/]*)/", 1)
    has = F.col("file_name").rlike(r"incoming/[^/]*/")
    # Whole hours since the epoch, so the hour is the UTC hour in any session time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("loaded_at") / 3600) * 3600)
    counts = lines.groupBy(
        hour.alias("hour_start"),
        F.when(has, delegation).alias("delegation"),
    ).agg(F.count(F.lit(1)).alias("lines"))
    return counts, "update", ["hour_start", "delegation"]


def current_roster_stream(lines: DataFrame) -> tuple[DataFrame, str, list[str] | None]:
    """Running current line per athlete code: the latest load wins, the larger line id on a tie."""
    return quality.latest_per_code(quality.coded_lines(lines)), "update", ["code"]


_FILE_STATE = (
    "lines long, header_lines long, blank_lines long, "
    "first_loaded_at timestamp, last_loaded_at timestamp, seen binary"
)
_FILE_PARTIAL = "file_name string, " + _FILE_STATE
_FILE_OUT = (
    "file_name string, lines long, distinct_lines long, header_lines long, blank_lines long, "
    "first_loaded_at timestamp, last_loaded_at timestamp"
)


def _combine_in_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map-side combine: one partial row per file and input partition.

    Counts are summed, load times reduced to first and last, and the line
    numbers seen kept once each, so the shuffle to the stateful
    step carries one small row per file and task however many lines a file
    has in the batch.
    """
    acc: dict[str, list] = {}
    for pdf in batches:
        for name, g in pdf.groupby("file_name", sort=False):
            numbers = g["line_no"].dropna().astype(np.int32).to_numpy()
            part = [
                len(g),
                int(g["is_header"].sum()),
                int(g["is_blank"].sum()),
                g["loaded_at"].min(),
                g["loaded_at"].max(),
                np.unique(numbers),
            ]
            if name in acc:
                prev = acc[name]
                part = [
                    prev[0] + part[0],
                    prev[1] + part[1],
                    prev[2] + part[2],
                    min(prev[3], part[3]),
                    max(prev[4], part[4]),
                    np.union1d(prev[5], part[5]),
                ]
            acc[name] = part
    if acc:
        yield pd.DataFrame(
            [(name, *vals[:5], vals[5].tobytes()) for name, vals in acc.items()],
            columns=["file_name", "lines", "header_lines", "blank_lines",
                     "first_loaded_at", "last_loaded_at", "seen"],
        )


def _count_file_lines(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Per-file running counts from the partial rows; the state holds the line numbers seen."""
    if state.exists:
        lines, headers, blanks, first, last, seen = state.get
        numbers = np.frombuffer(bytes(seen), dtype=np.int32)
    else:
        lines = headers = blanks = 0
        first = last = None
        numbers = np.zeros(0, dtype=np.int32)
    for pdf in batches:
        lines += int(pdf["lines"].sum())
        headers += int(pdf["header_lines"].sum())
        blanks += int(pdf["blank_lines"].sum())
        lo, hi = pdf["first_loaded_at"].min(), pdf["last_loaded_at"].max()
        first = lo if first is None or lo < first else first
        last = hi if last is None or hi > last else last
        for seen_part in pdf["seen"]:
            numbers = np.union1d(numbers, np.frombuffer(bytes(seen_part), dtype=np.int32))
    state.update((lines, headers, blanks, first, last, numbers.tobytes()))
    yield pd.DataFrame(
        {
            "file_name": [key[0]],
            "lines": [lines],
            "distinct_lines": [len(numbers)],
            "header_lines": [headers],
            "blank_lines": [blanks],
            "first_loaded_at": [first],
            "last_loaded_at": [last],
        }
    )


def lines_per_file_stream(lines: DataFrame) -> tuple[DataFrame, str, list[str] | None]:
    """Running received, distinct, header and blank line counts and load times per file.

    Distinct line numbers need to remember which numbers each file has
    already shown: four bytes for each, whatever the numbers are.
    Each input partition first combines its lines into one partial row per
    file (a stateless step), and the stateful step merges partials, so a
    file with many lines in one batch is not gathered row by row in one task.
    """
    text = line_text("line")
    flagged = lines.select(
        "file_name",
        "line_no",
        "loaded_at",
        is_csv_header(text).alias("is_header"),
        is_blank_line(text).alias("is_blank"),
    )
    partials = flagged.mapInPandas(_combine_in_partition, _FILE_PARTIAL)
    counts = partials.groupBy("file_name").applyInPandasWithState(
        _count_file_lines, _FILE_OUT, _FILE_STATE, "Update", "NoTimeout"
    )
    return counts, "update", ["file_name"]


STREAMS = {
    "athletes_per_country_stream": athletes_per_country_stream,
    "tallest_by_country_stream": tallest_by_country_stream,
    "mean_bmi_stream": mean_bmi_stream,
    "lines_per_file_stream": lines_per_file_stream,
    "hourly_load_counts_stream": hourly_load_counts_stream,
    "current_roster_stream": current_roster_stream,
}

# Parts of the published tables that are too large to be written whole after each batch.
PARTS = {"current_roster_stream": 32}


def run_stream_report(
    spark: SparkSession,
    name: str,
    source: str,
    work_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Bring report ``name`` up to date with everything under ``source`` and return it.

    ``work_dir`` holds the checkpoint and the published versions; running
    again with the same ``work_dir`` resumes where the last run stopped.
    """
    stream, mode, keys = STREAMS[name](read_line_stream(spark, source, files_per_batch))
    published = os.path.join(work_dir, "published")
    sink = publish_whole(published) if keys is None else publish_upsert(published, keys, PARTS.get(name, 1))
    run_until_caught_up(stream, mode, sink, os.path.join(work_dir, "checkpoint"))
    table = read_published(spark, published)
    if table is None:
        return spark.createDataFrame([], stream.schema)
    return table
