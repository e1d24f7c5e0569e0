"""Writing reports as key/value text and saving intermediate stages.

Reports are written as text lines ``key<TAB>value`` (or only the value
when a report has no key), one output folder per report, replaced on
rerun. Spark writes a folder through its output committer and marks it
with ``_SUCCESS`` only once every task has committed, so a folder with that
marker is known to be complete; a rerun after a stop reuses such a stage
instead of computing it again, as long as its input and settings are the same.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.ranking import sort_by_key

SUCCESS_MARKER = "_SUCCESS"


class OverlappingPathError(ValueError):
    """An output folder would overwrite (part of) an input."""


def _hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, as Spark itself would resolve them."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _normalise(path: str) -> str:
    """One spelling for every way of naming a folder: with its file system, without ``..``."""
    hadoop_path, fs = _hadoop_path(SparkSession.builder.getOrCreate(), path)
    uri = fs.makeQualified(hadoop_path).toUri().normalize()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}".rstrip("/")


def guard_output(output: str, *inputs: str) -> None:
    """Refuse an output folder that equals, contains or lies inside an input path.

    Overwriting such a folder would delete the input before it is read.
    """
    out = _normalise(output)
    for path in inputs:
        inp = _normalise(path)
        if out == inp or inp.startswith(out + "/") or out.startswith(inp + "/"):
            raise OverlappingPathError(f"output {output!r} overlaps input {path!r}")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_value_lines(df: DataFrame, key: Column | str | None, value: Column | str) -> DataFrame:
    """One ``line`` per row: ``key<TAB>value``, or the value alone when ``key`` is None."""
    v = _col(value).cast("string")
    text = v if key is None else F.concat(_col(key).cast("string"), F.lit("\t"), v)
    return df.select(text.alias("line"))


def write_lines(lines: DataFrame, path: str, inputs: tuple[str, ...] = ()) -> str:
    """Replace folder ``path`` with the ``line`` column as text."""
    guard_output(path, *inputs)
    lines.select("line").write.mode("overwrite").text(path)
    return path


def write_key_value(
    df: DataFrame,
    path: str,
    key: Column | str | None,
    value: Column | str,
    inputs: tuple[str, ...] = (),
) -> str:
    """Replace folder ``path`` with ``key<TAB>value`` lines."""
    return write_lines(key_value_lines(df, key, value), path, inputs)


def write_partitioned(
    df: DataFrame,
    path: str,
    key: str,
    value: Column | str,
    files: int,
    inputs: tuple[str, ...] = (),
) -> str:
    """Spread ``key<TAB>value`` lines over at most ``files`` files by key, each sorted by key.

    Rows are hash-partitioned on the key, so all lines of one key land in
    one file, and every file is sorted without a global sort.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    spread = df.repartition(files, F.col(key)).sortWithinPartitions(key)
    return write_key_value(spread, path, key, value, inputs)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a folder that Spark finished writing."""
    hadoop_path, fs = _hadoop_path(spark, path)
    return bool(fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hadoop_path, SUCCESS_MARKER)))


def input_version(spark: SparkSession, path: str, *settings: object) -> str:
    """A checksum of the files at ``path`` (names, sizes and times) and of the settings of a run."""
    hadoop_path, fs = _hadoop_path(spark, path)
    found, files = fs.listFiles(hadoop_path, True), []
    while found.hasNext():
        status = found.next()
        files.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr((sorted(files), settings)).encode()).hexdigest()


def materialize_stage(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    key: Column | str | None,
    value: Column | str,
    sort_by: str | None = None,
    inputs: tuple[str, ...] = (),
    version: str | None = None,
) -> str:
    """Write a per-athlete stage as key/value text, or resume after a complete one of the same ``version``.

    ``version`` tells what the stage was made from (see ``input_version``) and is
    kept in an empty file beside the data. A stage of another version, without
    one, or left half-written by a stopped run is written again. ``sort_by``
    orders the lines across the files of the folder.
    """
    jvm = spark.sparkContext._jvm
    folder, fs = _hadoop_path(spark, path)
    mark = jvm.org.apache.hadoop.fs.Path(folder, f"_made_from_{version}")
    if version is not None and is_complete(spark, path) and fs.exists(mark):
        return path
    if sort_by is not None:
        df = sort_by_key(df, sort_by)
    write_key_value(df, path, key, value, inputs)
    if version is not None:
        fs.create(mark, True).close()
    return path
