"""Tables kept in parts, so that an update rewrites only the parts whose rows change.

Rows are spread over parts by a hash of their keys. ``places`` says in which
folder each part lies; an update writes the changed parts to a new folder and
returns new places, so whoever reads by the old ones is not disturbed. Places are
kept in notes, small files that appear whole or not at all.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "part"


def _fs(spark: SparkSession, path: str):
    """The path as Hadoop knows it, and its file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_note(spark: SparkSession, path: str, content: object) -> bool:
    """Write ``content`` as JSON unless the note exists; False if it did. Readers never see half a note."""
    place, fs = _fs(spark, path)
    draft, _ = _fs(spark, f"{path}.{os.urandom(8).hex()}.draft")
    out = fs.create(draft, False)
    out.write(json.dumps(content).encode())
    out.close()
    done = not fs.exists(place) and fs.rename(draft, place)
    if not done:
        fs.delete(draft, False)
    return done


def read_note(spark: SparkSession, path: str) -> object | None:
    """The content of a note, or None when there is none."""
    place, fs = _fs(spark, path)
    if not fs.exists(place):
        return None
    stream = fs.open(place)
    try:
        return json.loads(bytes(stream.readAllBytes()).decode())
    finally:
        stream.close()


def read_parts(spark: SparkSession, places: dict[str, str], only: Sequence[str] | None = None) -> DataFrame | None:
    """The rows of all parts, or of those in ``only``; None when there are none yet."""
    paths = [path for part, path in places.items() if only is None or part in only]
    return spark.read.parquet(*paths) if paths else None


def part_of(keys: Sequence[str], parts: int) -> Column:
    """The part that a row belongs to."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


def update_parts(
    spark: SparkSession,
    places: dict[str, str],
    changes: DataFrame,
    keys: Sequence[str],
    parts: int,
    folder: str,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    touched: Sequence[int] | None = None,
) -> dict[str, str]:
    """Merge ``changes`` into the parts that they touch, write those to ``folder``, and return where all parts now lie.

    ``merge`` gets the standing rows of the touched parts (None if there are none) and the changes, and
    returns the new rows. ``touched`` names the parts that the changes fall into (see ``part_of``). Without it,
    ``changes`` is read twice if there is more than one part, so it should be cheap to read.
    """
    part = part_of(keys, parts).alias(PART)
    if touched is None:
        touched = [p for (p,) in changes.select(part).distinct().collect()] if parts > 1 else [0]
    touched = [str(p) for p in touched]
    merged = merge(read_parts(spark, places, touched), changes)
    merged.select("*", part).hint("rebalance", PART).write.mode("overwrite").partitionBy(PART).parquet(folder)
    made = {p: os.path.join(folder, f"{PART}={p}") for p in touched}
    # A part without rows has no folder.
    return places | {p: path for p, path in made.items() if _fs(spark, path)[1].exists(_fs(spark, path)[0])}
