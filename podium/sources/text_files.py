"""Reading roster files and saved key/value text from folders.

Roster files arrive as comma-delimited text. ``read_roster_text`` reads a
file or a folder of them as one row per line, keeping the file each line
came from; ``read_roster_csv`` reads the same files with Spark's CSV
reader and an all-text schema, honouring quoted commas. ``read_key_value``
reads back the ``key<TAB>value`` text the reports write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources.roster_lines import ROSTER_LAYOUT, csv_rows, csv_value, line_text, split_fields

def read_roster_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the roster files at ``path``: ``line`` and ``file_name``.

    Spark's text reader splits at ``\\n``, ``\\r\\n`` and ``\\r``, so line
    ends never reach the ``line`` column. Files are split into byte ranges
    and read in parallel, however large they are.
    """
    return spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name")
    )


def scan_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files at ``path`` cut at every comma (quotes not honoured) as ``fields``.

    Trailing empty fields are dropped; header lines are kept, since a
    generic delimited file has no header rule.
    """
    return read_roster_text(spark, path).select(split_fields(line_text("line")).alias("fields"))


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    """Roster files at ``path`` cut as CSV into the named text fields.

    The rules are those for lines held in a table: quoted fields may hold
    commas and ``""`` stands for one quote; header lines anywhere in a file, blank or
    comma-only lines and lines whose quote never closes are left out. Empty fields stay empty, and
    fields that a line is too short to hold are null.
    """
    rows = csv_rows(read_roster_text(spark, path)).where(~F.col("blank") & F.col("closed"))
    return rows.select(*[csv_value("fields", n).alias(name) for n, name in enumerate(ROSTER_LAYOUT)])


def read_key_value(spark: SparkSession, path: str) -> DataFrame:
    """``key<TAB>value`` text lines as ``key`` string and ``value`` double.

    Each line is cut at its last tab and lines end at ``\\n`` alone, so keys may
    hold tabs, carriage returns or any other character but ``\\n``. A value that is not a number reads as null.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    value = F.substring_index("value", "\t", -1)
    key = F.substring("value", F.lit(1), F.length("value") - F.length(value) - 1)
    return text.select(
        F.when(F.contains("value", F.lit("\t")), key).alias("key"), value.try_cast("double").alias("value")
    )
