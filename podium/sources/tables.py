"""Reading the roster tables stored as Parquet.

Every table lives in one folder as ``<name>.parquet``. Reads are lazy and
column-pruned: a report that needs two columns makes the Parquet scan read
only those two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

ROSTER_LINES = "roster_lines"
ROSTER_FILES = "roster_files"
ATHLETES = "athletes"
DELEGATIONS = "delegations"
ENTRY_LISTS = "entry_lists"

# Columns of a roster-lines table: one row per delivered line.
ROSTER_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

# Columns of a roster-files table: one row per announced file.
ROSTER_FILES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("delegation_code", StringType()),
        StructField("batch_no", LongType()),
        StructField("delivered_at", TimestampType()),
        StructField("declared_lines", IntegerType()),
        StructField("has_header", BooleanType()),
        StructField("encoding", StringType()),
        StructField("sender", StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
