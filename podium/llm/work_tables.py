"""Intermediate tables in the cluster's shared folder.

A table written there cuts the lineage: when an executor is lost, later
steps read the files again instead of repeating the work behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.session import new_work_dir


class WorkTables:
    """Tables of one run; ``drop`` removes those that later steps no longer read."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark, self._purpose, self._paths = spark, purpose, {}

    def save(self, df: DataFrame) -> DataFrame:
        """``df`` written as Parquet and read back."""
        path = new_work_dir(self._spark, self._purpose)
        df.write.parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = (table, path)
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete the files of a table that this object wrote."""
        _, path = self._paths.pop(id(table))
        context = self._spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
