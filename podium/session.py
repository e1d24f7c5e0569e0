"""Spark session settings and the shared work folder.

Jobs that write intermediate tables (saved stages, streaming checkpoints,
round-trip checks) put them under the cluster's checkpoint folder, the
shared location named by ``spark.checkpoint.dir``, so that a lost executor
or a restarted job finds them again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every roster job relies on: UTC timestamps and adaptive execution,
# which re-plans joins and partition counts from runtime sizes and splits
# skewed shuffle partitions.
BASE_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "podium",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings above; ``master`` and partitions only when given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


WAREHOUSE_DIR_KEY = "spark.sql.warehouse.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for work tables: the session's checkpoint folder.

    A session on one machine may name none and then works below the SQL
    warehouse folder. On a cluster that folder may be local to the driver, so
    a missing setting is an error there.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach")
        root = os.path.join(spark.conf.get(WAREHOUSE_DIR_KEY), "_podium_work")
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the checkpoint folder; nothing is created yet."""
    return os.path.join(checkpoint_root(spark), "podium", purpose, uuid.uuid4().hex)
