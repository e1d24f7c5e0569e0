"""Writing the ten roster reports, one output folder per report.

The aggregating reports all come from one summary table
(``shared_pass.report_summaries``). It has one row per
report key (country, nationality or none), so it is small whatever the
input size; it is kept in memory while the report folders are written
from it, and recomputed from the input if an executor holding it is lost.

``mean_age`` and ``mean_bmi`` are computed from the per-athlete stages
after those are written completely. A complete stage left by a stopped run is
reused if the input files and the as-of day are still the same.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.formatting import float_text
from podium.functions.values import GAMES_OPENING_DAY
from podium.plans import roster_jobs as rj
from podium.plans.report_text import BMI_NAME_SUFFIX, JOB_NAMES, MEAN_AGE_LABEL, MEAN_BMI_LABEL
from podium.plans.shared_pass import report_summaries, summary_lines
from podium.sinks.text import (
    guard_output,
    input_version,
    key_value_lines,
    materialize_stage,
    write_lines,
    write_partitioned,
)
from podium.sources.text_files import read_key_value

SHARE_JOBS = ("female_share_by_country", "male_share_by_country")
SUMMARY_JOBS = (
    "athletes_per_country",
    "min_height",
    "max_weight",
    "youngest_birth_date",
    "mean_height",
    "tallest_by_country",
)


def run_roster_jobs(
    spark: SparkSession,
    lines: DataFrame,
    input_path: str,
    output_root: str,
    as_of: str | None = GAMES_OPENING_DAY,
    share_files: int = 1,
) -> dict[str, str]:
    """Write every roster report to ``output_root/<job>``; returns the folders.

    The gender-share reports are spread over ``share_files`` files by
    country. No output folder may overlap the input.
    """
    out = {job: os.path.join(output_root, job) for job in JOB_NAMES}
    for path in (output_root, *out.values()):
        guard_output(path, input_path)

    texts = summary_lines(report_summaries(lines, as_of)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for job in SUMMARY_JOBS:
            write_lines(texts.where(F.col("job") == job), out[job], (input_path,))
        for job in SHARE_JOBS:
            write_partitioned(
                texts.where(F.col("job") == job), out[job], "key", "value", share_files, (input_path,)
            )
    finally:
        texts.unpersist()

    # Ages as of today change from day to day.
    version = input_version(spark, input_path, str(as_of or dt.date.today()))
    materialize_stage(
        spark, rj.athlete_ages(lines, as_of), out["athlete_ages"], "name", "age", "name", (input_path,), version
    )
    ages = read_key_value(spark, out["athlete_ages"]).select(F.col("value").alias("age"))
    write_lines(
        key_value_lines(rj.mean_of_ages(ages), F.lit(MEAN_AGE_LABEL), float_text("mean_age")),
        out["mean_age"],
        (input_path,),
    )

    materialize_stage(
        spark,
        rj.athlete_bmi(lines),
        out["athlete_bmi"],
        F.concat(F.col("name"), F.lit(BMI_NAME_SUFFIX)),
        float_text("bmi"),
        None,
        (input_path,),
        version,
    )
    stage = read_key_value(spark, out["athlete_bmi"]).select(F.col("value").alias("bmi"))
    write_lines(
        key_value_lines(rj.mean_of_bmis(stage), F.lit(MEAN_BMI_LABEL), float_text("mean_bmi")),
        out["mean_bmi"],
        (input_path,),
    )
    return out
