"""All ten roster reports from few passes over the roster lines.

Run one by one, the ten reports read the roster lines ten times. Here each
line is cut once and turned into up to nine tagged records, one per report
it counts in, with the report's key (country, nationality, or none) and the
value it contributes. A single ``groupBy(job, key)`` then computes these
reports at once: counts, extremes, means and gender counts, with partial
aggregation in every task, so the shuffle carries one row per report key and
task. The tallest athlete per country is read separately: it keeps a name, and
aggregating text would make Spark sort the records of all reports. The
per-athlete age and BMI stages are plain projections with their own reads.

The selection rules are exactly those of ``roster_jobs``; the tests check
that both give the same report lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.formatting import float_text, format_share
from podium.functions.text import strip_quotes, trim_text
from podium.functions.values import GAMES_OPENING_DAY, age_years, bmi, parse_date, parse_number
from podium.operators.once import compute_once
from podium.plans import roster_jobs as rj
from podium.plans.report_text import (
    MAX_WEIGHT_LABEL,
    MEAN_AGE_LABEL,
    MEAN_BMI_LABEL,
    MEAN_HEIGHT_LABEL,
    MIN_HEIGHT_LABEL,
    age_stage_lines,
    bmi_stage_lines,
    tallest_record,
)
from podium.sources.roster_lines import field, last_field, split_rows


def _record(
    job: str,
    ok: Column,
    key: Column | None = None,
    num: Column | None = None,
    day: Column | None = None,
    gender: Column | None = None,
) -> Column:
    def value(c: Column | None, data_type: str) -> Column:
        return (F.lit(None) if c is None else c).cast(data_type)

    return F.struct(
        F.lit(job).alias("job"),
        ok.alias("ok"),
        value(key, "string").alias("key"),
        value(num, "double").alias("num"),
        value(day, "date").alias("day"),
        value(gender, "string").alias("gender"),
    )


def report_records(lines: DataFrame, as_of: str | None = GAMES_OPENING_DAY) -> DataFrame:
    """One tagged record per (line, report it counts in): job, key, num, day, gender."""
    rows = split_rows(lines)
    f = F.col("fields")
    rows = compute_once(
        rows,
        h=parse_number(field(f, 12)),
        w=parse_number(field(f, 13)),
        birth=parse_date(strip_quotes(last_field(f))),
    )
    n = F.size(f)
    h, w, birth = F.col("h"), F.col("w"), F.col("birth")
    country = strip_quotes(field(f, 7))
    raw_nat, raw_gender = field(f, 9), field(f, 4)
    share_ok = (n >= 10) & ~raw_nat.isin("", "0") & (raw_gender != "")
    positive = (h > 0) & (w > 0)
    records = F.array(
        _record("athletes_per_country", (n >= 8) & (country != ""), key=country),
        _record("min_height", (h > 0) & (h < rj.MIN_HEIGHT_CEILING), num=h),
        _record("max_weight", w > 0, num=w),
        _record("youngest_birth_date", birth.isNotNull(), day=birth),
        _record("mean_height", h > 0, num=h),
        _record(
            "female_share_by_country",
            share_ok,
            key=strip_quotes(trim_text(raw_nat)),
            gender=F.lower(trim_text(raw_gender)),
        ),
        _record("male_share_by_country", share_ok, key=strip_quotes(raw_nat), gender=F.lower(raw_gender)),
        _record("mean_age", birth.isNotNull(), num=age_years(birth, as_of)),
        _record("mean_bmi", (n >= 14) & positive, num=bmi(h, w)),
    )
    return rows.select(F.inline(records)).where(F.col("ok")).drop("ok")


def count_summaries(lines: DataFrame, as_of: str | None = GAMES_OPENING_DAY) -> DataFrame:
    """The reports made of counts, extremes and means, as rows of (job, key) with their aggregates."""
    g = F.col("gender")
    return report_records(lines, as_of).groupBy("job", "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("num").alias("min_num"),
        F.max("num").alias("max_num"),
        F.avg("num").alias("mean_num"),
        F.max("day").alias("max_day"),
        F.count_if(g == "female").alias("women"),
        F.count_if(g == "male").alias("men"),
    )


def report_summaries(lines: DataFrame, as_of: str | None = GAMES_OPENING_DAY) -> DataFrame:
    """Every aggregating roster report as rows of (job, key) with their aggregates."""
    tallest = rj.tallest_by_country(lines).select(
        F.lit("tallest_by_country").alias("job"),
        F.col("country").alias("key"),
        F.col("max_height").alias("max_num"),
        "name",
    )
    return count_summaries(lines, as_of).unionByName(tallest, allowMissingColumns=True)


def summary_lines(summaries: DataFrame) -> DataFrame:
    """The report lines of the aggregating reports: ``job``, ``key``, ``value`` and ``line``.

    ``key`` is the text before the tab (null for the date line, which has
    none) and ``value`` the text after it.
    """
    job = F.col("job")
    recognised = F.col("women") + F.col("men")
    label_key = (
        F.when(job == "min_height", F.lit(MIN_HEIGHT_LABEL))
        .when(job == "max_weight", F.lit(MAX_WEIGHT_LABEL))
        .when(job == "mean_height", F.lit(MEAN_HEIGHT_LABEL))
        .when(job == "mean_age", F.lit(MEAN_AGE_LABEL))
        .when(job == "mean_bmi", F.lit(MEAN_BMI_LABEL))
        .when(job == "youngest_birth_date", F.lit(None).cast("string"))
        .otherwise(F.col("key"))
    )
    value = (
        F.when(job == "athletes_per_country", F.col("n").cast("string"))
        .when(job == "min_height", float_text("min_num"))
        .when(job == "max_weight", float_text("max_num"))
        .when(job == "youngest_birth_date", F.date_format("max_day", "yyyy-MM-dd"))
        .when(job.isin("mean_height", "mean_age", "mean_bmi"), float_text("mean_num"))
        .when(job == "female_share_by_country", format_share("women", recognised, "Female"))
        .when(job == "male_share_by_country", format_share("men", recognised, "Male"))
        .when(job == "tallest_by_country", tallest_record("max_num", "name"))
    )
    keyed = summaries.select("job", label_key.alias("key"), value.alias("value"))
    line = F.when(F.col("key").isNull(), F.col("value")).otherwise(
        F.concat(F.col("key"), F.lit("\t"), F.col("value"))
    )
    return keyed.withColumn("line", line)


def all_reports_text(lines: DataFrame, as_of: str | None = GAMES_OPENING_DAY) -> DataFrame:
    """Every line the ten roster jobs write, from the summaries and the two stages."""
    ages = age_stage_lines(rj.athlete_ages(lines, as_of)).select(F.lit("athlete_ages").alias("job"), "line")
    bmis = bmi_stage_lines(rj.athlete_bmi(lines)).select(F.lit("athlete_bmi").alias("job"), "line")
    aggregated = summary_lines(report_summaries(lines, as_of)).select("job", "line")
    return aggregated.unionByName(ages).unionByName(bmis)
