"""The text lines each roster job writes.

Line formats (``<TAB>`` is a tab; numbers print as the shortest decimal
that reads back to the same 32-bit float, always with a point):

==========================  ==============================================
job                         line
==========================  ==============================================
athletes_per_country        ``country<TAB>count``
min_height                  ``min height: <TAB>150.0``
max_weight                  ``max weight: <TAB>120.0``
youngest_birth_date         ``2010-03-15``
mean_height                 ``media<TAB>173.57143``
female_share_by_country     ``country<TAB>Female: 33.33%``
male_share_by_country       ``country<TAB>Male: 66.67%``
tallest_by_country          ``country<TAB>{max height = 200.0, athlete = NAME}``
athlete_ages                ``name<TAB>age``
mean_age                    ``media idade = <TAB>25.2``
athlete_bmi                 ``name ; <TAB>25.0``
mean_bmi                    ``media imc = <TAB>22.1875``
==========================  ==============================================

The labels are the ones the published reports carry and must stay as
they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.formatting import float_text, format_record
from podium.functions.values import GAMES_OPENING_DAY
from podium.plans import roster_jobs as rj
from podium.sinks.text import key_value_lines, write_lines
from podium.sources.text_files import read_key_value

# Fixed labels of the single-value reports.
MIN_HEIGHT_LABEL = "min height: "
MAX_WEIGHT_LABEL = "max weight: "
MEAN_HEIGHT_LABEL = "media"
MEAN_AGE_LABEL = "media idade = "
MEAN_BMI_LABEL = "media imc = "
# Suffix appended to the name in the per-athlete BMI stage.
BMI_NAME_SUFFIX = " ; "

JOB_NAMES = (
    "athletes_per_country",
    "min_height",
    "max_weight",
    "youngest_birth_date",
    "mean_height",
    "female_share_by_country",
    "male_share_by_country",
    "tallest_by_country",
    "athlete_ages",
    "mean_age",
    "athlete_bmi",
    "mean_bmi",
)


# Record printed for the tallest athlete of a country.
TALLEST_TEMPLATE = "{max height = %s, athlete = %s}"


def tallest_record(height: Column | str, name: Column | str) -> Column:
    """``{max height = H, athlete = NAME}``."""
    return format_record(TALLEST_TEMPLATE, float_text(height), name)


def age_stage_lines(ages: DataFrame) -> DataFrame:
    """``name<TAB>age`` lines of the per-athlete age stage."""
    return key_value_lines(ages, "name", "age")


def bmi_stage_lines(bmis: DataFrame) -> DataFrame:
    """``name ; <TAB>bmi`` lines of the per-athlete BMI stage."""
    return key_value_lines(bmis, F.concat(F.col("name"), F.lit(BMI_NAME_SUFFIX)), float_text("bmi"))


def job_lines(lines: DataFrame, as_of: str | None = GAMES_OPENING_DAY) -> dict[str, DataFrame]:
    """Each job's output lines (a ``line`` column) over the same roster lines."""
    return {
        "athletes_per_country": key_value_lines(rj.athletes_per_country(lines), "country", "athletes"),
        "min_height": key_value_lines(
            rj.min_height(lines), F.lit(MIN_HEIGHT_LABEL), float_text("min_height")
        ),
        "max_weight": key_value_lines(
            rj.max_weight(lines), F.lit(MAX_WEIGHT_LABEL), float_text("max_weight")
        ),
        "youngest_birth_date": key_value_lines(
            rj.youngest_birth_date(lines), None, F.date_format("birth_date", "yyyy-MM-dd")
        ),
        "mean_height": key_value_lines(
            rj.mean_height(lines), F.lit(MEAN_HEIGHT_LABEL), float_text("mean_height")
        ),
        "female_share_by_country": key_value_lines(
            rj.female_share_by_country(lines), "country", "label"
        ),
        "male_share_by_country": key_value_lines(rj.male_share_by_country(lines), "country", "label"),
        "tallest_by_country": key_value_lines(
            rj.tallest_by_country(lines), "country", tallest_record("max_height", "name")
        ),
        "athlete_ages": age_stage_lines(rj.athlete_ages(lines, as_of)),
        "mean_age": key_value_lines(
            rj.mean_age(lines, as_of), F.lit(MEAN_AGE_LABEL), float_text("mean_age")
        ),
        "athlete_bmi": bmi_stage_lines(rj.athlete_bmi(lines)),
        "mean_bmi": key_value_lines(rj.mean_bmi(lines), F.lit(MEAN_BMI_LABEL), float_text("mean_bmi")),
    }


def all_reports_text(lines: DataFrame, as_of: str | None = GAMES_OPENING_DAY) -> DataFrame:
    """Every line the ten roster jobs write, as ``job`` and ``line``."""
    parts = [df.select(F.lit(job).alias("job"), "line") for job, df in job_lines(lines, as_of).items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def key_value_roundtrip(
    spark: SparkSession, lines: DataFrame, folder: str, as_of: str | None = GAMES_OPENING_DAY
) -> DataFrame:
    """Write the per-athlete ages to ``folder`` as ``name<TAB>age`` and read them back.

    The result has one ``key``/``value`` row per written line; it equals the
    age table with ages as doubles, whatever characters the names hold.
    """
    write_lines(age_stage_lines(rj.athlete_ages(lines, as_of)), folder)
    return read_key_value(spark, folder)
