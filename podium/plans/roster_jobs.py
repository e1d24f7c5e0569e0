"""The ten roster jobs: head counts, body measures, gender shares and ages.

Each function takes a DataFrame with a ``line`` column of raw roster text
(one row per delivered line; other columns are ignored) and returns a typed
result. The row-selection rules are those of the published roster reports,
odd ones included, so that new figures stay comparable with earlier ones:

* lines are cut with the plain comma split (quotes not honoured) and
  header lines are skipped;
* each job decides on its own which rows count, so the jobs do not share a
  "clean" table: ``min_height`` bounds heights to ``(0, 500)``,
  ``mean_height`` takes any positive height, ``tallest_by_country`` takes
  any numeric height, zero included.

Short lines, malformed numbers and impossible dates never fail a job:
such a line is simply left out of the jobs that need the broken value.

Every plan is one scan, a filter and projection fused into generated code,
and at most one shuffle of partially aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.formatting import format_share
from podium.functions.text import strip_quotes, trim_text
from podium.functions.values import (
    GAMES_OPENING_DAY,
    age_years,
    bmi,
    parse_date,
    parse_number,
    positive_number,
)
from podium.operators.aggregates import category_share, count_by, global_max, global_mean, global_min
from podium.operators.filters import filter_min_fields, filter_present, filter_range
from podium.operators.once import compute_once
from podium.operators.projection import project_fields, project_last_field
from podium.operators.ranking import best_per_group
from podium.sources.roster_lines import (
    POSITION,
    csv_rows,
    csv_value,
    field,
    last_field,
    split_rows,
)

# Heights at or above this many centimetres are not plausible for the minimum.
MIN_HEIGHT_CEILING = 500.0

_SPLIT_COLUMNS = ("code", "name", "name_short", "gender", "country", "nationality", "height", "weight")
_CSV_COLUMNS = _SPLIT_COLUMNS + ("disciplines", "events", "birth_date")


def split_roster_lines(lines: DataFrame) -> DataFrame:
    """Named text fields exactly as the plain comma split cuts them.

    ``''`` stands for a field the line is too short to hold, so no value is
    ever null; ``birth_date`` is the last field whatever the line width.
    """
    rows = project_last_field(split_rows(lines, "line_id"), "birth_date")
    named = project_fields(rows, {c: POSITION[c] for c in _SPLIT_COLUMNS})
    return named.select(
        "line_id", F.size("fields").cast("int").alias("n_fields"), *_SPLIT_COLUMNS, "birth_date"
    )


def parse_roster_csv(lines: DataFrame) -> DataFrame:
    """Named fields of each line cut as CSV, honouring quoted commas.

    Blank lines, header lines and lines whose quote never closes are left
    out; fields the line is too short to hold are null. Values are not
    trimmed.
    """
    rows = csv_rows(lines, "line_id").where(~F.col("blank") & F.col("closed"))
    f = F.col("fields")
    cols = [csv_value(f, POSITION[c]).alias(c) for c in _CSV_COLUMNS]
    return rows.select("line_id", F.size(f).cast("int").alias("n_fields"), *cols)


def athletes_per_country(lines: DataFrame) -> DataFrame:
    """Lines per country (field 7 without quotes, untrimmed); repeats all count."""
    rows = filter_min_fields(split_rows(lines), 8)
    country = strip_quotes(field("fields", 7)).alias("country")
    return count_by(filter_present(rows.select(country), "country"), "country", name="athletes")


def _heights(lines: DataFrame) -> DataFrame:
    rows = filter_min_fields(split_rows(lines), 13)
    return rows.select(parse_number(field("fields", 12)).alias("h"))


def min_height(lines: DataFrame) -> DataFrame:
    """Smallest numeric height strictly between 0 and 500 cm; no row if none."""
    plausible = filter_range(_heights(lines), ["h"], above=0.0, below=MIN_HEIGHT_CEILING)
    return global_min(plausible, "h", "min_height")


def max_weight(lines: DataFrame) -> DataFrame:
    """Largest positive numeric weight, no upper bound; no row if none."""
    rows = filter_min_fields(split_rows(lines), 14)
    w = positive_number(field("fields", 13))
    return global_max(rows.select(w.alias("w")), "w", "max_weight")


def _birth_dates(lines: DataFrame) -> DataFrame:
    rows = compute_once(split_rows(lines), birth=parse_date(strip_quotes(last_field("fields"))))
    return rows.where(F.col("birth").isNotNull())


def youngest_birth_date(lines: DataFrame) -> DataFrame:
    """Latest valid ``yyyy-MM-dd`` birth date in the last field; no row if none."""
    return global_max(_birth_dates(lines), "birth", "birth_date")


def mean_height(lines: DataFrame) -> DataFrame:
    """Mean of positive numeric heights, no upper bound; no row if none."""
    return global_mean(filter_range(_heights(lines), ["h"], above=0.0), "h", "mean_height")


def _gender_share(lines: DataFrame, target: str, trim: bool, name: str, label: str) -> DataFrame:
    rows = filter_min_fields(split_rows(lines), 10)
    raw_country, raw_gender = field("fields", 9), field("fields", 4)
    rows = filter_present(filter_present(rows, raw_country, ["0"]), raw_gender)
    country = strip_quotes(trim_text(raw_country) if trim else raw_country)
    gender = F.lower(trim_text(raw_gender) if trim else raw_gender)
    rows = rows.select(country.alias("country"), gender.alias("gender"))
    shares = category_share(rows, ["country"], "gender", target, ("male", "female"), name)
    return shares.select("country", name, format_share("part", "total", label).alias("label"))


def female_share_by_country(lines: DataFrame) -> DataFrame:
    """Percentage of women among recognised genders per nationality (field 9), trimmed."""
    return _gender_share(lines, "female", True, "female_pct", "Female")


def male_share_by_country(lines: DataFrame) -> DataFrame:
    """Percentage of men among recognised genders per nationality, nothing trimmed.

    On padded input this is not 100 minus the female share: `` Male`` is
    not recognised here.
    """
    return _gender_share(lines, "male", False, "male_pct", "Male")


def tallest_by_country(lines: DataFrame) -> DataFrame:
    """Tallest athlete per country; any numeric height counts; ties go to the smallest name."""
    rows = filter_min_fields(split_rows(lines), 13)
    cand = compute_once(
        rows.select(strip_quotes(field("fields", 7)).alias("country"), field("fields", 1).alias("name"), "fields"),
        max_height=parse_number(field("fields", 12)),
    ).where(F.col("max_height").isNotNull() & (F.col("name") != ""))
    return best_per_group(cand, ["country"], [("max_height", "desc"), ("name", "asc")])


def athlete_ages(lines: DataFrame, as_of: str | None = GAMES_OPENING_DAY) -> DataFrame:
    """Completed years on ``as_of`` of every line with a valid birth date; repeats kept."""
    rows = _birth_dates(lines)
    return rows.select(
        strip_quotes(F.coalesce(field("fields", 1), F.lit(""))).alias("name"),
        age_years("birth", as_of).alias("age"),
    )


def mean_age(lines: DataFrame, as_of: str | None = GAMES_OPENING_DAY) -> DataFrame:
    """Mean of the whole-year ages of ``athlete_ages``; no row if none."""
    return mean_of_ages(athlete_ages(lines, as_of))


def mean_of_ages(ages: DataFrame) -> DataFrame:
    """Mean of an ``age`` column, such as a saved age stage."""
    return global_mean(ages, "age", "mean_age")


def athlete_bmi(lines: DataFrame) -> DataFrame:
    """BMI of every line with positive numeric height (cm) and weight (kg); repeats kept."""
    rows = filter_min_fields(split_rows(lines), 14)
    h, w = positive_number(field("fields", 12)), positive_number(field("fields", 13))
    rows = compute_once(rows, bmi=bmi(h, w))
    return rows.where(F.col("bmi").isNotNull()).select(field("fields", 2).alias("name"), "bmi")


def mean_bmi(lines: DataFrame) -> DataFrame:
    """Mean of the per-line BMIs (not the BMI of mean height and weight); no row if none."""
    return mean_of_bmis(athlete_bmi(lines))


def mean_of_bmis(bmis: DataFrame) -> DataFrame:
    """Mean of a ``bmi`` column, such as a saved BMI stage."""
    return global_mean(bmis, "bmi", "mean_bmi")
