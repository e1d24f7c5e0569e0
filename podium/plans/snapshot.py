"""Reports over the athlete snapshot (one row per athlete, fields already split).

The snapshot still carries the dirt of its sources, so every report cleans
what it reads the same way:

* country: double quotes removed, not trimmed, case kept; null, empty and
  the placeholder ``0`` are left out;
* gender: trimmed of characters up to U+0020, ``male``/``female`` ignoring
  case, anything else unrecognised;
* height and weight: plain decimal numbers above zero, else missing;
* birth date: exactly ``yyyy-MM-dd`` and a real day; ages are completed
  years on the as-of day;
* disciplines: each distinct entry, trimmed of spaces and lower-cased,
  once per athlete.

Per-group winners (tallest, youngest, heaviest) use ``best_per_group``,
whose partial aggregate keeps one candidate per group and task, and the
continent report aggregates athletes per delegation code before joining
the delegation list, so the join sees one row per code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.formatting import percentage
from podium.functions.text import (
    clean_country,
    collapse_spaces,
    gender_reading,
    strip_quotes,
    trim_text,
    trim_spaces,
)
from podium.functions.values import (
    GAMES_OPENING_DAY,
    age_years,
    bmi,
    bmi_category,
    parse_date,
    positive_number,
)
from podium.operators.aggregates import count_by, gender_counts
from podium.operators.ranking import best_per_group, top_n

# Width of the age bands, in years.
AGE_BAND_YEARS = 5

# Continent given to athletes whose delegation is not on the list.
UNLISTED = "unlisted"


def discipline_list(disciplines: Column | str) -> Column:
    """Distinct disciplines of one athlete, trimmed and lower-cased, without empties."""
    d = F.col(disciplines) if isinstance(disciplines, str) else disciplines
    cleaned = F.transform(d, lambda x: F.lower(trim_spaces(x)))
    return F.array_distinct(F.filter(cleaned, lambda x: x.isNotNull() & (x != "")))


def cleaned_athletes(athletes: DataFrame, as_of: str | None = GAMES_OPENING_DAY) -> DataFrame:
    """The snapshot with the cleaned columns every report reads."""
    birth = parse_date("birth_date")
    return athletes.select(
        "athlete_code",
        "name",
        "country_code",
        clean_country("country").alias("country"),
        gender_reading("gender").alias("gender"),
        positive_number("height").alias("h"),
        positive_number("weight").alias("w"),
        birth.alias("birth"),
        age_years(birth, as_of).alias("age"),
        "disciplines",
    )


def _with_country(athletes: DataFrame, as_of: str | None = GAMES_OPENING_DAY) -> DataFrame:
    return cleaned_athletes(athletes, as_of).where(F.col("country").isNotNull())


def _per_discipline(athletes: DataFrame, as_of: str | None = GAMES_OPENING_DAY) -> DataFrame:
    rows = cleaned_athletes(athletes, as_of)
    return rows.select("*", F.explode(discipline_list("disciplines")).alias("discipline"))


def country_profile(athletes: DataFrame, as_of: str | None = GAMES_OPENING_DAY) -> DataFrame:
    """One summary row per country: head count, gender split, body measures, mean age and BMI."""
    rows = _with_country(athletes, as_of)
    return (
        rows.groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("athletes"),
            *gender_counts("gender"),
            F.min("h").alias("min_height"),
            F.avg("h").alias("mean_height"),
            F.max("h").alias("max_height"),
            F.max("w").alias("max_weight"),
            F.avg("age").alias("mean_age"),
            F.avg(bmi("h", "w")).alias("mean_bmi"),
        )
        .select(
            "country",
            "athletes",
            "men",
            "women",
            percentage("women", F.col("men") + F.col("women")).alias("female_pct"),
            "min_height",
            "mean_height",
            "max_height",
            "max_weight",
            "mean_age",
            "mean_bmi",
        )
    )


def tallest_by_country_and_gender(athletes: DataFrame) -> DataFrame:
    """Tallest athlete per country and recognised gender; ties go to the smallest code."""
    rows = _with_country(athletes).where(
        F.col("gender").isNotNull() & F.col("name").isNotNull() & (F.col("name") != "")
    )
    best = best_per_group(
        rows.withColumnRenamed("h", "max_height"),
        ["country", "gender"],
        [("max_height", "desc"), ("athlete_code", "asc")],
        ["name"],
    )
    return best.select("country", "gender", "max_height", "athlete_code", "name")


def shortest_by_country(athletes: DataFrame) -> DataFrame:
    """Shortest athlete with a positive height per country; ties go to the smallest code."""
    best = best_per_group(
        _with_country(athletes).withColumnRenamed("h", "min_height"),
        ["country"],
        [("min_height", "asc"), ("athlete_code", "asc")],
        ["name"],
    )
    return best.select("country", "min_height", "athlete_code", "name")


def _by_birth(athletes: DataFrame, direction: str, as_of: str | None) -> DataFrame:
    best = best_per_group(
        _with_country(athletes, as_of).withColumnRenamed("birth", "birth_date"),
        ["country"],
        [("birth_date", direction), ("athlete_code", "asc")],
        ["name", "age"],
    )
    return best.select("country", "birth_date", "athlete_code", "name", "age")


def youngest_by_country(athletes: DataFrame, as_of: str | None = GAMES_OPENING_DAY) -> DataFrame:
    """Youngest athlete per country (latest valid birth date) with age; ties to the smallest code."""
    return _by_birth(athletes, "desc", as_of)


def oldest_by_country(athletes: DataFrame, as_of: str | None = GAMES_OPENING_DAY) -> DataFrame:
    """Oldest athlete per country (earliest valid birth date) with age; ties to the smallest code."""
    return _by_birth(athletes, "asc", as_of)


def athletes_per_discipline(athletes: DataFrame) -> DataFrame:
    """Head count and gender split per discipline; an athlete counts once per discipline."""
    return _per_discipline(athletes).groupBy("discipline").agg(
        F.count(F.lit(1)).alias("athletes"), *gender_counts("gender")
    )


def discipline_body_profile(athletes: DataFrame, as_of: str | None = GAMES_OPENING_DAY) -> DataFrame:
    """Mean height, weight, BMI and age per discipline and recognised gender."""
    rows = _per_discipline(athletes, as_of).where(F.col("gender").isNotNull())
    return rows.groupBy("discipline", "gender").agg(
        F.count(F.lit(1)).alias("athletes"),
        F.avg("h").alias("mean_height"),
        F.avg("w").alias("mean_weight"),
        F.avg(bmi("h", "w")).alias("mean_bmi"),
        F.avg("age").alias("mean_age"),
    )


def heaviest_by_discipline(athletes: DataFrame) -> DataFrame:
    """Heaviest athlete entered in each discipline; ties go to the smallest code."""
    best = best_per_group(
        _per_discipline(athletes).withColumnRenamed("w", "max_weight"),
        ["discipline"],
        [("max_weight", "desc"), ("athlete_code", "asc")],
        ["name"],
    )
    return best.select("discipline", "max_weight", "athlete_code", "name")


def age_band_counts_by_country(athletes: DataFrame, as_of: str | None = GAMES_OPENING_DAY) -> DataFrame:
    """Athletes per country and five-year age band (band 20 holds ages 20 to 24)."""
    rows = _with_country(athletes, as_of).where(F.col("age").isNotNull())
    band = (F.floor(F.col("age") / AGE_BAND_YEARS) * AGE_BAND_YEARS).cast("int")
    return count_by(rows.withColumn("band_start", band), "country", "band_start", name="athletes")


def bmi_category_counts_by_country(athletes: DataFrame) -> DataFrame:
    """Athletes per country in the standard BMI categories."""
    rows = _with_country(athletes).where(F.col("h").isNotNull() & F.col("w").isNotNull())
    return count_by(
        rows.withColumn("category", bmi_category(bmi("h", "w"))), "country", "category", name="athletes"
    )


def country_nationality_mismatch(athletes: DataFrame) -> DataFrame:
    """Athletes per (country, nationality) pair whose two values differ ignoring case."""

    def clean(c: str) -> Column:
        v = trim_text(strip_quotes(c))
        return F.when(~v.isin("", "0"), v)

    rows = athletes.select(clean("country").alias("country"), clean("nationality").alias("nationality"))
    rows = rows.where(
        F.col("country").isNotNull()
        & F.col("nationality").isNotNull()
        & (F.lower("country") != F.lower("nationality"))
    )
    return count_by(rows, "country", "nationality", name="athletes")


def name_key(name: Column | str) -> Column:
    """A name folded for matching: no comma after the surname, single spaces, upper case."""
    n = F.col(name) if isinstance(name, str) else name
    return F.upper(trim_text(collapse_spaces(trim_text(F.translate(n, ",", " ")))))


def shared_names(athletes: DataFrame) -> DataFrame:
    """Name keys held by more than one athlete code, with the delegations involved."""
    rows = athletes.select(name_key("name").alias("name_key"), "country_code").where(
        F.col("name_key").isNotNull() & (F.col("name_key") != "")
    )
    return (
        rows.groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("athletes"), F.count_distinct("country_code").alias("countries"))
        .where(F.col("athletes") >= 2)
    )


def top_countries_by_athletes(athletes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the most athletes; ties in country code-point order."""
    counts = count_by(_with_country(athletes), "country", name="athletes")
    ranked = top_n(counts, n, [F.col("athletes").desc(), F.col("country").asc()])
    return ranked.select("rank", "country", "athletes")


def mean_age_by_country_gender(athletes: DataFrame, as_of: str | None = GAMES_OPENING_DAY) -> DataFrame:
    """Mean whole-year age per country and recognised gender."""
    rows = _with_country(athletes, as_of).where(F.col("gender").isNotNull() & F.col("age").isNotNull())
    return rows.groupBy("country", "gender").agg(
        F.count(F.lit(1)).alias("athletes"), F.avg("age").alias("mean_age")
    )


def athletes_per_birth_year(athletes: DataFrame) -> DataFrame:
    """Athletes born in each year, with the gender split."""
    rows = cleaned_athletes(athletes).where(F.col("birth").isNotNull())
    g = F.col("gender")
    return rows.groupBy(F.year("birth").cast("int").alias("birth_year")).agg(
        F.count(F.lit(1)).alias("athletes"),
        F.count_if(g == "female").alias("women"),
        F.count_if(g == "male").alias("men"),
    )


def measurement_coverage_by_country(athletes: DataFrame) -> DataFrame:
    """Per delegation code, how many athletes have usable height, weight and birth date."""
    rows = cleaned_athletes(athletes)
    has_h, has_w, has_b = F.col("h").isNotNull(), F.col("w").isNotNull(), F.col("birth").isNotNull()
    counts = rows.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("athletes"),
        F.count_if(has_h).alias("with_height"),
        F.count_if(has_w).alias("with_weight"),
        F.count_if(has_b).alias("with_birth_date"),
        F.count_if(has_h & has_w & has_b).alias("complete"),
    )
    return counts.withColumn("complete_pct", percentage("complete", "athletes"))


def athletes_per_continent(athletes: DataFrame, delegations: DataFrame) -> DataFrame:
    """Head count and gender shares per continent through the delegation list.

    Athletes are first counted per delegation code, so the join with the
    delegation list handles one row per code, however many athletes a
    delegation sends.
    """
    per_code = cleaned_athletes(athletes).groupBy("country_code").agg(
        F.count(F.lit(1)).alias("athletes"), *gender_counts("gender")
    )
    listed = delegations.select(F.col("delegation_code").alias("country_code"), "continent")
    joined = per_code.join(listed, "country_code", "left")
    continent = F.coalesce(F.col("continent"), F.lit(UNLISTED)).alias("continent")
    return (
        joined.groupBy(continent)
        .agg(
            F.sum("athletes").alias("athletes"),
            F.sum("men").alias("men"),
            F.sum("women").alias("women"),
        )
        .withColumn("female_pct", percentage("women", F.col("men") + F.col("women")))
    )


def gender_value_variants(athletes: DataFrame) -> DataFrame:
    """Every stored gender spelling with its count and how the share reports read it."""
    counts = count_by(athletes.select(F.col("gender").alias("raw_value")), "raw_value", name="athletes")
    reading = F.coalesce(gender_reading("raw_value"), F.lit("unrecognised"))
    return counts.select(
        "raw_value",
        "athletes",
        reading.alias("reading"),
        F.lower("raw_value").isin("male", "female").alias("untrimmed_ok"),
    )
