"""Data-quality checks on delivered roster lines and files.

These reports find what is wrong with a delivery before the head-count and
measurement reports are trusted: lines that cannot serve as athlete
records, files whose received lines differ from what was announced, lines
delivered twice or loaded again later, athletes whose deliveries disagree,
and delegation codes nobody has registered. They also keep the current
line per athlete code from repeated and corrected deliveries, and count
athletes per country with quotes honoured and over the current roster.

Reports that read fields cut lines as CSV (quotes honoured). Every aggregation is a
``groupBy`` with partial aggregation before the shuffle; joins are between
already aggregated tables (one row per file or per code), so their size
follows the number of files or codes, not the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.text import is_blank_line, trim_spaces
from podium.functions.values import parse_date, parse_number, positive_number
from podium.operators.once import compute_once
from podium.operators.ranking import best_per_group
from podium.sources.roster_lines import (
    POSITION,
    csv_field_at,
    csv_lines,
    csv_rows,
    csv_value,
    first_csv_field,
    is_csv_header,
    line_text,
)

# Number of fields of a complete roster line.
FULL_WIDTH = len(POSITION)

# Reasons a line is set aside, in the order they are tested.
REASONS = (
    "blank",
    "unclosed_quote",
    "short",
    "bad_code",
    "bad_height",
    "bad_weight",
    "bad_birth_date",
)

_DIGITS = r"\A[0-9]+\z"


def _bad_measure(value: Column) -> Column:
    return (value != "") & parse_number(value).isNull()


def failing_reason() -> Column:
    """The first reason why a cut line (see ``csv_rows``) can't serve as an athlete record; null if it can."""
    f = F.col("fields")
    return (
        F.when(F.col("blank"), "blank")
        .when(~F.col("closed"), "unclosed_quote")
        .when(F.size(f) < FULL_WIDTH, "short")
        .when(~csv_value(f, POSITION["code"]).rlike(_DIGITS), "bad_code")
        .when(_bad_measure(csv_value(f, POSITION["height"])), "bad_height")
        .when(_bad_measure(csv_value(f, POSITION["weight"])), "bad_weight")
        .when(parse_date(csv_value(f, POSITION["birth_date"])).isNull(), "bad_birth_date")
    )


def classify_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Every non-header line with ``reason`` (null for a line that passes), its fields and the ``keep`` columns."""
    return compute_once(csv_rows(lines, "line_id", "file_name", "line_no", *keep), reason=failing_reason())


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot serve as athlete records, with the first failing reason."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "file_name", "line_no", "reason")
    )


def clean_athlete_lines(lines: DataFrame) -> DataFrame:
    """Lines that pass every check, as named text fields."""
    rows = classify_lines(lines).where(F.col("reason").isNull())
    f = F.col("fields")
    return rows.select(
        "line_id", "file_name", "line_no", *[csv_value(f, i).alias(name) for name, i in POSITION.items()]
    )


def file_completeness_check(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each announced or received file with received and declared line counts and a status.

    A line loaded twice counts once (distinct ``line_no``); header and
    blank lines count, since the sender's declared count includes them.
    """
    received = lines.groupBy("file_name").agg(F.count_distinct("line_no").alias("received_lines"))
    manifest = files.select(
        "file_name", "delegation_code", "declared_lines", F.lit(True).alias("announced")
    )
    joined = manifest.join(received, "file_name", "full_outer")
    got = F.coalesce(F.col("received_lines"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("announced").isNull(), "unannounced")
        .when(got == 0, "missing")
        .when(F.col("declared_lines").isNull(), "undeclared")
        .when(F.col("declared_lines") != got, "mismatch")
        .otherwise("ok")
    )
    return joined.select(
        "file_name",
        "delegation_code",
        F.col("declared_lines").cast("int").alias("declared_lines"),
        got.alias("received_lines"),
        status.alias("status"),
    )


def coded_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines whose first CSV field is an athlete code of ASCII digits."""
    rows = lines.select("line_id", "file_name", "loaded_at", line_text("line").alias("line"))
    rows = compute_once(rows, code_text=first_csv_field("line"))
    code = F.when(F.col("code_text").rlike(_DIGITS), F.col("code_text").try_cast("long"))
    rows = compute_once(rows, code=code)
    return rows.where(F.col("code").isNotNull()).select(
        "code", "line_id", "file_name", "loaded_at", "line"
    )


def latest_per_code(coded: DataFrame) -> DataFrame:
    """Per code, the line with the latest ``loaded_at`` (larger ``line_id`` on a tie).

    ``deliveries`` counts the lines merged into the row. The input may
    itself be a previous result (with a ``deliveries`` column), which makes
    this the merge step of an incremental upsert: merging the current table
    with newly loaded lines gives the same table as one pass over all lines.
    """
    if "deliveries" not in coded.columns:
        coded = coded.withColumn("deliveries", F.lit(1).cast("long"))
    best = best_per_group(
        coded,
        ["code"],
        [("loaded_at", "desc"), ("line_id", "desc")],
        ["file_name", "line"],
        also=[F.sum("deliveries").alias("deliveries")],
    )
    return best.select("code", "line_id", "file_name", "loaded_at", "line", "deliveries")


def latest_athlete_lines(lines: DataFrame) -> DataFrame:
    """One current roster line per athlete code from repeated and corrected deliveries."""
    return latest_per_code(coded_lines(lines))


def _text_key(text: Column) -> list[Column]:
    return [
        F.xxhash64(text).alias("k1"),
        F.hash(text).alias("k2"),
        F.length(text).alias("k3"),
    ]


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line texts delivered more than once, with copy and file counts and load times.

    Most lines are unique, so shuffling every 2 KB text to find the few
    repeats would move the whole input. Lines are first counted per compact
    key (two independent hashes and the length, about 20 bytes); only rows
    whose key occurs twice or more go on to be grouped by their full text.
    Equal texts always share a key, so no repeat is missed, and the final
    grouping by text keeps distinct texts apart even if their keys collide.
    """
    rows = csv_lines(lines, "file_name", "loaded_at").where(~F.col("blank"))
    keyed = rows.select("*", *_text_key(F.col("text")))
    repeated = (
        keyed.groupBy("k1", "k2", "k3").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    )
    candidates = keyed.join(repeated.select("k1", "k2", "k3"), ["k1", "k2", "k3"], "left_semi")
    return (
        candidates.groupBy(F.col("text").alias("line"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_name").alias("files"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("copies") >= 2)
    )


def conflicting_athlete_records(lines: DataFrame) -> DataFrame:
    """Athlete codes whose complete lines disagree on height or weight."""
    rows = csv_rows(lines).where(F.size("fields") >= FULL_WIDTH)
    code = csv_value("fields", POSITION["code"])
    h_text = trim_spaces(csv_value("fields", POSITION["height"]))
    w_text = trim_spaces(csv_value("fields", POSITION["weight"]))
    measured = rows.where(code.rlike(_DIGITS)).select(
        code.try_cast("long").alias("code"),
        h_text.alias("h_text"),
        w_text.alias("w_text"),
        positive_number(csv_value("fields", POSITION["height"])).alias("h"),
    )
    # Distinct pairs per code are counted from a per-(code, pair) pre-aggregate,
    # so no code's pairs are ever gathered in one place.
    per_pair = measured.groupBy("code", "h_text", "w_text").agg(
        F.count(F.lit(1)).alias("lines"), F.min("h").alias("min_h"), F.max("h").alias("max_h")
    )
    return (
        per_pair.groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("lines").alias("lines"),
            F.min("min_h").alias("min_height"),
            F.max("max_h").alias("max_height"),
        )
        .where((F.col("versions") >= 2) & F.col("code").isNotNull())
    )


def unknown_delegation_codes(lines: DataFrame, files: DataFrame, delegations: DataFrame) -> DataFrame:
    """Delegation codes seen in lines or the file manifest but missing from the delegation list."""
    coded = compute_once(
        csv_lines(lines), delegation_code=trim_spaces(csv_field_at("text", POSITION["country_code"]))
    )
    line_codes = (
        coded.select("delegation_code")
        .where(F.col("delegation_code").isNotNull() & (F.col("delegation_code") != ""))
        .groupBy("delegation_code")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    file_codes = (
        files.select(trim_spaces("delegation_code").alias("delegation_code"))
        .where(F.col("delegation_code").isNotNull() & (F.col("delegation_code") != ""))
        .groupBy("delegation_code")
        .agg(F.count(F.lit(1)).alias("files"))
    )
    known = delegations.select("delegation_code").where(F.col("delegation_code").isNotNull())
    return (
        line_codes.join(file_codes, "delegation_code", "full_outer")
        .join(known, "delegation_code", "left_anti")
        .select(
            "delegation_code",
            F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
            F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        )
    )



def athletes_per_country_csv(lines: DataFrame) -> DataFrame:
    """Lines per country with quoted commas honoured (CSV field 7, untrimmed).

    Unlike the plain-split head count, a quoted ``"SURNAME, Given"`` does
    not move the line to a wrong country. Header and blank lines, lines
    with fewer than 8 CSV fields and empty countries are left out.
    """
    rows = compute_once(csv_lines(lines), country=csv_field_at("text", POSITION["country"]))
    counted = rows.where(~F.col("blank") & F.col("country").isNotNull() & (F.col("country") != ""))
    return counted.groupBy("country").agg(F.count(F.lit(1)).alias("athletes"))


def current_athletes_per_country(lines: DataFrame) -> DataFrame:
    """Athletes per country on the current roster: one latest line per athlete code.

    Re-deliveries and corrections of the same athlete count once, under the
    country of the athlete's current line (CSV field 7, untrimmed).
    """
    current = latest_athlete_lines(lines)
    countries = current.select(csv_field_at("line", POSITION["country"]).alias("country"))
    counted = countries.where(F.col("country").isNotNull() & (F.col("country") != ""))
    return counted.groupBy("country").agg(F.count(F.lit(1)).alias("athletes"))


def reloaded_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines loaded more than once (same file and line number), with the reload delay.

    One row per (file_name, line_no) loaded at least twice: loads, first and
    last ``loaded_at``, the file's announced ``delivered_at`` (null when the
    file was not announced) and ``delay_hours`` from delivery to the last
    load. Loads are counted per line before the manifest is joined, so the
    join sees one row per reloaded line and one per file.
    """
    per_line = (
        lines.groupBy("file_name", "line_no")
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("loads") >= 2)
    )
    manifest = files.select("file_name", "delivered_at")
    joined = per_line.join(manifest, "file_name", "left")
    delay = (F.unix_micros("last_loaded_at") - F.unix_micros("delivered_at")) / 3.6e9
    return joined.select(
        "file_name",
        "line_no",
        "loads",
        "first_loaded_at",
        "last_loaded_at",
        "delivered_at",
        delay.alias("delay_hours"),
    )


def lines_per_file(lines: DataFrame) -> DataFrame:
    """Per roster file: rows, distinct line numbers, header and blank rows, first and last load.

    The batch counterpart of the streaming per-file report, for backfills
    and checks: the same final table from one aggregation over all lines.
    """
    text = line_text("line")
    flagged = lines.select(
        "file_name",
        "line_no",
        "loaded_at",
        is_csv_header(text).alias("is_header"),
        is_blank_line(text).alias("is_blank"),
    )
    return flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.count_if("is_header").alias("header_lines"),
        F.count_if("is_blank").alias("blank_lines"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
