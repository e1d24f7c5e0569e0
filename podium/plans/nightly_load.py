"""Loading roster files night by night, with an account of every line.

A night's load checks the new lines, sets bad ones aside, merges the others
into the current roster and rebuilds the reports. All of that goes to new
folders. Only then is one entry added to the ledger, which names the folders that
hold each table from then on. So the tables change together: a load that stopped
anywhere before has changed nothing, and running it again loads its lines once.

Nothing that an earlier load wrote is changed or deleted; ``folders_in_use`` tells what to keep.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from podium.functions.values import GAMES_OPENING_DAY
from podium.operators.once import compute_once
from podium.operators.ranking import best_per_group
from podium.operators.successive import number_runs
from podium.plans.quality import failing_reason
from podium.plans.roster_runner import run_roster_jobs
from podium.sinks.parts import part_of, read_note, read_parts, update_parts, write_note
from podium.sources.roster_lines import csv_value, cut_csv

# Parts of the current roster; a load writes only those that its athletes fall into.
ROSTER_PARTS = 32
COUNTS = ("header_lines", "rejected_lines", "new_athletes", "changed_lines", "unchanged_lines")
_NOTHING_LOADED = {"until": None, "as_of": None, "roster": {}, "counts": [], "quarantine": [], "reports": None}


def _entry_path(work_dir: str, number: int) -> str:
    return os.path.join(work_dir, "ledger", f"{number:08d}.json")


def latest_entry(spark: SparkSession, work_dir: str) -> tuple[int, dict]:
    """Number and content of the ledger's last entry; 0 before the first load."""
    number, entry = 0, _NOTHING_LOADED
    while (found := read_note(spark, _entry_path(work_dir, number + 1))) is not None:
        number, entry = number + 1, found
    return number, entry


def check_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``sort`` (header, rejected or accepted), the ``reason`` of a rejection and the athlete's ``code``.

    Codes are compared as numbers of any size: digits without leading zeros.
    """
    rows = compute_once(cut_csv(lines, "line_id", "file_name", "line_no", "loaded_at"), reason=failing_reason())
    sort = F.when(F.col("header"), "header").when(F.col("reason").isNotNull(), "rejected").otherwise("accepted")
    code = F.regexp_replace(csv_value("fields", 0), "^0+(?=.)", "")
    return rows.select(
        "line_id", "file_name", "line_no", "loaded_at", F.when(sort == "accepted", F.col("text")).alias("line"),
        F.when(sort == "rejected", F.col("reason")).alias("reason"), F.when(sort == "accepted", code).alias("code"), sort.alias("sort"),
    )


def count_lines(checked: DataFrame, standing: DataFrame | None) -> DataFrame:
    """Lines of each sort per file. ``standing`` has the accepted line last before these for each athlete."""
    zero = {name: F.lit(0).cast("long").alias(name) for name in COUNTS}
    count = lambda name, condition: F.count_if(condition).alias(name)
    accepted = checked.where("sort = 'accepted'").select("code", "loaded_at", "line_id", "line", "file_name", F.lit(True).alias("fresh"))
    if standing is not None:
        earlier = standing.join(accepted.select("code").distinct(), "code", "left_semi")
        accepted = accepted.unionByName(earlier.select("code", "loaded_at", "line_id", "line", "file_name", F.lit(False).alias("fresh")))
    ordered = number_runs(accepted, "code", "loaded_at", "line_id", "line", ["file_name", "fresh"]).where("fresh")
    first = (F.col("run") == 1) & F.col("opens")
    merged = ordered.groupBy("file_name").agg(
        count("new_athletes", first), count("changed_lines", F.col("opens") & ~first), count("unchanged_lines", ~F.col("opens"))
    )
    others = checked.where("sort != 'accepted'").groupBy("file_name").agg(
        count("header_lines", F.col("sort") == "header"), count("rejected_lines", F.col("sort") == "rejected")
    )
    both = others.select("file_name", "header_lines", "rejected_lines", *[zero[c] for c in COUNTS[2:]]).unionByName(
        merged.select("file_name", *[zero[c] for c in COUNTS[:2]], *COUNTS[2:])
    )
    return both.groupBy("file_name").agg(*[F.sum(c).alias(c) for c in COUNTS])


def _latest(standing: DataFrame | None, accepted: DataFrame) -> DataFrame:
    columns = ["code", "loaded_at", "line_id", "file_name", "line"]
    rows = accepted.select(columns) if standing is None else standing.select(columns).unionByName(accepted.select(columns))
    return best_per_group(rows, ["code"], [("loaded_at", "desc"), ("line_id", "desc")], ["file_name", "line"])


def load_night(
    spark: SparkSession, source: str, work_dir: str, until: dt.datetime | None = None, as_of: str = GAMES_OPENING_DAY
) -> bool:
    """Load the ``roster_lines`` rows under ``source`` that came in since the last load and before ``until`` (UTC).

    Without ``until``, all that are there; then no further line may come in with the load time of the last one.
    False if there was nothing to do: no new line, and reports as of the same day.
    """
    number, entry = latest_entry(spark, work_dir)
    lines = spark.read.parquet(source)
    micros = F.unix_micros("loaded_at")
    if until is not None:
        lines = lines.where(F.col("loaded_at") < F.lit(until.replace(tzinfo=dt.timezone.utc)))
    new = lines.where(micros.isNotNull() if entry["until"] is None else micros > entry["until"])
    arrived = not new.isEmpty()
    if not arrived and (entry["as_of"] == as_of or entry["until"] is None):
        return False
    folder = os.path.join(work_dir, "loads", uuid.uuid4().hex)
    place = lambda name: os.path.join(folder, name)
    after = entry | {"as_of": as_of, "reports": place("reports")}
    if arrived:
        # Noted while the lines are checked, which saves reading them again for it.
        seen, part = Observation(), F.when(F.col("sort") == "accepted", part_of(["code"], ROSTER_PARTS))
        noted = check_lines(new).observe(seen, F.max(micros).alias("until"), F.collect_set(part).alias("parts"))
        noted.write.partitionBy("sort").parquet(place("checked"))
        after["until"] = seen.get["until"]
        checked = spark.read.parquet(place("checked"))
        count_lines(checked, read_parts(spark, entry["roster"])).write.parquet(place("counts"))
        after |= {"counts": [*entry["counts"], place("counts")], "quarantine": [*entry["quarantine"], place("quarantine")]}
        rejected = checked.where("sort = 'rejected'").select("line_id", "file_name", "line_no", "reason")
        rejected.write.parquet(place("quarantine"))
        accepted = checked.where("sort = 'accepted'")
        after["roster"] = update_parts(
            spark, entry["roster"], accepted, ["code"], ROSTER_PARTS, place("roster"), _latest, seen.get["parts"]
        )
    # Lines that arrive while this load runs are left for the next one.
    run_roster_jobs(spark, lines.where(micros <= after["until"]), source, after["reports"], as_of)
    if not write_note(spark, _entry_path(work_dir, number + 1), after):
        raise RuntimeError(f"another load has finished in {work_dir} meanwhile; run this one again")
    return True


def loaded_files(spark: SparkSession, work_dir: str) -> DataFrame:
    """What became of every loaded line, per file: ``lines`` is the sum of the five counts."""
    _, entry = latest_entry(spark, work_dir)
    counts = spark.read.schema("file_name string, " + ", ".join(f"{c} long" for c in COUNTS)).parquet(*entry["counts"])
    total = counts.groupBy("file_name").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return total.select("file_name", sum(F.col(c) for c in COUNTS).alias("lines"), *COUNTS)


def current_roster(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """The latest accepted line of every athlete; None before the first one."""
    return read_parts(spark, latest_entry(spark, work_dir)[1]["roster"])


def quarantined_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every rejected line with its reason."""
    schema = "line_id long, file_name string, line_no int, reason string"
    return spark.read.schema(schema).parquet(*latest_entry(spark, work_dir)[1]["quarantine"])


def folders_in_use(spark: SparkSession, work_dir: str) -> set[str]:
    """Folders that the tables now lie in; all others below ``loads`` are left from earlier or stopped loads."""
    _, entry = latest_entry(spark, work_dir)
    return {*entry["roster"].values(), *entry["counts"], *entry["quarantine"]} | ({entry["reports"]} if entry["reports"] else set())
