"""Every version of each athlete's roster line, with the period in which it was current.

A history is written once and then brought up to date with newly loaded
lines: only athletes with new lines are worked on, and their stored versions
stand in for the lines behind them. A stored version doesn't tell when each of
its deliveries came. If a late line with another text falls inside one, that
athlete's history is built again from the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.successive import number_runs
from podium.plans.quality import coded_lines

COLUMNS = ("code", "version", "line", "valid_from", "valid_to", "deliveries")
# Where a version's deliveries begin and end; kept in a written history for its upkeep.
_UPKEEP = ("first_id", "last_at", "last_id")
# A code with more lines than this is spread over several tasks, at the price of more shuffles for its lines.
BUSY_CODE = 100_000


def _deliveries(lines: DataFrame) -> DataFrame:
    """Each line with an athlete code, as a version that was delivered once."""
    return coded_lines(lines).select(
        "code", "line", F.col("loaded_at").alias("valid_from"), F.col("line_id").alias("first_id"),
        F.col("loaded_at").alias("last_at"), F.col("line_id").alias("last_id"), F.lit(1).cast("long").alias("deliveries"),
    )


def _join_runs(numbered: DataFrame) -> DataFrame:
    """One row per version: its line, its first and last delivery, and their number."""
    return numbered.groupBy("code", "version").agg(
        F.any_value("line").alias("line"),
        F.min(F.struct("valid_from", "first_id")).alias("first"),
        F.max(F.struct("last_at", "last_id")).alias("last"),
        F.sum("deliveries").alias("deliveries"),
    )


def _few_versions(pieces: DataFrame) -> DataFrame:
    """Versions with the ``next`` one's start, for codes whose pieces fit into one task: all steps share one shuffle."""
    in_order = Window.partitionBy("code").orderBy("valid_from", "first_id")
    opens = ~F.equal_null(F.lag("line").over(in_order), F.col("line"))
    opened = pieces.withColumn("opens", opens.cast("long"))
    found = _join_runs(opened.withColumn("version", F.sum("opens").over(in_order)))
    return found.withColumn("next", F.lead("first").over(Window.partitionBy("code").orderBy("version")))


def _many_versions(pieces: DataFrame) -> DataFrame:
    """The same for codes with any number of pieces, which are never put in order in one task."""
    numbered = number_runs(pieces, "code", "valid_from", "first_id", "line").withColumnRenamed("run", "version")
    found = _join_runs(numbered)
    later = found.select("code", (F.col("version") - 1).alias("version"), F.col("first").alias("next"))
    return found.join(later, ["code", "version"], "left")


def _with_periods(found: DataFrame) -> DataFrame:
    """Versions that each end where the next begins. ``torn`` marks a version that another one begins inside."""
    return found.select(
        "code", "version", "line", "first.valid_from", F.col("next.valid_from").alias("valid_to"), "deliveries",
        "first.first_id", "last.last_at", "last.last_id",
        F.coalesce(
            F.struct(F.col("last.last_at").alias("at"), F.col("last.last_id").alias("id"))
            > F.struct(F.col("next.valid_from").alias("at"), F.col("next.first_id").alias("id")),
            F.lit(False),
        ).alias("torn"),
    )


def record_history(lines: DataFrame) -> DataFrame:
    """Versions of each athlete code's line, numbered by load time.

    Has COLUMNS and, for ``update_history``, when and with which line the deliveries began and ended. A
    return to an earlier text is a new version; ``valid_to`` is null for the current one. Lines without a load time
    are left out.
    """
    pieces = _deliveries(lines).where(F.col("valid_from").isNotNull())
    # At most one code for every BUSY_CODE lines, so the list stays small enough to send to every task.
    busy = F.broadcast(pieces.groupBy("code").count().where(F.col("count") > BUSY_CODE).select("code"))
    few = _few_versions(pieces.join(busy, "code", "left_anti"))
    many = _many_versions(pieces.join(busy, "code", "left_semi"))
    return _with_periods(few.unionByName(many)).drop("torn")


def update_history(history: DataFrame, new_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """``history`` with ``new_lines`` put in their place, the same as the history of ``lines``.

    ``lines`` holds all lines, new ones included; it is read for athletes whose stored versions can't be
    split. No line may be in ``history`` and ``new_lines`` both.
    """
    fresh = _deliveries(new_lines)
    touched = fresh.select("code").distinct()
    held = history.join(touched, "code", "left_semi").select("code", "line", "valid_from", *_UPKEEP, "deliveries")
    merged = _with_periods(_many_versions(held.unionByName(fresh)))
    torn = merged.where("torn").select("code").distinct()
    rebuilt = _with_periods(_many_versions(_deliveries(lines).join(torn, "code", "left_semi")))
    kept = history.join(touched, "code", "left_anti")
    return kept.unionByName(merged.join(torn, "code", "left_anti").drop("torn")).unionByName(rebuilt.drop("torn"))
