"""Reports on squads and events: who joins and leaves, who takes part, and which events share athletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.text import gender_reading, trim_spaces
from podium.functions.values import positive_number, utc_day

SQUAD = ("delegation_code", "squad_no")


def weekly_roster_changes(entries: DataFrame) -> DataFrame:
    """Athletes added, dropped and re-measured between successive squad lists, per delegation and week.

    Lists follow each other by delivery, however late they were loaded. A week starts on Monday
    (UTC). An athlete twice on a list counts once, by the last row loaded.
    """
    lists = entries.select(*SQUAD, "delivered_at").distinct()
    order = Window.partitionBy(*SQUAD).orderBy("delivered_at")
    lists = lists.select(
        *SQUAD, "delivered_at", F.lag("delivered_at").over(order).alias("before"), F.lead("delivered_at").over(order).alias("after")
    )
    member = entries.groupBy(*SQUAD, "delivered_at", "athlete_code").agg(
        F.max_by(F.struct(positive_number("height").alias("h"), positive_number("weight").alias("w")), "entry_id").alias("own")
    )
    # Each athlete meets the list after theirs: there they are either matched or missing.
    held = member.join(lists, [*SQUAD, "delivered_at"])
    by_athlete = Window.partitionBy(*SQUAD, "athlete_code").orderBy("delivered_at")
    held = held.select(
        *SQUAD, "delivered_at", "before", "after", "own",
        F.lag(F.struct("delivered_at", "own")).over(by_athlete).alias("last"), F.lead("delivered_at").over(by_athlete).alias("next"),
    )
    stayed = F.coalesce(F.col("last.delivered_at") == F.col("before"), F.lit(False))
    differs = lambda c: F.coalesce(F.col(f"own.{c}") != F.col(f"last.own.{c}"), F.lit(False))
    number = lambda c: c.cast("long")
    zero = F.lit(0).cast("long")
    changes = held.select(
        "delegation_code", F.col("delivered_at").alias("at"), zero.alias("lists"),
        number(F.col("before").isNotNull() & ~stayed).alias("added"), zero.alias("dropped"),
        number(stayed & (differs("h") | differs("w"))).alias("remeasured"),
    )
    gone = held.where(F.col("after").isNotNull() & ~F.equal_null("next", "after")).select(
        "delegation_code", F.col("after").alias("at"), zero.alias("lists"), zero.alias("added"), F.lit(1).cast("long").alias("dropped"), zero.alias("remeasured")
    )
    counted = lists.select(
        "delegation_code", F.col("delivered_at").alias("at"), F.lit(1).cast("long").alias("lists"), *[zero.alias(c) for c in ("added", "dropped", "remeasured")]
    )
    week = F.trunc(utc_day("at"), "week").alias("week_start")
    sums = [F.sum(c).alias(c) for c in ("lists", "added", "dropped", "remeasured")]
    return changes.unionByName(gone).unionByName(counted).groupBy("delegation_code", week).agg(*sums)


def participation_table(athletes: DataFrame) -> DataFrame:
    """Athletes per delegation, discipline and gender with all subtotals; null stands for all.

    Nobody is counted twice in a total: totals over disciplines count athletes, not entries.
    """
    named = F.filter(F.transform("disciplines", lambda d: F.lower(trim_spaces(d))), lambda d: d != "")
    rows = athletes.select(
        F.col("country_code").alias("delegation"),
        F.coalesce(gender_reading("gender"), F.lit("unrecognised")).alias("gender"),
        F.array_distinct(named).alias("disciplines"),
    )
    entered = rows.select("delegation", "gender", F.explode("disciplines").alias("discipline"))
    count, all_delegations = F.count(F.lit(1)).alias("athletes"), F.grouping("delegation").alias("whole")
    totals = rows.cube("delegation", "gender").agg(count, all_delegations).withColumn("discipline", F.lit(None).cast("string"))
    # A cube over the discipline too would add up entries, so its own totals are left out.
    parts = entered.cube("delegation", "gender", "discipline").agg(count, all_delegations).where("discipline is not null")
    found = totals.unionByName(parts).where("(delegation is not null or whole = 1) and athletes > 0")
    return found.select("delegation", "discipline", "gender", "athletes")


def event_clashes(athletes: DataFrame) -> DataFrame:
    """Pairs of events with athletes entered in both, and their share of the smaller event."""
    events = F.array_distinct(F.filter(F.transform("events", trim_spaces), lambda e: e != ""))
    entered = athletes.select("country_code", F.array_sort(events).alias("events"))
    sizes = entered.select(F.explode("events").alias("event")).groupBy("event").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        entered.select("country_code", "events", F.posexplode("events").alias("at", "event_a"))
        .select("country_code", "event_a", F.explode(F.slice("events", F.col("at") + 2, F.size("events"))).alias("event_b"))
        .groupBy("event_a", "event_b")
        .agg(F.count(F.lit(1)).alias("athletes"), F.count_distinct("country_code").alias("delegations"))
    )
    size = lambda side: sizes.select(F.col("event").alias(f"event_{side}"), F.col("n").alias(f"n_{side}"))
    share = 100 * F.col("athletes") / F.least("n_a", "n_b")
    return pairs.join(size("a"), "event_a").join(size("b"), "event_b").select(
        "event_a", "event_b", "athletes", "delegations", share.alias("share_pct")
    )
