"""Exact quartiles against a plain sort, and suspect measures worked out by hand."""

from __future__ import annotations

import random

import pytest

from podium.plans.suspect_measures import exact_quartiles, suspect_measures


@pytest.mark.parametrize("seed", range(5))
def test_quartiles_equal_a_sort(spark, seed):
    pick = random.Random(seed)
    rows = [(g, pick.choice([round(pick.uniform(1, 9), 1), pick.randrange(1, 300), 1e15])) for g in "abc" for _ in range(pick.choice([1, 2, 3, 4, 5, 200]))]
    df = spark.createDataFrame([(g, float(v)) for g, v in rows], "g string, v double")
    for r in exact_quartiles(df, ["g"], "v").collect():
        values = sorted(v for g, v in rows if g == r.g)
        n = len(values)
        assert (r.q1, r.q3) == (values[(n + 3) // 4 - 1], values[(3 * n + 3) // 4 - 1])


def test_suspects_by_hand(spark):
    men = [(i, "Male", str(h), None) for i, h in enumerate([165, 170, 175, 180, 180, 140, 210])]
    odd = [(10, " MALE\t", "1.75", "NA"), (11, "male", "2.5", ""), (12, "Male", "600", "0"), (13, "X", "1", "1"), (14, None, "1", "1")]
    women = [(20 + i, "female", None, w) for i, w in enumerate(["60", "60", " 60 ", "60.0", "61"])]
    rows = spark.createDataFrame(men + odd + women, "athlete_code long, gender string, height string, weight string")
    found = {(r.athlete_code, r.measure): tuple(r)[2:] for r in suspect_measures(rows).collect()}
    # Ten heights in order: 1.75 2.5 140 165 170 175 180 180 210 600; ranks 3 and 8 give 140 and 180.
    assert found == {
        (12, "height"): ("male", 600.0, 20.0, 300.0, None),
        (10, "height"): ("male", 1.75, 20.0, 300.0, 175.0),
        (11, "height"): ("male", 2.5, 20.0, 300.0, 250.0),
        (24, "weight"): ("female", 61.0, 60.0, 60.0, None),
    }
    assert suspect_measures(rows.limit(0)).count() == 0
