"""Statistical reports against brute-force computations on the same table."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.plans import statistics as st
from podium.plans.snapshot import cleaned_athletes
from podium.sources.tables import read_table


@pytest.fixture(scope="module")
def athletes(spark, sf001):
    return read_table(spark, sf001, "athletes")


def _within_rank(sorted_values, q, value):
    n = len(sorted_values)
    target = math.ceil(q * n)
    tol = math.ceil(0.01 * n)
    lo, hi = max(1, target - tol), min(n, target + tol)
    return value in sorted_values[lo - 1 : hi]


def test_height_quantiles_within_rank_error(athletes):
    truth = {}
    for r in cleaned_athletes(athletes).where("country is not null and h is not null").select("country", "h").collect():
        truth.setdefault(r.country, []).append(r.h)
    got = st.approx_height_quantiles_by_country(athletes).collect()
    assert {r.country for r in got} == set(truth)
    for r in got:
        values = sorted(truth[r.country])
        assert r.athletes == len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _within_rank(values, q, v), (r.country, q, v)


def test_median_age_within_rank_error(spark, athletes):
    rows = st._per_discipline(athletes).where("age is not null").select("discipline", "age").collect()
    truth = {}
    for r in rows:
        truth.setdefault(r.discipline, []).append(r.age)
    got = st.approx_median_age_by_discipline(athletes).collect()
    assert {r.discipline for r in got} == set(truth)
    for r in got:
        values = sorted(truth[r.discipline])
        assert r.athletes == len(values)
        assert _within_rank(values, 0.5, r.median_age)


def test_distinct_names_within_five_percent(spark, sf001):
    lines = read_table(spark, sf001, "roster_lines")
    from podium.sources.roster_lines import csv_rows, field

    rows = csv_rows(lines).where(F.size("fields") >= 7).select(
        F.btrim(field("fields", 6), F.lit(" ")).alias("d"),
        F.upper(F.btrim(field("fields", 1), F.lit(" "))).alias("n"),
    ).where("d != '' and n != ''")
    exact = {r.d: (r.lines, r.names) for r in rows.groupBy("d").agg(
        F.count("*").alias("lines"), F.count_distinct("n").alias("names")).collect()}
    got = st.approx_distinct_names_by_country(lines).collect()
    assert {r.delegation for r in got} == set(exact)
    for r in got:
        lines_exact, names_exact = exact[r.delegation]
        assert r.lines == lines_exact
        assert abs(r.distinct_names - names_exact) <= 0.05 * names_exact


def test_line_fit_matches_numpy(athletes):
    pts = {}
    for r in cleaned_athletes(athletes).where("gender is not null and h is not null and w is not null").collect():
        pts.setdefault(r.gender, []).append((r.h, r.w))
    got = {r.gender: r for r in st.weight_on_height_fit(athletes).collect()}
    assert set(got) == set(pts)
    for g, p in pts.items():
        h, w = np.array(p).T
        slope, intercept = np.polyfit(h, w, 1)
        resid = w - (intercept + slope * h)
        r2 = 1 - (resid @ resid) / ((w - w.mean()) @ (w - w.mean()))
        assert got[g].n == len(h)
        assert got[g].slope == pytest.approx(slope, rel=1e-6)
        assert got[g].intercept == pytest.approx(intercept, rel=1e-6)
        assert got[g].r2 == pytest.approx(r2, rel=1e-6)


def test_fit_needs_two_heights(spark):
    df = spark.createDataFrame(
        [(1, "Male", "180", "80"), (2, "Male", "180", "90"), (3, "Female", "170", "60"), (4, "Female", "160", "60")],
        "athlete_code long, gender string, height string, weight string",
    ).withColumn("birth_date", F.lit(None).cast("string")).withColumn("country", F.lit("X")).withColumn(
        "name", F.lit("n")).withColumn("country_code", F.lit("X")).withColumn(
        "disciplines", F.array().cast("array<string>"))
    got = {r.gender: r for r in st.weight_on_height_fit(df).collect()}
    assert set(got) == {"female"}
    assert got["female"].r2 is None


def _numpy_kmeans(points, centres, rounds=100):
    centres = np.array(centres, dtype=float)
    assign = None
    for _ in range(rounds):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for k in range(len(centres)):
            if (assign == k).any():
                centres[k] = points[assign == k].mean(axis=0)
    counts = np.bincount(assign, minlength=len(centres))
    return centres, counts


def test_clusters_match_brute_force(athletes):
    pts = np.array([(r.h, r.w) for r in cleaned_athletes(athletes).where("h is not null and w is not null").collect()])
    want_c, want_n = _numpy_kmeans(pts, st.CLUSTER_START)
    got = sorted(st.body_measure_clusters(athletes).collect())
    assert [r.cluster for r in got] == [0, 1, 2, 3]
    for r in got:
        assert r.athletes == want_n[r.cluster]
        assert r.centre_height == pytest.approx(want_c[r.cluster][0], rel=1e-9)
        assert r.centre_weight == pytest.approx(want_c[r.cluster][1], rel=1e-9)


def test_gender_model_held_out_accuracy(athletes):
    feats = st.gender_features(athletes).where("gender is not null")
    held = F.abs(F.xxhash64("athlete_code")) % 5 == 0
    model = st.train_gender_model(feats.where(~held))
    test = feats.where(held)
    scored = st.predict_gender(model, test).join(test.select("athlete_code", "gender"), "athlete_code")
    total = scored.count()
    right = scored.where(F.col("predicted_gender") == F.col("gender")).count()
    assert total > 50
    assert right / total >= 0.8


def test_gender_predictions_cover_unrecognised(athletes):
    got = st.gender_from_measures(athletes)
    unrecognised = cleaned_athletes(athletes).where("gender is null").count()
    assert got.count() == unrecognised
    assert set(r.predicted_gender for r in got.collect()) <= {"male", "female"}


def test_clusters_take_very_large_numbers(spark):
    rows = [("9" * 30, "80"), ("181", "80"), ("181", "80"), ("160", "55")]
    got = st.body_measure_clusters(spark.createDataFrame(rows, "height string, weight string")).collect()
    assert sum(r.athletes for r in got) == 4
