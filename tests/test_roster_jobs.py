"""The ten roster jobs on small hand-checked inputs.

The ten golden lines below are made up for the test; every expected value
was worked out by hand from the rules in the job docstrings.
"""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from podium.plans import roster_jobs as rj
from podium.plans.report_text import all_reports_text

GOLDEN = [
    "1,ALVES Ana,ALVES A,x,Female,x,x,Brazil,x,Brazil,x,x,160,64,judo,2000-07-26",
    '2,BRAGA Bruno,BRAGA B,x,Male,x,x,Brazil,x,Brazil,x,x,200,100,"swim,dive",2000-07-27',
    '3,COSTA Caio,COSTA C,x,MALE,x,x,"Brazil",x,"Brazil",x,x,0,0,judo,1990-01-01',
    '4,DOI Emi,DOI E,x,female,x,x,Japan,x,Japan,x,x,150,45,skate,"2010-03-15"',
    "5,ENDO Ken,ENDO K,x, Male,x,x,Japan,x,Japan,x,x,180,,judo,1996-02-29",
    "6,FAYE Awa,FAYE A,x,Female,x,x,France,x,Senegal,x,x,175,NA,run,1998-12-31",
    "7,GIL Rui,GIL R,x,Male,x,x,Chad,x,0,x,x,0,120,lift,1985-05-05",
    "8,HALE Sam,HALE S,x,X,x,x,Fiji,x,Fiji,x,x,,70,sail,2002-10-10",
    "9,IVO Lee,IVO L,x,Male,x,x,,x,,x,x,190,0,row,1999-09-09",
    "10,ALVES Ana,ALVES A,x,Female,x,x,Brazil,x,Portugal,x,x,160,48,judo,2004-01-20",
]

AS_OF = "2024-07-26"


def lines_df(spark, lines):
    return spark.createDataFrame([(i + 1, text) for i, text in enumerate(lines)], "line_id long, line string")


@pytest.fixture(scope="module")
def golden(spark):
    return lines_df(spark, GOLDEN)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_athletes_per_country(golden):
    assert rows(rj.athletes_per_country(golden)) == [
        ("Brazil", 4), ("Chad", 1), ("Fiji", 1), ("France", 1), ("Japan", 2)
    ]


def test_single_values(golden):
    assert rows(rj.min_height(golden)) == [(150.0,)]
    assert rows(rj.max_weight(golden)) == [(120.0,)]
    assert rows(rj.youngest_birth_date(golden)) == [(dt.date(2010, 3, 15),)]
    assert rows(rj.mean_height(golden))[0][0] == pytest.approx(1215 / 7)


def test_female_share(golden):
    got = {r.country: r.label for r in rj.female_share_by_country(golden).collect()}
    assert got == {
        "Brazil": "Female: 33.33%",
        "Fiji": "No athletes",
        "Japan": "Female: 50.00%",
        "Portugal": "Female: 100.00%",
        "Senegal": "Female: 100.00%",
    }


def test_male_share_is_untrimmed(golden):
    got = {r.country: (r.label, r.male_pct) for r in rj.male_share_by_country(golden).collect()}
    assert got["Brazil"][0] == "Male: 66.67%"
    assert got["Fiji"] == ("No athletes", None)
    # " Male" is not recognised without trimming, so Japan is all women.
    assert got["Japan"] == ("Male: 0.00%", 0.0)
    assert got["Portugal"][0] == got["Senegal"][0] == "Male: 0.00%"


def test_tallest_by_country(golden):
    assert rows(rj.tallest_by_country(golden)) == [
        ("", 190.0, "IVO Lee"),
        ("Brazil", 200.0, "BRAGA Bruno"),
        ("Chad", 0.0, "GIL Rui"),
        ("France", 175.0, "FAYE Awa"),
        ("Japan", 180.0, "ENDO Ken"),
    ]


def test_ages_and_mean(golden):
    ages = [r.age for r in rj.athlete_ages(golden, AS_OF).orderBy("name", "age").collect()]
    assert sorted(ages) == sorted([24, 23, 34, 14, 28, 25, 39, 21, 24, 20])
    assert rows(rj.mean_age(golden, AS_OF))[0][0] == pytest.approx(25.2)


def test_bmi_and_mean(golden):
    got = sorted((r.name, round(r.bmi, 9)) for r in rj.athlete_bmi(golden).collect())
    assert got == sorted([("ALVES A", 25.0), ("BRAGA B", 25.0), ("DOI E", 20.0), ("ALVES A", 18.75)])
    assert rows(rj.mean_bmi(golden))[0][0] == pytest.approx(22.1875)


def test_report_lines(golden):
    got = {}
    for r in all_reports_text(golden, AS_OF).collect():
        got.setdefault(r.job, set()).add(r.line)
    assert got["min_height"] == {"min height: \t150.0"}
    assert got["max_weight"] == {"max weight: \t120.0"}
    assert got["youngest_birth_date"] == {"2010-03-15"}
    assert got["mean_height"] == {"media\t173.57143"}
    assert got["mean_age"] == {"media idade = \t25.2"}
    assert got["mean_bmi"] == {"media imc = \t22.1875"}
    assert "Brazil\t{max height = 200.0, athlete = BRAGA Bruno}" in got["tallest_by_country"]
    assert "Brazil\tFemale: 33.33%" in got["female_share_by_country"]
    assert "BRAGA B ; \t25.0" in got["athlete_bmi"]
    assert "ALVES Ana\t24" in got["athlete_ages"]
    assert "Brazil\t4" in got["athletes_per_country"]


def test_empty_input_gives_no_rows(spark):
    empty = lines_df(spark, [])
    for job in (rj.min_height, rj.max_weight, rj.youngest_birth_date, rj.mean_height, rj.mean_bmi):
        assert job(empty).count() == 0
    assert rj.mean_age(empty, AS_OF).count() == 0
    assert all_reports_text(empty, AS_OF).count() == 0


def _with(field_no: int, value: str) -> str:
    fields = GOLDEN[0].split(",")
    fields[field_no] = value
    return ",".join(fields)


@pytest.mark.parametrize(
    "height, counted",
    [("1e2", False), ("NaN", False), ("Infinity", False), ("180f", False), ("-", False),
     ("1.2.3", False), (" ", False), ('"180"', False), ("+180", True), ("180.", True), (" 180 ", True)],
)
def test_number_rule(spark, height, counted):
    df = lines_df(spark, [_with(12, height)])
    got = rows(rj.mean_height(df))
    assert got == ([(180.0,)] if counted else [])


def test_height_bounds(spark):
    assert rows(rj.min_height(lines_df(spark, [_with(12, "0")]))) == []
    assert rows(rj.min_height(lines_df(spark, [_with(12, "600")]))) == []
    both = lines_df(spark, [_with(12, "160"), _with(12, "600")])
    assert rows(rj.min_height(both)) == [(160.0,)]
    assert rows(rj.mean_height(both)) == [(380.0,)]
    assert rows(rj.tallest_by_country(both)) == [("Brazil", 600.0, "ALVES Ana")]


def test_tie_goes_to_smallest_name(spark):
    a = _with(1, "ZED Zoe")
    b = _with(1, "ABE Ann")
    for order in ([a, b], [b, a]):
        assert rows(rj.tallest_by_country(lines_df(spark, order))) == [("Brazil", 160.0, "ABE Ann")]


def test_header_blank_and_comma_lines(spark):
    df = lines_df(
        spark,
        [
            "code,name,name_short,name_tv,gender,function,country_code,country,country_full,"
            "nationality,nationality_full,nationality_code,height,weight,disciplines,events,birth_date",
            "﻿code,name,x,x,x,x,x,Header,x,x",
            "",
            ",,,,",
            GOLDEN[0] + "\r",
        ],
    )
    assert rows(rj.athletes_per_country(df)) == [("Brazil", 1)]
    assert rows(rj.youngest_birth_date(df)) == [(dt.date(2000, 7, 26),)]
    assert rj.female_share_by_country(df).count() == 1


@pytest.mark.parametrize(
    "birth, as_of, age",
    [("2000-02-29", "2023-02-28", 22), ("2000-02-29", "2023-03-01", 23),
     ("2000-10-08", "2024-10-08", 24), ("2025-01-01", "2024-07-26", 0), ("2026-01-01", "2024-07-26", -1)],
)
def test_age_rule(spark, birth, as_of, age):
    df = lines_df(spark, [_with(15, birth)])
    assert [r.age for r in rj.athlete_ages(df, as_of).collect()] == [age]


@pytest.mark.parametrize("birth", ["2001-02-30", "03/04/1999", "2000-07-26 ", "unknown", ""])
def test_bad_dates_are_left_out(spark, birth):
    df = lines_df(spark, [_with(15, birth)])
    assert rj.athlete_ages(df, AS_OF).count() == 0


def test_quoted_comma_shifts_fields_in_plain_split(spark):
    df = lines_df(spark, ['1,"SILVA, Jo",S J,x,Female,x,x,Brazil,x,Brazil,x,x,160,64,judo,2000-07-26'])
    # The plain split cuts inside the quotes, so field 7 is "x", not Brazil.
    assert rows(rj.athletes_per_country(df)) == [("x", 1)]


def test_semicolon_name_keeps_bmi(spark):
    df = lines_df(spark, [_with(2, "A;B")])
    [(name, value)] = rows(rj.athlete_bmi(df))
    assert name == "A;B" and value == pytest.approx(25.0)


def test_results_do_not_depend_on_partitioning(spark, golden):
    spread = golden.repartition(7)
    assert rows(rj.athletes_per_country(spread)) == rows(rj.athletes_per_country(golden))
    assert rows(rj.tallest_by_country(spread)) == rows(rj.tallest_by_country(golden))
    assert rows(rj.mean_bmi(spread))[0][0] == pytest.approx(rows(rj.mean_bmi(golden))[0][0])


def test_shares_add_to_100_without_padding(spark, sf001):
    from podium.sources.tables import read_table

    table = read_table(spark, sf001, "roster_lines")
    # Remove padding from the gender and nationality fields so both reports read the same values.
    from pyspark.sql import functions as F

    parts = F.split(F.col("line"), ",")
    unpadded = table.select(
        "line_id",
        F.when(
            F.size(parts) >= 10,
            F.array_join(
                F.transform(parts, lambda x, i: F.when(i.isin(4, 9), F.btrim(x, F.lit(" \t"))).otherwise(x)), ","
            ),
        ).otherwise(F.col("line")).alias("line"),
    )
    female = {r.country: r.female_pct for r in rj.female_share_by_country(unpadded).collect()}
    male = {r.country: r.male_pct for r in rj.male_share_by_country(unpadded).collect()}
    assert female.keys() == male.keys()
    for country, pct in female.items():
        if pct is not None:
            assert pct + male[country] == pytest.approx(100.0)


ROSTER_LINE = st.lists(
    st.sampled_from(["", "0", "Brazil", '"Japan"', " Male", "female", "180", "0", "72kg", "2001-02-03", "x"]),
    min_size=0,
    max_size=18,
).map(",".join)


@settings(max_examples=6, deadline=None)
@given(st.lists(ROSTER_LINE, min_size=1, max_size=40), st.integers(1, 5))
def test_reports_ignore_order_and_partitioning(spark, texts, parts):
    df = lines_df(spark, texts)
    spread = df.orderBy(F.rand(parts)).repartition(parts)
    for job in (rj.athletes_per_country, rj.female_share_by_country, rj.male_share_by_country,
                rj.tallest_by_country, rj.youngest_birth_date, rj.min_height):
        assert rows(job(spread)) == rows(job(df))
    a, b = rows(rj.mean_height(spread)), rows(rj.mean_height(df))
    assert len(a) == len(b) and all(x[0] == pytest.approx(y[0]) for x, y in zip(a, b))
