"""Shared athletes: candidate pairs against comparing everybody, and the choice among them by hand."""

from __future__ import annotations

import random
import re

import pytest

from podium.plans.same_person import candidate_pairs, choose_matches, same_person_matches
from podium.queries import same_person_matches as shared_athletes
from podium.sources.tables import ROSTER_LINES_SCHEMA


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def with_errors(pick, text, letters, count):
    for _ in range(count):
        i = pick.randrange(len(text) + 1)
        kind = pick.choice("ird")
        text = text[:i] + (pick.choice(letters) if kind != "d" else "") + text[i + (kind != "i") :]
    return text


@pytest.mark.parametrize("seed", range(3))
def test_no_pair_within_two_errors_is_missed(spark, seed):
    pick = random.Random(seed)
    name = lambda: "".join(pick.choice("ABÉ ") for _ in range(pick.randint(1, 9))).strip() or "A"
    date = lambda: f"{pick.choice([1999, 2000, 2001, 2010])}-{pick.randint(1, 12):02}-{pick.randint(1, 28):02}"
    people = [(i, name(), date()) for i in range(120)]
    others = []
    for i, n, d in people:
        year, month, day = d.split("-")
        changed = pick.choice([d, d, f"{year}-{month}-{pick.randint(10, 28)}", f"{year}-{pick.randint(1, 12):02}-{day}"])
        others.append((1000 + i, with_errors(pick, n, "ABÉ ", pick.randint(0, 2)) or "B", changed))
    found = candidate_pairs(*(spark.createDataFrame(rows, "code long, name string, birth string") for rows in (people, others)))
    want = {(a, b, edits(n, m) + edits(d, e)) for a, n, d in people for b, m, e in others}
    assert {tuple(r) for r in found.collect()} == {w for w in want if w[2] <= 2}


def test_keys_are_not_collected_on_the_driver(spark, scratch, capsys):
    spark.createDataFrame([(1, "ANA SILVA", "2000-01-02")], "code long, name string, birth string").write.parquet(f"{scratch}/people")
    people = spark.read.parquet(f"{scratch}/people")
    candidate_pairs(people, people).explain()
    plan = capsys.readouterr().out
    # The keys meet in a merge join, even where the tables themselves are small enough to be sent to every executor.
    assert re.search(r"SortMergeJoin \[.*key", plan)


def test_matches_are_taken_out_round_by_round(spark):
    pairs = [
        (1, 10, 0), (1, 11, 1), (2, 11, 2),  # 2 and 11 match once 1 is gone
        (3, 12, 1), (3, 13, 1),  # a tie for 3
        (4, 14, 1), (5, 14, 1), (5, 15, 0),  # 5 goes to 15, which leaves 14 to 4
    ]
    found = choose_matches(spark, spark.createDataFrame(pairs, "roster_code long, athlete_code long, edits int"))
    assert sorted(map(tuple, found.collect())) == [(1, 10, 0), (2, 11, 2), (4, 14, 1), (5, 15, 0)]


def test_names_are_compared_without_commas_and_case(spark, sf0001):
    # Lines made up for the test.
    line = lambda code, name, born: f'{code},"{name}",A,A,M,F,BRA,B,B,B,B,BRA,170,60,[],[],{born}'
    lines = [line(1, "SILVA,  Ana", "2000-01-02"), line(2, "SOUZA Leo", "bad"), line(3, "", "2000-01-02"), line(4, "Lima Rui", "1999-05-06")]
    roster = spark.createDataFrame([(i, "f", i, text, None) for i, text in enumerate(lines)], ROSTER_LINES_SCHEMA)
    roster = roster.selectExpr("line_id", "file_name", "line_no", "line", "timestamp'2024-07-01' as loaded_at")
    athletes = spark.createDataFrame(
        [(7, " Silva Anna\t", "2000-01-02"), (8, "Souza Leo", "2000-01-02"), (9, "LIMA, RUI", "1999-05-16"), (10, None, "1999-05-06")],
        "athlete_code long, name string, birth_date string",
    )
    assert sorted(map(tuple, same_person_matches(spark, roster, athletes).collect())) == [(1, 7, 1), (4, 9, 1)]
    assert same_person_matches(spark, roster.limit(0), athletes).count() == 0
    assert shared_athletes(spark, sf0001).columns == ["roster_code", "athlete_code", "edits"]
