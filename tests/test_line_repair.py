"""Repair of lines with unquoted commas, against trying every way to join their pieces."""

from __future__ import annotations

import itertools
import random
import re

from podium.plans.line_repair import repair_line, repair_lines, write_repaired
from podium.sources.tables import ROSTER_LINES_SCHEMA
from podium.sources.text_files import read_roster_csv

# A line made up for the test, with commas inside the name, the full country name and the lists.
FIELDS = [
    "17", "LIMA, Ana", "A. Lima", "Ana LIMA", "Female", "Athlete", "BRA", "Brazil", "Brazil, Federative Republic", "Brazil", "Brazil", "BRA",
    "170", "60", "['Judo', 'Sambo']", "['-57 kg', 'Team, mixed']", "2000-01-02",
]


def every_reading(text):
    """All repairs with the fewest fields that start with a space."""
    pieces, found = text.split(","), []
    for cuts in itertools.combinations(range(1, len(pieces)), 16) if len(pieces) >= 17 else []:
        bounds = [0, *cuts, len(pieces)]
        f = [",".join(pieces[a:b]) for a, b in zip(bounds, bounds[1:])]
        if (
            re.fullmatch("[0-9]+", f[0]) and all(re.fullmatch("[A-Z]{3}", f[k]) for k in (6, 11))
            and all(f[k].startswith("[") and f[k].endswith("]") for k in (14, 15)) and not any("," in f[k] for k in (4, 5, 12, 13, 16))
        ):
            found.append((sum(x.startswith(" ") for x in f), f))
    least = min((cost for cost, _ in found), default=0)
    return [f for cost, f in found if cost == least]


def test_readings_match_trying_all():
    pick, seen = random.Random(6), set()
    for _ in range(400):
        fields = [pick.choice(["x", "x", "x, y", "x,y", " x", "BRA"]) if k in (1, 2, 3, 7, 8, 9, 10) and pick.random() < 0.4 else f for k, f in enumerate(FIELDS)]
        fields[1], fields[8] = pick.choice([fields[1], "LIMA"]), pick.choice([fields[8], "Brazil"])
        fields[14:16] = pick.choice([["[]", "[]"], ["['a', 'b']", "[]"], ["[a]", "[b],[c]"], ["a", "[b]"]])
        text = ",".join(fields)
        if text.count(",") > 21:
            continue
        ways = every_reading(text)
        status, found = repair_line(text)
        assert found == (ways[0] if len(ways) == 1 else None)
        assert status == ("none" if not ways else "ambiguous" if len(ways) > 1 else "whole" if text.count(",") == 16 else "repaired")
        seen.add(status)
    assert seen == {"none", "ambiguous", "whole", "repaired"}


def test_repaired_lines_read_back_as_csv(spark, scratch):
    texts = [",".join(FIELDS), ",".join(FIELDS) + "\r", "code,name", "﻿code,name", "", "17,x", None]
    lines = spark.createDataFrame([(i, "f", i, text, None) for i, text in enumerate(texts)], ROSTER_LINES_SCHEMA)
    assert {r.line_id: r.status for r in repair_lines(lines).collect()} == {0: "repaired", 1: "repaired", 4: "none", 5: "none"}
    write_repaired(lines, f"{scratch}/in", f"{scratch}/good", f"{scratch}/aside")
    assert [list(r)[-17:] for r in read_roster_csv(spark, f"{scratch}/good").collect()] == [FIELDS, FIELDS]
    assert spark.read.parquet(f"{scratch}/aside").count() == 2
    assert repair_lines(lines.limit(0)).count() == 0
