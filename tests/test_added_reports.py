"""Head counts with quotes honoured, against Python's csv module on the same lines."""

from __future__ import annotations

import csv
from collections import Counter

from podium.plans import quality
from podium.sources.tables import read_table


def _py_fields(line):
    text = line[:-1] if line.endswith("\r") else line
    return text, next(csv.reader([text])) or [""]


def _is_header(fields):
    return fields[0].removeprefix("﻿") == "code"


def test_athletes_per_country_csv(spark, odd_dir):
    table = read_table(spark, odd_dir, "roster_lines")
    want = Counter()
    for r in table.select("line").collect():
        text, fields = _py_fields(r.line)
        if _is_header(fields) or text.strip(",") == "":
            continue
        if len(fields) >= 8 and fields[7] != "":
            want[fields[7]] += 1
    got = {r.country: r.athletes for r in quality.athletes_per_country_csv(table).collect()}
    assert got == dict(want)


def test_current_athletes_per_country(spark, odd_dir):
    table = read_table(spark, odd_dir, "roster_lines")
    latest = {}
    for r in table.select("line_id", "loaded_at", "line").collect():
        text, fields = _py_fields(r.line)
        if not fields[0].isascii() or not fields[0].isdigit():
            continue
        code = int(fields[0])
        if code not in latest or (r.loaded_at, r.line_id) > latest[code][0]:
            latest[code] = ((r.loaded_at, r.line_id), fields)
    want = Counter(f[7] for _, f in latest.values() if len(f) >= 8 and f[7] != "")
    got = {r.country: r.athletes for r in quality.current_athletes_per_country(table).collect()}
    assert got == dict(want)
