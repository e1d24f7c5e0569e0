"""Physical-plan properties: no Python in the hot path, few shuffles, pruned scans."""

from __future__ import annotations

import re

import pytest

from podium import queries as q

ROSTER_AGGREGATES = [
    "athletes_per_country", "min_height", "max_weight", "youngest_birth_date", "mean_height",
    "female_share_by_country", "male_share_by_country", "tallest_by_country", "mean_age", "mean_bmi",
]
ROW_LEVEL = ["athlete_ages", "athlete_bmi", "split_roster_lines", "parse_roster_csv", "quarantine_bad_lines"]
SNAPSHOT = [
    "country_profile", "tallest_by_country_and_gender", "shortest_by_country", "youngest_by_country",
    "oldest_by_country", "athletes_per_discipline", "discipline_body_profile", "heaviest_by_discipline",
    "age_band_counts_by_country", "bmi_category_counts_by_country", "country_nationality_mismatch",
    "mean_age_by_country_gender", "athletes_per_birth_year", "measurement_coverage_by_country",
    "gender_value_variants", "approx_height_quantiles_by_country", "approx_median_age_by_discipline",
    "weight_on_height_fit",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|SinglePartition|rangepartitioning|RoundRobin)", text))


@pytest.mark.parametrize("name", ROSTER_AGGREGATES + ROW_LEVEL + SNAPSHOT)
def test_no_python_in_plan(spark, sf001, name):
    text = plan(getattr(q, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), text


@pytest.mark.parametrize("name", ROSTER_AGGREGATES)
def test_roster_jobs_shuffle_at_most_once(spark, sf001, name):
    assert exchanges(plan(getattr(q, name)(spark, sf001))) <= 1


@pytest.mark.parametrize("name", ROW_LEVEL)
def test_row_level_reports_do_not_shuffle(spark, sf001, name):
    assert exchanges(plan(getattr(q, name)(spark, sf001))) == 0


@pytest.mark.parametrize("name", ROSTER_AGGREGATES)
def test_roster_scan_reads_only_the_line(spark, sf001, name):
    text = plan(getattr(q, name)(spark, sf001))
    assert "ReadSchema: struct<line:string>" in text


def test_continent_join_sees_one_row_per_code(spark, sf001):
    text = plan(q.athletes_per_continent(spark, sf001))
    # Athletes are aggregated per code before the join with the delegation list.
    join = text.index("Join")
    assert "HashAggregate" in text[join:]


@pytest.mark.parametrize("name", ["min_height", "tallest_by_country", "quarantine_bad_lines"])
def test_line_cut_runs_in_generated_code(spark, sf001, name):
    df = getattr(q, name)(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    # Operators inside whole-stage code generation print with a "*(n)" prefix.
    assert re.search(r"\*\(\d+\) Generate inline", final), final


@pytest.mark.parametrize(
    "name, columns",
    [
        ("duplicate_lines", "struct<file_name:string,line:string,loaded_at:timestamp>"),
        ("conflicting_athlete_records", "struct<line:string>"),
        ("unknown_delegation_codes", "struct<line:string>"),
        ("file_completeness_check", "struct<file_name:string,line_no:int>"),
    ],
)
def test_quality_scans_read_only_needed_columns(spark, sf001, name, columns):
    text = plan(getattr(q, name)(spark, sf001))
    assert f"ReadSchema: {columns}" in text, text
