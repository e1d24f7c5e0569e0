"""The one-pass report lines equal the lines of the ten reports run one by one."""

from __future__ import annotations

import pytest

from podium.plans import report_text, shared_pass
from podium.sources.tables import read_table
from tests.test_roster_jobs import GOLDEN, lines_df

AS_OF = "2024-07-26"


def _lines(df):
    return sorted((r.job, r.line) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_one_pass_equals_one_by_one(spark, request, folder):
    table = read_table(spark, request.getfixturevalue(folder), "roster_lines")
    assert _lines(shared_pass.all_reports_text(table, AS_OF)) == _lines(report_text.all_reports_text(table, AS_OF))


def test_one_pass_on_golden_lines(spark):
    golden = lines_df(spark, GOLDEN)
    assert _lines(shared_pass.all_reports_text(golden, AS_OF)) == _lines(report_text.all_reports_text(golden, AS_OF))


def test_counts_are_aggregated_without_sorting(spark, sf001):
    table = read_table(spark, sf001, "roster_lines")
    plan = shared_pass.count_summaries(table, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_lines_are_read_for_counts_tallest_and_each_stage(spark, sf001):
    table = read_table(spark, sf001, "roster_lines")
    plan = shared_pass.all_reports_text(table, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 4
