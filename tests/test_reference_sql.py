"""Each report with reference SQL returns the same rows as DuckDB does on that SQL."""

from __future__ import annotations

import pytest

from podium import queries
from podium.plans import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(queries, name)(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, reference_sql(name))
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected)
