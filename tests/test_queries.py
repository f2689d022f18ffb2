"""Check that each query with a reference SQL statement matches it in columns, types and rows."""

from __future__ import annotations

import pytest

from kitwatch.plans import discover_queries, sql
from tests.support import normalize_rows, open_duckdb

SQL_QUERY_NAMES = [name for name in discover_queries() if name in sql.names()]


@pytest.mark.parametrize("study", ["panel", "awkward"])
@pytest.mark.parametrize("query", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(running, folders, study, query):
    expected = (
        open_duckdb(folders[study]).sql(sql.build_statement(query)).to_arrow_table()
    )
    result = running[study, query].result()

    assert {f.name: f.type for f in result.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert normalize_rows(result) == normalize_rows(expected)
    assert result.num_rows > 0 or study == "panel"


@pytest.mark.parametrize("study", ["empty"])
@pytest.mark.parametrize("query", discover_queries())
def test_empty_study_returns_no_rows(running, study, query):
    # Even with empty input, export_csv_publish describes two lineage columns for each of the nine CSV snapshots.
    assert running[study, query].result().num_rows == (
        18 if query == "export_csv_publish" else 0
    )
