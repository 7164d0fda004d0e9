"""Check each named query that has a SQL equivalent against its reference SQL."""

from itertools import product

import pytest

from meterloom.plans import sql
from tests.support import assert_same_rows, run_sql

STATEMENTS = sql.load_statements()
# Queries that join or deduplicate on non-unique keys also run on the larger dataset with gaps and duplicates.
DUPLICATE_KEY_QUERIES = (
    "check_export_files",
    "ingest_export_files",
    "consolidate_feeds",
    "restate_daily_voltage",
    "resample_quarter_hours",
    "prediction_job_value_join",
)
CASES = [
    *product(STATEMENTS, ["small_fleet", "odd_fleet"]),
    *product(DUPLICATE_KEY_QUERIES, ["holed_fleet"]),
]


@pytest.mark.parametrize("name, fleet", CASES)
def test_query_matches_reference_sql(query_result, request, name, fleet):
    expected_columns, expected_rows = run_sql(
        request.getfixturevalue(fleet), STATEMENTS[name]
    )
    columns, rows = query_result
    assert expected_rows
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
