"""Check that each query with a reference SQL statement returns the same rows as that statement."""

import pytest

from stormlane import queries
from stormlane.queries import replays, statements
from tests.support import assert_same_rows, run_named_sql, write_tables

QUERIES_WITH_SQL = {
    name: query
    for name, query in queries.catalog().items()
    if name in statements.names()
}
LIVE = [
    name
    for name, query in QUERIES_WITH_SQL.items()
    if query.__module__ == replays.__name__
]
# Reports where the output rows, or the absence of a grand total, are not determined by the input groups.
FIXED_SHAPE_QUERIES = (
    "order_quality_report",
    "load_flood_catalog",
    "context_correlations",
    "incentive_threshold_search",
    "rain_flood_lag",
    "flood_duration_correlation",
    "peak_hour_delay_cube",
    "live_run_all",
)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name not in LIVE]
)
def test_batch_query_matches_sql(spark, tables, name):
    expected = run_named_sql(tables, name)
    assert expected
    assert_same_rows(QUERIES_WITH_SQL[name](spark, tables), expected)


@pytest.mark.parametrize("name", LIVE)
def test_streaming_query_matches_sql_after_two_restarts(spark, live_tables, name):
    expected = run_named_sql(live_tables, name)
    assert expected
    assert_same_rows(QUERIES_WITH_SQL[name](spark, live_tables, portions=3), expected)


@pytest.mark.parametrize("name", FIXED_SHAPE_QUERIES)
def test_report_matches_sql_on_empty_input(spark, tmp_path, name):
    input_dir = write_tables(tmp_path)
    assert_same_rows(
        QUERIES_WITH_SQL[name](spark, input_dir), run_named_sql(input_dir, name)
    )
