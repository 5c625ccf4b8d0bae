"""Test every named query against its reference SQL, if any, and on tables without usable rows."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pandas as pd
import pytest

from shelfcast.cli import list_queries
from tests import odd_tables
from tests.support import assert_same_rows, run_sql

SQL = {
    query.__name__: getattr(
        inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None
    )
    for query in list_queries()
}
WITH_SQL = [name for name, sql in SQL.items() if sql]
ORDERED_QUERIES = [
    "sales_by_year",
    "sales_by_month",
    "sales_by_weekday",
    "top_store_items",
    "distinct_stores",
    "series_history",
    "wide_history_days",
    "wide_history_preview",
    "store_totals_wide",
]


@pytest.fixture(scope="module")
def unusable_dir(tmp_path_factory):
    tables = {
        "daily_sales": [(None, None, None, None)],
        "sales_feed": [(1, datetime(2018, 1, 1), None, None, None, None)],
        "sales_csv_lines": [(1, "empty.csv", 1, odd_tables.HEADER)],
    }
    return odd_tables.write(tmp_path_factory.mktemp("unusable"), tables)


@pytest.fixture
def data_dir(request, tables):
    return request.getfixturevalue(f"{tables}_dir")


@pytest.fixture(scope="module", autouse=True)
def run_ahead(request, run):
    """Precompute the selected tests' queries concurrently, as small queries leave most cores idle.

    Errors are ignored here because a failing query fails again in its own test.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        for name, tables in dict.fromkeys(
            (case["name"], case["tables"]) for case in cases
        ):
            pool.submit(run, name, request.getfixturevalue(f"{tables}_dir"))


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["odd", "chain"])
def test_query_matches_reference_sql(run, data_dir, name):
    expected = run_sql(data_dir, SQL[name])
    assert len(expected) > 0
    assert_same_rows(run(name, data_dir), expected)


@pytest.mark.parametrize("name", ORDERED_QUERIES)
@pytest.mark.parametrize("tables", ["odd", "chain"])
def test_row_order_matches_reference_sql(run, data_dir, name):
    expected = run_sql(data_dir, SQL[name])
    pd.testing.assert_frame_equal(run(name, data_dir), expected, check_dtype=False)


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("tables", ["unusable"])
def test_query_handles_tables_without_usable_rows(run, data_dir, name):
    result = run(name, data_dir)
    if SQL[name]:
        assert_same_rows(result, run_sql(data_dir, SQL[name]))
    else:
        assert result.empty
