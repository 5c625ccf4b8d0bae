"""Test that sums for adjacent keys share a shuffle row when worthwhile, with identical results."""

from datetime import date, timedelta
from itertools import product

import pytest

from shelfcast.operators.history import daily_history
from shelfcast.operators.neighbours import densest_key, sum_packed_by_key
from tests.support import assert_same_rows, consecutive_dates, create_df

START_DATE = date(2017, 1, 1)
SPARSE_ITEMS = range(0, 64_000, 1000)


def single_partition_sales(spark, n_days, items):
    rows = [
        (day, 1, item, 2)
        for day in consecutive_dates(START_DATE, n_days)
        for item in items
    ]
    return create_df(spark, rows).coalesce(1)


@pytest.mark.parametrize("key", ["day", "item"])
def test_packed_sums_are_exact_with_nulls_duplicates_and_extreme_values(spark, key):
    days = [
        None,
        *(date(1970, 1, 1) + timedelta(offset) for offset in (-17, -16, -1, 0, 15, 16)),
    ]
    items = [None, -(2**63), -17, -16, -1, 0, 15, 16, 2**63 - 1]
    sales_cases = [[None], [0], [5, -5], [2**31 - 1] * 2, [-3, None], [], [7, 7, 1]]
    rows = [
        (*keys, value)
        for i, keys in enumerate(product(days, [None, 1], items))
        for value in sales_cases[i % len(sales_cases)]
    ]
    sales = create_df(spark, rows)
    actual = sum_packed_by_key(sales, key)
    expected = daily_history(sales)
    assert actual.dtypes == expected.dtypes
    assert sorted(actual.collect(), key=str) == sorted(expected.collect(), key=str)


@pytest.mark.parametrize(
    ("n_days", "items", "key"),
    [
        (64, SPARSE_ITEMS, "day"),
        (1, range(64), "item"),
        (1, SPARSE_ITEMS, None),
        (1, [*SPARSE_ITEMS] * 20, None),
        (0, [], None),
    ],
)
def test_packing_key_is_chosen_by_density_within_partition(spark, n_days, items, key):
    sales = single_partition_sales(spark, n_days, items)
    assert densest_key(sales) == key
    assert_same_rows(
        daily_history(sales, share_keys=True), daily_history(sales), tolerance=0
    )


def test_adjacent_days_in_different_partitions_are_not_packed(spark):
    sales = spark.range(0, 16 * 100, numPartitions=16).selectExpr(
        "date_from_unix_date(int(id DIV 100)) AS date",
        "1L AS store",
        "id % 100 * 1000 AS item",
        "2 AS sales",
    )
    assert densest_key(sales) is None
    assert densest_key(sales.coalesce(1)) == "day"


def test_one_sparse_partition_disables_packing(spark):
    sales = spark.range(0, 16 * 160, numPartitions=16).selectExpr(
        "DATE '2017-01-01' AS date",
        "1L AS store",
        "if(id < 160, -1000 * id, id) AS item",
    )
    assert densest_key(sales) is None
    assert densest_key(sales.filter("item > 0")) == "item"
