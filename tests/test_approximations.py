"""Tests that sketch-based aggregations stay within their documented error bounds."""

import pandas as pd

from shelfcast.operators.profile import approx_assortment
from tests.support import assert_same_rows, read_table


def test_quantile_rank_error_is_within_one_percent(run, chain_dir, chain_history):
    result = run("approx_history_quantiles", chain_dir).set_index(["store", "year"])
    groups = chain_history.groupby(["store", chain_history.ds.dt.year]).y
    assert len(result) == groups.ngroups
    for key, y in groups:
        row = result.loc[key]
        assert (row.n, row.min_y, row.max_y) == (len(y), y.min(), y.max())
        assert row["min_y":"max_y"].is_monotonic_increasing
        for percentile in (25, 50, 75, 95):
            assert (y < row[f"p{percentile}"]).sum() <= (percentile + 1) / 100 * len(
                y
            ) + 1
            assert (y <= row[f"p{percentile}"]).sum() >= (percentile - 1) / 100 * len(
                y
            ) - 1


def test_low_cardinality_distinct_count_is_exact_at_every_grouping_level(run, odd_dir):
    sales = read_table(odd_dir, "daily_sales").dropna(subset=["date", "store", "item"])
    sales["month"] = sales.date.to_numpy("datetime64[M]").astype("datetime64[us]")
    sales["all"] = 0
    levels = [
        sales.groupby(keys)
        .item.agg(n_rows="size", approx_items="nunique")
        .reset_index()
        for keys in (["store", "month"], ["store"], ["month"], ["all"])
    ]
    assert_same_rows(
        run("approx_distinct_items", odd_dir), pd.concat(levels).drop(columns="all")
    )


def test_high_cardinality_estimate_is_accurate_regardless_of_duplicates_and_order(
    spark,
):
    def estimate_distinct_items(ids_df):
        sales = ids_df.selectExpr(
            "DATE '2018-01-01' AS date", "1L AS store", "id % 50000 AS item"
        )
        return {row.approx_items for row in approx_assortment(sales).collect()}

    (baseline,) = estimate_distinct_items(spark.range(0, 50_000, numPartitions=1))
    assert abs(baseline - 50_000) < 1000
    assert estimate_distinct_items(spark.range(170_000, 0, -1, numPartitions=5)) == {
        baseline
    }
