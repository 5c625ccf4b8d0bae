"""Tests that blocks and packed series preserve the daily history regardless of block alignment."""

from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.operators import packed
from shelfcast.operators.blocks import explode_blocks, demand_blocks
from shelfcast.operators.history import date_range_prefilter
from shelfcast.operators.numeric import from_packed
from shelfcast.operators.series import unpack_with_recency, series_blocks, lagged_y
from shelfcast.sources.storage import checkpoint
from shelfcast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    to_epoch_days,
    consecutive_dates,
    create_df,
    horizon_dates,
    to_pandas,
)

FIRST, LAST = date(2017, 8, 25), date(2017, 9, 21)


@pytest.fixture(scope="module")
def blocks(spark, odd_dir):
    return checkpoint(series_blocks(read_table(spark, odd_dir, "daily_sales")))


@pytest.fixture(scope="module")
def series(blocks):
    return checkpoint(packed.pack_blocks(blocks))


def days_of(series, days=None):
    return packed.unpack(series, days).select(*SERIES_DAY_KEYS, "y")


def test_pack_unpack_round_trip(series, odd_history):
    assert_same_rows(days_of(series), odd_history)
    spans = odd_history.groupby(SERIES_KEYS).ds.agg(
        first_day="min", last_day="max", n_days="size"
    )
    assert_same_rows(series.select(*SERIES_KEYS, *spans), spans.reset_index())


def test_unpack_filters_by_date_range(series, odd_history):
    in_range = odd_history.ds.between(str(FIRST), str(LAST))
    assert_same_rows(
        days_of(series, packed.days_between(FIRST, LAST)), odd_history[in_range]
    )
    assert_same_rows(
        days_of(series, packed.days_outside(FIRST, LAST)), odd_history[~in_range]
    )
    earlier = odd_history[odd_history.ds < str(FIRST)]
    assert_same_rows(days_of(series, packed.days_before(FIRST)), earlier)
    assert days_of(series, packed.days_between(LAST, FIRST)).isEmpty()


def test_day_counts_and_values_match_history_in_date_range(series, odd_history):
    days = packed.days_between(FIRST, LAST)
    actual = series.select(
        *SERIES_KEYS, packed.count_days(days), packed.y_values(days)
    ).collect()
    expected = (
        odd_history[odd_history.ds.between(str(FIRST), str(LAST))]
        .groupby(SERIES_KEYS)
        .y.agg(list)
    )
    for store, item, count, values in actual:
        assert values == expected.get((store, item), [])
        assert count == len(values)


@pytest.mark.parametrize("horizon", [0, 1, 14, 27, 90])
def test_horizon_starts_after_last_day_of_each_series(series, odd_history, horizon):
    future_df = to_pandas(days_of(series, packed.days_ahead(horizon)))
    assert future_df.y.isna().all()
    assert_same_rows(future_df[SERIES_DAY_KEYS], horizon_dates(odd_history, horizon))


def test_rejects_negative_horizon(spark):
    with pytest.raises(ValueError, match="negative"):
        packed.days_ahead(-1)


def test_dense_date_range_preserves_observed_sales(series, odd_history):
    days = to_pandas(days_of(series, packed.days_from(FIRST, 28)))
    assert (days.groupby(SERIES_KEYS).ds.nunique() == 28).all()
    assert_same_rows(
        days.dropna(), odd_history[odd_history.ds.between(str(FIRST), str(LAST))]
    )


@pytest.mark.parametrize("lag", [1, 13, 14, 15, 365])
def test_lag_crosses_block_boundaries(blocks, odd_history, lag):
    days = explode_blocks(blocks.withColumn("earlier", lagged_y(lag)), ["y", "earlier"])
    shifted = odd_history.assign(ds=odd_history.ds + pd.offsets.Day(lag))
    expected = odd_history.merge(shifted.rename(columns={"y": "earlier"}), how="left")
    assert_same_rows(days.select(*expected), expected)


def test_recency_ranks_observations_latest_first(blocks, odd_history):
    expected = odd_history.assign(
        recency=odd_history.groupby(SERIES_KEYS).cumcount(ascending=False) + 1
    )
    assert_same_rows(unpack_with_recency(blocks).select(*expected), expected)


def test_demand_blocks_keep_only_positive_sales(blocks, odd_history):
    days = explode_blocks(demand_blocks(blocks)).select(*SERIES_DAY_KEYS, "y")
    assert_same_rows(days, odd_history[odd_history.y > 0])


def test_numpy_conversion_preserves_date_order_in_sliced_batch(series, odd_history):
    table = series.toArrow().combine_chunks().slice(2)
    expected = odd_history.groupby(SERIES_KEYS)
    keys = zip(table["store"].to_pylist(), table["item"].to_pylist())
    for key, (days, y) in zip(
        keys, from_packed(table["blocks"].chunk(0)).each(), strict=True
    ):
        assert days.tolist() == to_epoch_days(expected.get_group(key).ds).tolist()
        assert y.tolist() == expected.get_group(key).y.tolist()


@pytest.mark.parametrize(
    ("wanted", "length", "kept"),
    [
        ([], 1, []),
        ([1, 2, 7], 1, [1, 2, 7]),
        ([0, 2, 8], 1, [0, 1, 2, 8]),
        ([0, 2, 7], 2, [0, 1, 2, 3, 7, 8]),
    ],
)
def test_date_prefilter_merges_closest_ranges_above_max_ranges(
    spark, wanted, length, kept
):
    days = consecutive_dates(FIRST, 10)
    dates_df = create_df(spark, [(day,) for day in days], "ds date")
    requested_df = dates_df.where(F.datediff("ds", F.lit(FIRST)).isin(wanted))
    actual = dates_df.where(
        date_range_prefilter(requested_df, length, max_ranges=2)
    ).collect()
    assert sorted(days.index(row.ds) for row in actual) == kept
