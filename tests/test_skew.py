"""Tests that operators that split skewed groups match their unsplit equivalents."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import profile, skew, wide
from shelfcast.sources.tables import read_table
from tests.support import assert_same_rows, create_df, to_pandas


@pytest.fixture(autouse=True)
def many_tasks(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_ranks_are_correct_across_range_partitions_of_skewed_group(spark):
    rng = np.random.default_rng(0)
    rows = [
        (min(item % 5, 2), item, None if item % 11 == 0 else float(rng.integers(8)))
        for item in range(600)
    ]
    scores_df = create_df(spark, rows, "store bigint, item bigint, ratio double")
    expected = to_pandas(scores_df)
    expected["rank"] = expected.groupby("store").ratio.rank(
        method="min", ascending=False
    )
    assert_same_rows(skew.with_rank(scores_df, "store", "ratio", "item"), expected)


def test_quartiles_are_exact_across_range_partitions(spark):
    values = np.random.default_rng(1).integers(-50, 5000, 1002).tolist() + [7] * 500
    df = create_df(spark, [(value, None) for value in values], "y bigint, empty bigint")
    summary = to_pandas(profile.describe(df, ["y", "empty"])).set_index("column_name")
    np.testing.assert_allclose(summary.loc["y"], pd.Series(values).describe())
    assert summary.loc["empty", "count"] == 0 and summary.loc["empty"][1:].isna().all()


@pytest.mark.parametrize("hot_key", [1, None])
def test_salted_lookup_distributes_hot_key_across_partitions(spark, hot_key):
    requests = [(i, hot_key if i % 4 else i % 40) for i in range(4000)]
    requests_df = create_df(spark, requests, "id bigint, item bigint")
    lookup_df = create_df(
        spark, [(item, item * 10) for item in range(30)], "item bigint, price bigint"
    )
    joined_df = skew.salted_lookup(
        requests_df, lookup_df, ["item"], "id", rows_per_shard=50
    )
    assert_same_rows(joined_df, requests_df.join(lookup_df, "item", "left"))
    assert largest_partition_share(joined_df) < 0.35


def test_pivot_defaults_to_all_stores_and_enforces_max_values(spark, configure):
    sales_df = create_df(
        spark, [(date(2018, 1, 1), store, 1, 5) for store in (10, None, 2, 2, 33)]
    )
    assert wide.wide_history(sales_df).columns == ["item", "ds", "2", "10", "33"]
    assert tuple(wide.store_totals_wide(sales_df).first()) == (
        date(2018, 1, 1),
        10,
        5,
        5,
    )
    configure({"spark.sql.pivotMaxValues": "2"})
    with pytest.raises(ValueError, match="more than 2 stores"):
        wide.wide_history(sales_df)
