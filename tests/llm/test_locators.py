"""Tests that filtering by row locator is exact and shuffle-free for any number of passes."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import locators
from shelfcast.llm.locators import (
    attach_locators,
    filter_by_locators,
    exclude_by_locators,
)

# IDs at byte, bitmap and file boundaries. The last file has no selected IDs.
SELECTED_IDS = [0, 7, 8, 32_767, 32_768, 65_535, 65_536, 69_999, 70_000, 70_009]
FILES = {
    "long": range(70_000),
    "odd 50% [a]": range(70_000, 70_010),
    "last": range(70_010, 70_020),
}


@pytest.fixture
def located(spark, tmp_path):
    for name, ids in FILES.items():
        pq.write_table(
            pa.table({"n": ids}), tmp_path / f"{name}.parquet", row_group_size=9000
        )
    return attach_locators(spark.read.parquet(str(tmp_path)))[1]


@pytest.mark.usefixtures("in_one_pass_or_several")
def test_filters_and_excludes_exactly_the_selected_rows(located, plan_of):
    selected_df = located.filter(F.col("row.n").isin(SELECTED_IDS))
    flagged_df = selected_df.select("locator", (F.col("row.n") % 2 == 0).alias("even"))
    filtered_df = filter_by_locators(
        located, flagged_df.union(flagged_df.withColumn("even", F.lit(False)))
    )
    assert sorted(filtered_df.select("row.n", "even").collect()) == [
        (n, n % 2 == 0) for n in SELECTED_IDS
    ]
    remaining_df = exclude_by_locators(located, selected_df).select("row.n")
    assert sorted(remaining_df.toArrow()["n"].to_pylist()) == sorted(
        set(range(70_020)) - set(SELECTED_IDS)
    )
    assert "Exchange hash" not in plan_of(filtered_df) + plan_of(remaining_df)


def test_empty_locators_select_and_exclude_no_rows(located):
    empty_df = located.select("locator").limit(0)
    assert (
        filter_by_locators(located, empty_df).count(),
        exclude_by_locators(located, empty_df).count(),
    ) == (0, 70_020)


def test_each_file_is_scanned_in_only_one_pass(located, configure, monkeypatch):
    configure({"spark.sql.files.openCostInBytes": "128m"})
    partition_counts = []
    materialise = locators.materialise

    def materialise_spy(df):
        if "row" in df.columns:
            partition_counts.append(df.rdd.getNumPartitions())
        return materialise(df)

    monkeypatch.setattr(locators, "_BITMAPS_PER_PASS", 1)
    monkeypatch.setattr(locators, "materialise", materialise_spy)
    exclude_by_locators(located, located.filter(F.col("row.n").isin(SELECTED_IDS)))
    assert len(partition_counts) == 4 and sum(partition_counts) == len(FILES)
