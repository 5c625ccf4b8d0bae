"""Tests that task count, not task size, scales with input volume without changing results."""

import os
import re
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import dynamics, numeric, quality, series
from shelfcast.operators.blocks import explode_blocks, sum_in_blocks
from shelfcast.operators.packed import repartition_series
from shelfcast.queries import forecasting, histories
from shelfcast.queries.inputs import Inputs
from shelfcast.session import shuffle_partitions
from shelfcast.sources.storage import (
    materialise,
    save_csv,
    estimate_source_bytes,
    count_source_rows,
)
from shelfcast.sources.tables import table_path
from tests.support import assert_same_rows, create_df


def default_task_count(spark) -> int:
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))


@pytest.fixture
def most_tasks(spark, request):
    """Yield a function returning the highest task count of any stage the test has run so far."""
    context = spark.sparkContext
    job_group = request.node.name
    tracker = context.statusTracker()

    def get_max_task_count() -> int:
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = [
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        ]
        return max(stage.numTasks for stage in stages if stage)

    context.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_max_task_count
    context.setLocalProperty("spark.jobGroup.id", None)


def test_large_input_is_aggregated_in_more_tasks_than_session_default(
    spark, run, odd_dir, most_tasks, monkeypatch, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(series, "MAX_SHARES_PER_SUM", 1)
    source_bytes = os.path.getsize(table_path(odd_dir, "daily_sales"))
    target_tasks = 3 * default_task_count(spark)
    monkeypatch.setattr(series, "SOURCE_BYTES_PER_TASK", source_bytes // target_tasks)
    conf_before = spark.conf.getAll
    filled_df = histories.fill_history_gaps(spark, odd_dir)
    assert (
        most_tasks() >= target_tasks and len(filled_df.inputFiles()) > target_tasks // 2
    )
    assert spark.conf.getAll == conf_before
    monkeypatch.undo()
    assert_same_rows(filled_df, run("fill_history_gaps", odd_dir))


@pytest.mark.parametrize(
    "days_of",
    [
        lambda sales_df: dynamics.rolling_demand(series.series_days(sales_df)),
        lambda sales_df: explode_blocks(
            series.materialize_blocks(sum_in_blocks(sales_df))
        ),
    ],
    ids=["gathered", "stored"],
)
def test_files_per_scan_task_stay_bounded_with_many_shuffle_partitions(
    spark, tmp_path, monkeypatch, configure, days_of
):
    n_days = 8 * default_task_count(spark)
    item_ids = np.arange(100)
    for day in range(n_days):
        dates = pa.array([day] * len(item_ids), pa.date32())
        table = pa.table({"date": dates, "store": item_ids % 10, "item": item_ids})
        pq.write_table(table, tmp_path / f"{day}.parquet")
    configure({"spark.sql.shuffle.partitions": "200"})
    monkeypatch.setattr(series, "SOURCE_ROWS_PER_TASK", len(item_ids))
    # Use the partition ID as the sales value to track which task reads each row.
    sales_df = spark.read.parquet(str(tmp_path)).withColumn(
        "sales", F.spark_partition_id()
    )
    rows_by_task = dict(days_of(sales_df).groupBy("y").count().collect())
    assert sum(rows_by_task.values()) == n_days * len(item_ids)
    assert max(rows_by_task.values()) <= 2 * len(item_ids)


def test_totals_are_fitted_with_same_parallelism_as_base_series(
    spark, odd_dir, most_tasks, monkeypatch
):
    sales_df = Inputs(spark, odd_dir).sales
    monkeypatch.setattr(
        series,
        "SOURCE_ROWS_PER_TASK",
        sales_df.count() // (3 * default_task_count(spark)),
    )
    forecasting.coherent_forecast(spark, odd_dir)
    assert most_tasks() >= 2 * series.estimate_num_partitions(sales_df)


def test_repartition_blocks_reuses_materialized_files(spark, odd_dir, monkeypatch):
    sales_df = Inputs(spark, odd_dir).sales
    stored_df = series.materialize_blocks(sum_in_blocks(sales_df))
    monkeypatch.setattr(
        series,
        "SOURCE_ROWS_PER_TASK",
        sales_df.count() // (3 * default_task_count(spark)),
    )
    repartitioned_df = series.repartition_blocks(
        stored_df, ["store", "item"], sized_like=sales_df
    )
    assert set(repartitioned_df.inputFiles()) == set(stored_df.inputFiles())


def test_count_source_rows_counts_only_parquet_without_executing_query(spark, tmp_path):
    stored_df = materialise(spark.range(7))
    assert count_source_rows(stored_df.filter("raise_error('computed') IS NULL")) == 7
    assert count_source_rows(stored_df.union(materialise(spark.range(3)))) == 10
    assert (
        count_source_rows(
            stored_df.union(save_csv(spark.range(5), str(tmp_path / "csv")))
        )
        == 7
    )


def test_highly_compressed_input_is_partitioned_by_row_count(
    spark, tmp_path, configure
):
    item_ids, days = np.divmod(np.arange(5_000_000), 2000)
    zero_sales = np.zeros(len(days), np.int32)
    dates = pa.array(days.astype(np.int32), pa.date32())
    table = pa.table(
        {"date": dates, "store": item_ids % 10, "item": item_ids, "sales": zero_sales}
    )
    pq.write_table(table, table_path(tmp_path, "daily_sales"), compression="zstd")
    sales_df = Inputs(spark, str(tmp_path)).sales
    configure({"spark.sql.shuffle.partitions": "1"})
    assert estimate_source_bytes(sales_df) < series.SOURCE_BYTES_PER_TASK
    assert series.series_blocks(sales_df).rdd.getNumPartitions() >= 3


def test_partition_estimate_is_zero_for_unknown_source_size(spark, odd_dir):
    sales_df = Inputs(spark, odd_dir).sales
    assert estimate_source_bytes(sales_df) == os.path.getsize(
        table_path(odd_dir, "daily_sales")
    )
    assert (
        series.estimate_num_partitions(
            spark.createDataFrame(sales_df.rdd, sales_df.schema)
        )
        == 0
    )


@pytest.mark.parametrize("count", [0, 1, 256, 257, 1000])
def test_apply_in_slices_respects_series_batch_size(count):
    numbers = pa.array(range(count), pa.int64())
    slice_sizes = []

    def add(left, right):
        slice_sizes.append(len(left))
        return pa.array(left.to_numpy() + right.to_numpy())

    assert numeric.apply_in_slices(add, numbers, numbers).to_pylist() == list(
        range(0, 2 * count, 2)
    )
    assert max(slice_sizes) <= numeric.SERIES_BATCH_SIZE


def test_materialized_series_are_repartitioned_by_size(spark, odd_dir, monkeypatch):
    stored_df = materialise(Inputs(spark, odd_dir).series)
    target_tasks = 3 * default_task_count(spark)
    monkeypatch.setattr(
        series,
        "SOURCE_BYTES_PER_TASK",
        estimate_source_bytes(stored_df) // target_tasks,
    )
    assert repartition_series(stored_df).rdd.getNumPartitions() >= target_tasks


def test_duplicates_are_counted_exactly_without_grouping_by_sales(spark, capsys):
    day = date(2017, 3, 1)
    distinct_units = [-(2**31), -65, -64, -1, 0, 31, 32, 63, 64, 127, 128, 2**31 - 1]
    rows = [
        (day, 1, 1, units) for units in [*distinct_units, -1, 63, 63, 2**31 - 1, None]
    ]
    rows += [(date(2017, 3, 4), 1, 1, units) for units in (100, -60, -60)] + [
        (None, 1, 1, 7)
    ] * 2
    coverage_df = quality.series_coverage(create_df(spark, rows))
    coverage_df.explain()
    assert not re.search(r"keys=\[[^\]]*\bsales#", capsys.readouterr().out)
    assert coverage_df.collect() == [
        (1, 1, 22, 3, 5, 2, day, date(2017, 3, 4), 2, 2, 1)
    ]
