"""Tests for table storage: existing data is never overwritten and writes are atomic."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from shelfcast.sources import storage
from shelfcast.sources.tables import read_table
from tests.support import assert_same_rows, create_df

SCHEMA = "item bigint, ds date, value int"
DAY = date(2018, 1, 1)


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


@pytest.mark.parametrize("save", [storage.save_parquet, storage.save_csv])
def test_save_round_trips_exactly_and_rejects_existing_path(spark, tmp_path, save):
    rows = [(DAY, 1 / 3, 1e-30), (date(1969, 12, 31), -1e20, None)]
    df = create_df(spark, rows, "ds date, short float, long double")
    path = str(tmp_path / "out")
    assert_same_rows(save(df, path), df, tolerance=0)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save(df, path)


def test_parquet_source_path_requires_untransformed_full_scan(spark, tmp_path):
    df = create_df(spark, [(1, DAY, 1), (2, DAY, 2)], SCHEMA)
    path = str(tmp_path / "out")
    stored_df = storage.save_parquet(df, path)
    assert (
        storage.parquet_source_path(stored_df.select(stored_df.columns))
        == f"file:{path}"
    )
    partial_df = spark.read.parquet(path, pathGlobFilter="part-00000*")
    for other_df in (
        df,
        stored_df.filter("item = 1"),
        stored_df.toDF("value", "ds", "item"),
        partial_df,
    ):
        assert storage.parquet_source_path(other_df) is None


@pytest.mark.parametrize("cut", [storage.checkpoint, storage.materialise])
def test_lineage_truncation_writes_to_checkpoint_dir(spark, cut):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    assert cut(spark.range(5)).count() == 5
    assert set(checkpoint_dir.rglob("part-*")) > files_before


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_root(SimpleNamespace(sparkContext=context, conf={}))
