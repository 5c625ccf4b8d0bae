"""Test helpers for building small inputs and comparing results in pandas."""

from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.columns import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.sources.tables import SALES_SCHEMA, SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def consecutive_dates(start_date: date, n_days: int) -> list[date]:
    return [start_date + timedelta(offset) for offset in range(n_days)]


def arrow_table(rows, schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[dtype])
            for index, (name, dtype) in enumerate(fields)
        }
    )


def create_df(spark, rows, schema: str = SALES_SCHEMA):
    return spark.createDataFrame(arrow_table(rows, schema))


def to_pandas(data) -> pd.DataFrame:
    """Convert Spark or Arrow data to pandas, casting dates and timestamps to naive UTC timestamps."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_temporal(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pandas()


def read_table(data_dir: str, name: str) -> pd.DataFrame:
    return to_pandas(pq.read_table(table_path(data_dir, name)))


def daily_history(data_dir: str) -> pd.DataFrame:
    sales = to_pandas(pq.read_table(table_path(data_dir, "daily_sales")).drop_null())
    renamed = sales.rename(columns={"date": "ds", "sales": "y"}).astype({"y": "int64"})
    return renamed.groupby(SERIES_DAY_KEYS, as_index=False).y.sum()


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return to_pandas(connection.sql(sql).to_arrow_table())


def assert_same_rows(actual, expected, tolerance: float = 1e-6) -> None:
    """Assert that both inputs have the same columns and rows, ignoring row order."""

    def sort_rows(df) -> pd.DataFrame:
        df = df if isinstance(df, pd.DataFrame) else to_pandas(df)
        sort_columns = sorted(df, key=lambda name: name in inexact_columns)
        return df.sort_values(sort_columns, ignore_index=True)

    expected = expected if isinstance(expected, pd.DataFrame) else to_pandas(expected)
    floats = expected.select_dtypes("floating").fillna(0)
    inexact_columns = {name for name in floats if (floats[name] % 1 != 0).any()}
    pd.testing.assert_frame_equal(
        sort_rows(actual),
        sort_rows(expected),
        check_dtype=False,
        rtol=tolerance,
        atol=tolerance,
    )


def to_epoch_days(dates: pd.Series) -> np.ndarray:
    return dates.to_numpy("datetime64[D]").astype(np.int64)


def horizon_dates(history: pd.DataFrame, horizon: int = 90) -> pd.DataFrame:
    """Return the ``horizon`` dates following each series' last observation."""
    rows = [
        (*series, last_date + timedelta(offset + 1))
        for series, last_date in history.groupby(SERIES_KEYS).ds.max().items()
        for offset in range(horizon)
    ]
    return pd.DataFrame(rows, columns=SERIES_DAY_KEYS).astype({"ds": "datetime64[us]"})


def assert_valid_bounds(df: pd.DataFrame, column: str = "yhat") -> None:
    lower = df[f"{column}_lower"]
    estimate = df[column]
    upper = df[f"{column}_upper"]
    assert np.isfinite([lower, estimate, upper]).all()
    assert estimate.between(lower, upper).all()


def interval_coverage(df: pd.DataFrame) -> float:
    observed = df.dropna(subset="y")
    return observed.y.between(observed.yhat_lower, observed.yhat_upper).mean()


def filter_long_series(df: pd.DataFrame) -> pd.DataFrame:
    """Return the non-null observations of series that have at least 730 (two years)."""
    observed = df.dropna(subset="y")
    return observed[observed.groupby(SERIES_KEYS).y.transform("size") >= 730]


def squared_error_vs_linear_fit(series_df: pd.DataFrame, mask=slice(None)) -> float:
    """Return one series' squared error relative to that of a least-squares linear fit."""
    t = to_epoch_days(series_df.ds)
    y = series_df.y.astype(float)
    linear_fit = np.polyval(np.polyfit(t, y, 1), t)
    return ((y - series_df.yhat)[mask] ** 2).sum() / max(
        ((y - linear_fit)[mask] ** 2).sum(), 1e-9
    )


def absolute_error_vs_mean_baseline(
    df: pd.DataFrame, history: pd.DataFrame, cutoff
) -> float:
    """Return total absolute error relative to a baseline of each series' mean before ``cutoff``."""
    means = (
        history[history.ds < pd.Timestamp(cutoff)]
        .groupby(SERIES_KEYS)
        .y.mean()
        .rename("mean_y")
    )
    observed = df.dropna(subset="y").join(means, on=SERIES_KEYS)
    return (observed.y - observed.yhat).abs().sum() / (
        observed.y - observed.mean_y
    ).abs().sum()


def snapshot_files(directory) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


class Stopped(Exception):
    """Raised to simulate a crash in the middle of a job."""


def inject_failure(
    monkeypatch, target, method_name: str, fail_on_call: int, after: bool = False
) -> None:
    """Raise ``Stopped`` on the nth call of a method, running that call first if ``after`` is set."""
    original, calls = getattr(target, method_name), []

    def failing_wrapper(*args, **kwargs):
        calls.append(method_name)
        if len(calls) != fail_on_call or after:
            original(*args, **kwargs)
        if len(calls) == fail_on_call:
            raise Stopped

    monkeypatch.setattr(target, method_name, failing_wrapper)
