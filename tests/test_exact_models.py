"""Compare exact models that SQL cannot express with brute-force results on edge-case series."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException

from shelfcast.columns import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.models import custom, demand_index
from shelfcast.operators.packed import pack
from tests.support import (
    assert_same_rows,
    to_epoch_days,
    consecutive_dates,
    create_df,
    horizon_dates,
    to_pandas,
)


def test_fourier_forecast_matches_ridge_regression(run, odd_dir, odd_history):
    def fourier_features(t):
        periods = [7 / k for k in range(1, 4)] + [365.25 / k for k in range(1, 11)]
        angles = 2 * np.pi * t[:, None] / periods
        return np.hstack([np.sin(angles), np.cos(angles)])

    expected = []
    for _, history in odd_history.groupby(SERIES_KEYS):
        future, y = horizon_dates(history), history.y.to_numpy(float)
        t, t_future = (
            to_epoch_days(rows.ds) - to_epoch_days(history.ds)[0]
            for rows in (history, future)
        )
        trend_fn = np.poly1d(np.polyfit(t, y, 1) if len(t) > 1 else y)
        penalty = np.sqrt(1 + np.mean(trend_fn(t) ** 2)) * np.eye(26)
        design = np.vstack([fourier_features(t) * trend_fn(t)[:, None], penalty])
        weights = np.linalg.lstsq(design, np.append(y - trend_fn(t), np.zeros(26)))[0]
        trend = trend_fn(t_future)
        expected.append(
            future.assign(
                trend=trend, yhat=trend * (1 + fourier_features(t_future) @ weights)
            )
        )
    assert_same_rows(run("fourier_forecast", odd_dir), pd.concat(expected))


def test_smoothing_forecast_matches_per_series_loop(run, odd_dir, odd_history):
    expected = []
    for _, history in odd_history.groupby(SERIES_KEYS):
        level = float(history.y.iloc[0])
        offsets = np.zeros(7)
        errors = []
        for day, y in zip(history.ds[1:], history.y[1:]):
            errors.append(y - level - offsets[day.weekday()])
            level += 0.1 * errors[-1]
            offsets[day.weekday()] += 0.05 * errors[-1]
        future = horizon_dates(history)
        rmse = np.sqrt(np.mean(np.square(errors))) if errors else np.nan
        expected.append(
            future.assign(yhat=level + offsets[future.ds.dt.weekday], rmse=rmse)
        )
    assert_same_rows(run("smoothing_forecast", odd_dir), pd.concat(expected))


def assert_index_matches_all_totals(index, history):
    positive_sales = history[history.y > 0].merge(index[["ds", "demand_index"]])
    by_series = positive_sales.groupby(SERIES_KEYS)
    scale = by_series.y.transform("sum") / by_series.demand_index.transform("sum")
    by_day = positive_sales.assign(
        modelled=scale * positive_sales.demand_index
    ).groupby("ds", as_index=False)
    totals = by_day.agg(
        n_series=("y", "size"), sales=("y", "sum"), modelled=("modelled", "sum")
    )
    assert len(positive_sales) == (history.y > 0).sum()
    assert_same_rows(
        index.drop(columns="demand_index"), totals.drop(columns="modelled")
    )
    np.testing.assert_allclose(totals.modelled, totals.sales, rtol=1e-8)


def test_demand_index_chains_short_lived_series_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(demand_index, "_SERIES_DAYS_PER_TASK", 1)
    days = consecutive_dates(date(2018, 1, 1), 9)
    true_index = np.array([1, 2, 4, 3, 5, 1, 1, 6, 2])
    rows = [
        (days[day], 1, item, int(true_index[day]) * (item + 1))
        for item in range(8)
        for day in (item, item + 1)
    ]
    index = to_pandas(
        demand_index.like_for_like_index(create_df(spark, rows))
    ).sort_values("ds")
    np.testing.assert_allclose(
        index.demand_index, true_index / true_index.mean(), rtol=1e-7
    )


@pytest.mark.parametrize(
    ("n_series", "length", "step", "cells"),
    [(1825, 2, 1, 1 << 24), (258, 21, 7, 1 << 24), (20, 21, 7, 10_000)],
    ids=["two days each", "three weeks each", "a calendar in three blocks"],
)
def test_demand_index_converges_quickly_with_high_item_turnover(
    spark, monkeypatch, n_series, length, step, cells
):
    passes, run_pass = [], demand_index._run_pass
    monkeypatch.setattr(demand_index, "_COUPLING_CELLS", cells)
    monkeypatch.setattr(
        demand_index, "_run_pass", lambda *args: passes.append(1) or run_pass(*args)
    )
    days = consecutive_dates(date(2013, 1, 1), 1826)
    rng = np.random.default_rng(0)
    rows = [
        (day, 1, item, int(rng.integers(5, 50)))
        for item in range(n_series)
        for day in days[item * step :][:length]
    ]
    index = to_pandas(demand_index.like_for_like_index(create_df(spark, rows)))
    history = to_pandas(create_df(spark, rows)).rename(
        columns={"date": "ds", "sales": "y"}
    )
    assert_index_matches_all_totals(index, history)
    assert index.demand_index.mean() == pytest.approx(1) and len(passes) < 40


def test_custom_rule_raises_when_value_does_not_fit_declared_type(spark):
    def fractional_rule(history, days):
        return pd.DataFrame({"units": 0.5}, days)

    series = pack(create_df(spark, [(date(2018, 1, 1), 1, 1, 1)]))
    with pytest.raises(PythonException, match="truncated"):
        custom.forecast_with_rule(series, fractional_rule, "units int").collect()


def test_custom_rule_receives_full_history_and_output_includes_keys_and_actuals(spark):
    def last_value_rule(history, days):
        future = days[days > history.ds.max()]
        return pd.DataFrame(
            {"note": f"{len(history)} days", "units": history.y.iloc[-1]}, future
        )

    day1, day2, day3 = consecutive_dates(date(2018, 1, 1), 3)
    sales = create_df(
        spark, [(day2, 1, 5, 4), (day1, 1, 5, 1), (day1, 1, 5, 2), (day1, 2, 5, 9)]
    )
    result = custom.forecast_with_rule(
        pack(sales), last_value_rule, "units int, note string", horizon=1
    )
    assert list(map(tuple, result.orderBy(*SERIES_DAY_KEYS).collect())) == [
        (day1, 1, 5, 3.0, None, None),
        (day2, 1, 5, 4.0, None, None),
        (day3, 1, 5, None, 4, "2 days"),
        (day1, 2, 5, 9.0, None, None),
        (day2, 2, 5, None, 9, "1 days"),
    ]
    with pytest.raises(ValueError, match="cannot declare"):
        custom.forecast_with_rule(pack(sales), last_value_rule, "y double")
