"""Tests for the seasonal model: edge-case series, recovery of known signals, and fit quality."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.columns import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.models import seasonal, seasonal_fit
from shelfcast.models.seasonal_fit import Settings, fit_series
from shelfcast.operators import holidays as holiday_operators
from shelfcast.operators.holidays import holiday_calendar
from shelfcast.operators.packed import pack
from shelfcast.queries import forecasting
from shelfcast.queries.inputs import HOLIDAY_DAYS_SQL, Inputs
from shelfcast.sources.tables import SCHEMAS
from tests.odd_tables import CONSTANT_SERIES, demand
from tests.support import (
    assert_same_rows,
    assert_valid_bounds,
    interval_coverage,
    to_epoch_days,
    consecutive_dates,
    create_df,
    horizon_dates,
    filter_long_series,
    run_sql,
    squared_error_vs_linear_fit,
    to_pandas,
)

FIVE_YEARS = consecutive_dates(date(2013, 1, 1), 1826)
FORECAST_QUERIES = [
    "forecast_components",
    "component_uncertainty",
    "changepoint_forecast",
    "holiday_forecast",
]


def fit_and_forecast(spark, demand_fns, model_settings=seasonal.DEFAULTS):
    rows = [
        (day, 1, item, round(demand_fn(day)))
        for item, demand_fn in enumerate(demand_fns)
        for day in FIVE_YEARS
    ]
    result = to_pandas(
        seasonal.forecast(seasonal.fit(pack(create_df(spark, rows)), model_settings))
    )
    truth = [demand_fns[item](day.date()) for item, day in zip(result.item, result.ds)]
    return result.assign(truth=truth)


def forecast_with_holidays(series, calendar):
    return seasonal.forecast(seasonal.fit(series, calendar=calendar), calendar=calendar)


@pytest.mark.parametrize("name", FORECAST_QUERIES)
def test_forecast_is_finite_and_covers_history_and_horizon(
    run, odd_dir, odd_history, name
):
    result = run(name, odd_dir)
    assert_same_rows(
        result[[*SERIES_DAY_KEYS, "y"]],
        pd.concat([odd_history, horizon_dates(odd_history)]),
    )
    assert np.isfinite(result.select_dtypes("floating").drop(columns="y")).all(
        axis=None
    )
    for series_key, units in CONSTANT_SERIES.items():
        np.testing.assert_allclose(
            result.groupby(SERIES_KEYS).get_group(series_key).yhat, units, rtol=1e-6
        )


def test_components_reconstruct_forecast(run, odd_dir):
    rows = run("forecast_components", odd_dir)
    np.testing.assert_allclose(rows.multiplicative_terms, rows.weekly + rows.yearly)
    np.testing.assert_allclose(rows.yhat, rows.trend * (1 + rows.multiplicative_terms))
    assert (
        rows.groupby([*SERIES_KEYS, rows.ds.dt.weekday]).weekly.nunique() == 1
    ).all()
    assert (
        rows.groupby([*SERIES_KEYS, to_epoch_days(rows.ds) % 1461]).yearly.nunique()
        == 1
    ).all()


def test_trend_matches_saved_changepoints(spark, odd_dir, tmp_path):
    rows = to_pandas(
        forecasting.changepoint_forecast(spark, odd_dir, output_dir=str(tmp_path))
    )
    changepoints = to_pandas(spark.read.parquet(str(tmp_path / "bends")))
    assert_same_rows(forecasting.trend_bends(spark, odd_dir), changepoints)
    for (store, item), group in rows.sort_values("ds").groupby(SERIES_KEYS):
        series_changepoints = changepoints[
            (changepoints.store == store) & (changepoints.item == item)
        ]
        history = group.dropna(subset="y")
        assert len(series_changepoints) <= 25
        assert (
            series_changepoints.bend_day <= history.ds.iloc[int(0.8 * len(history))]
        ).all()
        t = to_epoch_days(group.ds)
        changepoint_effect = (
            np.maximum(t[:, None] - to_epoch_days(series_changepoints.bend_day), 0)
            @ series_changepoints.slope_change.to_numpy()
        )
        base_trend = group.trend.to_numpy() - changepoint_effect
        np.testing.assert_allclose(
            base_trend, np.interp(t, t[[0, -1]], base_trend[[0, -1]]), atol=1e-5
        )


def test_forecast_extrapolates_noiseless_piecewise_trend(spark):
    slope_changes = (-0.9, -0.3, 0.0, 1.0, 4.0)
    rows = fit_and_forecast(
        spark,
        [
            lambda day, change=change: demand(day, 60, change)
            for change in slope_changes
        ],
    )
    future = rows[rows.y.isna()]
    np.testing.assert_allclose(future.yhat, future.truth, rtol=0.02)


def test_forecast_is_robust_to_outliers(spark):
    rows = fit_and_forecast(
        spark, [lambda day: 9999 if day.toordinal() % 200 == 0 else demand(day)]
    )
    inliers = rows[rows.truth < 9999]
    np.testing.assert_allclose(inliers.yhat, inliers.truth, rtol=0.03)


def test_forecast_stays_bounded_for_launch_after_long_zero_sales_period(spark):
    rows = [(day, 1, 1, 50 * (t >= 810)) for t, day in enumerate(FIVE_YEARS[:900])]
    result = to_pandas(seasonal.forecast(seasonal.fit(pack(create_df(spark, rows)))))
    assert result.yhat.max() < 1.5 * 50


def test_additive_seasonality_is_in_sales_units(spark):
    def demand_fn(day):
        return 50 + (day - FIVE_YEARS[0]).days / 10 + 21 * (day.weekday() == 5)

    rows = fit_and_forecast(
        spark, [demand_fn], Settings(seasonality_mode="additive", max_bends=0)
    )
    np.testing.assert_allclose(rows.yhat, rows.truth, atol=0.3)
    np.testing.assert_allclose(
        rows.weekly, np.where(rows.ds.dt.weekday == 5, 18, -3), atol=0.1
    )
    assert (rows.multiplicative_terms == 0).all()


def test_seasonality_can_be_disabled_and_interval_narrowed(spark):
    trend_only = Settings(
        weekly_seasonality=False, yearly_seasonality=False, interval_width=0.5
    )
    rows = fit_and_forecast(spark, [demand], trend_only)
    assert (rows.yhat == rows.trend).all()
    assert interval_coverage(rows) == pytest.approx(0.5, abs=0.03)


def test_component_bounds_are_valid_and_trend_interval_widens_over_horizon(
    run, odd_dir
):
    rows = run("component_uncertainty", odd_dir)
    for name in (*seasonal.COMPONENTS, "yhat"):
        assert_valid_bounds(rows, name)
    future = rows[(rows.store == 2) & (rows.item == 1) & rows.y.isna()].sort_values(
        "ds"
    )
    assert (np.diff(future.trend_upper - future.trend_lower) > 0).all()


def test_season_curves_match_forecast_components(run, odd_dir):
    curves = run("season_curves", odd_dir)
    assert_valid_bounds(curves, "effect")
    assert (curves.groupby(SERIES_KEYS).size() == 7 + 365).all()
    effects = curves.set_index([*SERIES_KEYS, "season", "position"]).effect
    components = run("forecast_components", odd_dir).query("ds.dt.year == 2017")
    positions = {
        "weekly": (components.ds.dt.weekday + 1) % 7,
        "yearly": components.ds.dt.dayofyear,
    }
    for season, position in positions.items():
        joined = components.assign(season=season, position=position).join(
            effects, on=effects.index.names
        )
        np.testing.assert_allclose(joined.effect, joined[season], atol=1e-9)


def test_holiday_effect_is_zero_on_non_holidays(run, odd_dir):
    rows = run("holiday_forecast", odd_dir)
    holiday_dates = run_sql(odd_dir, f"WITH {HOLIDAY_DAYS_SQL} FROM holiday_days").ds
    assert (rows.is_holiday == rows.ds.isin(holiday_dates)).all()
    assert (rows.holiday_effect[~rows.is_holiday] == 0).all()
    assert_valid_bounds(rows)


def test_learned_holiday_effect_applies_to_future_dates(spark):
    fair_dates = [date(year, 2, year - 2000) for year in range(2013, 2019)]
    holidays = [
        ("Fair" if day.year % 2 else " FAIR", day, None, None) for day in fair_dates
    ]
    holidays.append(("Never seen", date(2018, 3, 1), 0, 0))
    rows = [
        (day, 1, 1, round(demand(day) * (1 + (day in fair_dates))))
        for day in FIVE_YEARS
    ]
    calendar = holiday_calendar(create_df(spark, holidays, SCHEMAS["holidays"]))
    result = to_pandas(forecast_with_holidays(pack(create_df(spark, rows)), calendar))
    effects = result.set_index("ds").holiday_effect
    assert effects[pd.Timestamp(fair_dates[-1])] == pytest.approx(
        demand(fair_dates[-1]), rel=0.15
    )
    assert effects[pd.Timestamp("2018-03-01")] == 0


def test_calendar_too_large_to_send_to_tasks_gives_same_forecast(
    spark, run, odd_dir, monkeypatch
):
    expected = run("holiday_forecast", odd_dir)
    inputs = Inputs(spark, odd_dir)
    monkeypatch.setattr(holiday_operators, "MAX_CARRIED_BYTES", 0)
    result_df = forecast_with_holidays(inputs.series, inputs.calendar)
    assert_same_rows(result_df.select(*expected), expected)


def test_supports_many_holidays_on_same_dates(spark):
    days = FIVE_YEARS[:400]
    holidays = [(f"name {i}", days[i % 20 * 19], 0, 0) for i in range(1001)]
    rows = [
        (day, 1, 1, 80 if t % 19 == 0 and t < 380 else 40) for t, day in enumerate(days)
    ]
    calendar = holiday_calendar(create_df(spark, holidays, SCHEMAS["holidays"]))
    result = to_pandas(
        forecast_with_holidays(pack(create_df(spark, rows)), calendar)
    ).dropna()
    np.testing.assert_allclose(result.holiday_effect, result.y - 40, atol=0.5)


def test_reports_only_true_changepoints(spark):
    poisson = np.random.default_rng(0).poisson
    demand_fns = [
        lambda t: 100 + t,
        lambda t: poisson(100 + t / 10),
        lambda t: 100 + t + 2 * max(t - 913, 0),
        lambda t: poisson(demand(FIVE_YEARS[t], 60, bend=1)),
    ]
    rows = [
        (day, 1, item, int(demand_fn(t)))
        for item, demand_fn in enumerate(demand_fns)
        for t, day in enumerate(FIVE_YEARS)
    ]
    fitted_df = seasonal.fit(pack(create_df(spark, rows)))
    changepoints = to_pandas(seasonal.trend_changepoints(fitted_df))
    assert (
        set(changepoints.item) == {2, 3}
        and changepoints.groupby("item").size().max() <= 2
    )
    assert (
        (changepoints.bend_day - pd.Timestamp(FIVE_YEARS[905])).dt.days.abs() < 100
    ).all()
    assert seasonal.count_unconverged(fitted_df) == 0


def test_fit_reports_non_convergence_at_iteration_limit(monkeypatch):
    days = np.arange(1826)
    y = np.array([demand(day, bend=1) for day in FIVE_YEARS])
    assert fit_series(Settings(), seasonal.NO_HOLIDAYS, days, y)["converged"]
    monkeypatch.setattr(seasonal_fit, "_MAX_STEPS", 1)
    assert not fit_series(Settings(), seasonal.NO_HOLIDAYS, days, y)["converged"]


def test_model_beats_linear_baseline_with_calibrated_intervals(run, chain_dir):
    rows = filter_long_series(run("changepoint_forecast", chain_dir))
    assert (
        np.median(
            [
                squared_error_vs_linear_fit(group)
                for _, group in rows.groupby(SERIES_KEYS)
            ]
        )
        < 0.8
    )
    assert 0.93 < interval_coverage(rows) < 0.97


def test_seasonal_components_have_near_zero_mean_over_history(run, chain_dir):
    rows = filter_long_series(run("forecast_components", chain_dir))
    means = rows.groupby(SERIES_KEYS)[["weekly", "yearly"]].mean()
    assert (means.abs().max(axis=1) < 0.1).mean() > 0.9


def test_holiday_model_beats_linear_baseline_on_holidays(run, chain_dir):
    grouped = filter_long_series(run("holiday_forecast", chain_dir)).groupby(
        SERIES_KEYS
    )
    assert np.median([squared_error_vs_linear_fit(group) for _, group in grouped]) < 0.8
    holiday_error_ratios = [
        squared_error_vs_linear_fit(group, group.is_holiday) for _, group in grouped
    ]
    assert np.median(holiday_error_ratios) < 0.5


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.dictionaries(
        st.integers(17_000, 17_100) | st.integers(-700_000, 2_900_000),
        st.integers(-3, 3) | st.integers(-(2**40), 2**40),
        min_size=1,
    ),
    st.sampled_from(["multiplicative", "additive"]),
)
def test_model_parameters_are_finite_for_any_series(sales, mode):
    days, y = np.array(sorted(sales.items())).T
    model = fit_series(
        Settings(seasonality_mode=mode), seasonal.NO_HOLIDAYS, days, y.astype(float)
    )
    assert all(np.isfinite(np.array(value, float)).all() for value in model.values())


@pytest.mark.parametrize(
    "choice", [{"seasonality_mode": "cubic"}, {"interval_width": 1}, {"max_bends": -1}]
)
def test_rejects_invalid_settings(choice):
    with pytest.raises(ValueError):
        Settings(**choice)
