"""Evaluate models on holdout data and check that it does not leak into training."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from shelfcast.columns import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.models import pooled
from shelfcast.models.validation import CANDIDATE
from shelfcast.operators.hierarchy import LEVEL_KEYS, TOTAL_LEVELS
from shelfcast.plans import studies
from shelfcast.queries import forecasting
from shelfcast.queries.inputs import HOLDOUT_START, Inputs
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    assert_valid_bounds,
    interval_coverage,
    consecutive_dates,
    absolute_error_vs_mean_baseline,
    create_df,
    horizon_dates,
    filter_long_series,
    to_pandas,
)

CUTOFF = pd.Timestamp(HOLDOUT_START)
SHOCK_PERIOD = date(2016, 3, 7), date(2016, 5, 1)


def write_perturbed_tables(output_dir, start, end):
    """Write the edge-case tables with non-null sales set to 500 from ``start`` through ``end``."""
    sales = [
        (
            day,
            store,
            item,
            500 if day and start <= day <= end and units is not None else units,
        )
        for day, store, item, units in odd_tables.build_tables()["daily_sales"]
    ]
    return odd_tables.write(output_dir, {"daily_sales": sales})


def held_out_days(series, history):
    days = pd.DataFrame({"ds": pd.date_range(CUTOFF, periods=90, unit="us")})
    return (
        series[SERIES_KEYS]
        .drop_duplicates()
        .merge(days, "cross")
        .merge(history, "left")
    )


@pytest.mark.parametrize(
    "name",
    ["pooled_forecast", "new_series_forecast", "coherent_forecast", "rolling_backtest"],
)
def test_holdout_sales_do_not_leak_into_predictions(run, odd_dir, tmp_path, name):
    original = run(name, odd_dir)
    perturbed = run(name, write_perturbed_tables(tmp_path, HOLDOUT_START, date.max))
    assert np.isfinite(original.yhat).all() and original.y.sum() != perturbed.y.sum()
    assert_same_rows(perturbed.drop(columns="y"), original.drop(columns="y"))


def test_backtest_beats_mean_baseline_and_saves_metrics(
    spark, chain_dir, chain_history, tmp_path
):
    rows = to_pandas(
        forecasting.rolling_backtest(spark, chain_dir, output_dir=str(tmp_path))
    )
    assert_valid_bounds(rows)
    assert 0.85 < interval_coverage(rows) < 0.99
    for cutoff in map(pd.Timestamp, forecasting.BACKTEST_CUTOFFS):
        lead_days = (chain_history.ds - cutoff).dt.days
        eligible = filter_long_series(chain_history[lead_days < 0])[
            SERIES_KEYS
        ].drop_duplicates()
        fold_rows = rows[rows.cutoff == cutoff]
        expected = chain_history[lead_days.between(0, 89)].merge(eligible)
        assert_same_rows(fold_rows[expected.columns], expected)
        assert absolute_error_vs_mean_baseline(fold_rows, chain_history, cutoff) < 0.8
    saved_metrics = to_pandas(spark.read.parquet(str(tmp_path / "metrics")))
    errors = rows.assign(mae=(rows.y - rows.yhat).abs(), mse=(rows.y - rows.yhat) ** 2)
    errors["coverage"] = rows.y.between(rows.yhat_lower, rows.yhat_upper)
    expected_metrics = errors.groupby(["cutoff", *SERIES_KEYS], as_index=False)[
        ["mae", "mse", "coverage"]
    ].mean()
    assert_same_rows(saved_metrics[expected_metrics.columns], expected_metrics)


def test_tuning_chooses_one_best_candidate_that_beats_mean_baseline(
    run, chain_dir, chain_history
):
    scores = run("tune_model_per_series", chain_dir)
    chosen = scores[scores.chosen].set_index(SERIES_KEYS).sort_index()
    assert (scores.groupby(SERIES_KEYS).size() == 4).all()
    assert chosen.mae.equals(scores.groupby(SERIES_KEYS).mae.min())
    assert chosen.mae.sum() < 0.8 * chosen.mean_mae.sum()
    is_test = (
        chain_history.groupby(SERIES_KEYS).ds.transform("max") - chain_history.ds
    ).dt.days < 90
    train_means = (
        filter_long_series(chain_history[~is_test])
        .groupby(SERIES_KEYS)
        .y.mean()
        .rename("mean_y")
    )
    test = chain_history[is_test].join(train_means, on=SERIES_KEYS, how="inner")
    baseline_errors = (
        (test.y - test.mean_y)
        .abs()
        .groupby([test.store, test.item])
        .agg(["size", "mean"])
    )
    np.testing.assert_allclose(chosen[["n_test", "mean_mae"]], baseline_errors)


def test_tuned_forecast_uses_chosen_settings_per_series(
    spark, odd_dir, odd_history, tmp_path
):
    rows = to_pandas(
        forecasting.tuned_forecast(spark, odd_dir, output_dir=str(tmp_path))
    )
    assert_same_rows(rows[SERIES_DAY_KEYS], horizon_dates(odd_history))
    assert_valid_bounds(rows)
    used_settings = rows[[*SERIES_KEYS, *CANDIDATE]].drop_duplicates()
    chosen_settings = to_pandas(spark.read.parquet(str(tmp_path / "chosen_settings")))
    assert_same_rows(used_settings.merge(chosen_settings[SERIES_KEYS]), chosen_settings)
    by_series = used_settings.set_index(SERIES_KEYS)
    constant = by_series.loc[(1, 2)]
    too_short_to_tune = by_series.loc[(3, 1)]
    assert constant.tolist() == ["multiplicative", False]
    assert too_short_to_tune.tolist() == ["multiplicative", True]


def test_shock_impact_baseline_excludes_shock_period(run, odd_dir, tmp_path):
    impact = run("shock_impact_estimate", odd_dir)
    perturbed = run(
        "shock_impact_estimate", write_perturbed_tables(tmp_path, *SHOCK_PERIOD)
    )
    assert_same_rows(
        perturbed[[*SERIES_KEYS, "expected_sales"]],
        impact[[*SERIES_KEYS, "expected_sales"]],
    )
    np.testing.assert_allclose(impact.excess, impact.sales - impact.expected_sales)
    lift = impact.set_index(SERIES_KEYS).eval("sales / expected_sales").to_dict()
    assert lift == pytest.approx({(1, 1): 2.2, (2, 1): 2.2, (1, 2): 1}, rel=0.05)


def test_pooled_model_beats_mean_baseline_and_reports_mae(
    spark, chain_dir, chain_history, tmp_path
):
    job = studies.train_pooled_model(
        Inputs(spark, chain_dir).sales, str(tmp_path), HOLDOUT_START
    )
    rows = to_pandas(job.tables["predictions"].drop("mean_y"))
    expected = held_out_days(chain_history[chain_history.ds < CUTOFF], chain_history)
    assert_same_rows(rows.drop(columns="yhat"), expected)
    assert (rows.yhat >= 0).all()
    relative_mae = absolute_error_vs_mean_baseline(rows, chain_history, CUTOFF)
    assert relative_mae < 0.8
    assert job.figures["mae"] / job.figures["mean_mae"] == pytest.approx(relative_mae)


def test_pooled_weekly_seasonality_uses_all_series_when_history_is_short(spark):
    days = consecutive_dates(date(2017, 1, 1), 200)
    chain_rows = [
        (day, store, 1, 10 + 10 * (day.weekday() == 5))
        for day in days
        for store in range(10)
    ]
    model = pooled.fit(create_df(spark, chain_rows)).first()
    np.testing.assert_allclose(model.weekday, [0.877] * 6 + [1.754], atol=0.01)
    assert model.converged
    new_item_rows = [(day, 1, 2, 10 + 20 * (day.weekday() == 0)) for day in days[-21:]]
    assert (
        pooled.fit(create_df(spark, chain_rows + new_item_rows))
        .where("item = 1")
        .first()
        != model
    )


def test_short_series_do_not_flatten_pooled_yearly_seasonality(spark):
    days = consecutive_dates(date(2014, 1, 1), 1095)
    yearly_factors = 1 + 0.5 * np.cos(2 * np.pi * np.arange(1095) / 365)
    long_series = [
        (day, 1, 0, round(100 * yearly_factors[t])) for t, day in enumerate(days)
    ]
    short_series = [
        (day, 1, 1 + t // 60, round(100 * yearly_factors[t]))
        for t, day in enumerate(days)
    ]
    week_factors = (
        pooled.fit(create_df(spark, long_series + short_series))
        .where("item = 1")
        .first()
        .week
    )
    assert week_factors[0] / week_factors[26] == pytest.approx(3, rel=0.1)


def test_lead_time_quantiles_cover_most_actual_totals(run, chain_dir, chain_history):
    rows = run("lead_time_demand", chain_dir)
    lead_days = (chain_history.ds - CUTOFF).dt.days
    assert len(rows) == 3 * len(chain_history[lead_days < 0].groupby(SERIES_KEYS))
    for span, span_rows in rows.groupby("span_days"):
        totals = (
            chain_history[lead_days.between(0, span - 1)]
            .groupby(SERIES_KEYS)
            .y.sum(min_count=span)
        )
        np.testing.assert_array_equal(
            span_rows.actual, span_rows.join(totals, on=SERIES_KEYS).y
        )
    train_means = (
        filter_long_series(chain_history[lead_days < 0]).groupby(SERIES_KEYS).y.mean()
    )
    eval_rows = rows.join(train_means, on=SERIES_KEYS).dropna()
    assert 0.8 < eval_rows.actual.between(eval_rows.p05, eval_rows.p95).mean() < 0.97
    assert (eval_rows.p95 - eval_rows.p05).sum() < 0.4 * eval_rows.actual.sum()
    baseline_error = (eval_rows.y * eval_rows.span_days - eval_rows.actual).abs().sum()
    assert (eval_rows.p50 - eval_rows.actual).abs().sum() < 0.6 * baseline_error


def test_holdout_sales_do_not_leak_into_lead_time_quantiles(run, odd_dir, tmp_path):
    rows = run("lead_time_demand", odd_dir).drop(columns="actual")
    perturbed = run(
        "lead_time_demand", write_perturbed_tables(tmp_path, HOLDOUT_START, date.max)
    )
    assert_same_rows(perturbed.drop(columns="actual"), rows)
    assert rows.eval("0 <= p05 <= p50 <= p95").all() and np.isfinite(rows.p95).all()
    for series_key, units in odd_tables.CONSTANT_SERIES.items():
        series_rows = rows.groupby(SERIES_KEYS).get_group(series_key)
        np.testing.assert_allclose(
            series_rows.p50, max(units, 0) * series_rows.span_days.astype(float)
        )


def test_new_series_use_seasonality_of_donor_series(run, chain_dir, chain_history):
    rows = run("new_series_forecast", chain_dir)
    train = chain_history[chain_history.ds < CUTOFF]
    new_series = train[
        (CUTOFF - train.groupby(SERIES_KEYS).ds.transform("min")).dt.days <= 364
    ]
    assert_same_rows(
        rows[[*SERIES_DAY_KEYS, "y"]], held_out_days(new_series, chain_history)
    )
    donor_counts = filter_long_series(train).groupby("item").store.nunique()
    assert (rows.n_donors == rows.item.map(donor_counts).fillna(0)).all()
    assert (rows.yhat >= 0).all()
    assert (
        absolute_error_vs_mean_baseline(rows[rows.n_donors > 0], chain_history, CUTOFF)
        < 0.8
    )


def test_coherent_forecasts_add_up_at_every_hierarchy_level(
    run, chain_dir, chain_history
):
    rows = run("coherent_forecast", chain_dir)
    series = rows[rows.level == "series"]
    active = chain_history[(CUTOFF - chain_history.ds).dt.days.between(1, 28)]
    assert_same_rows(
        series[[*SERIES_DAY_KEYS, "y"]], held_out_days(active, chain_history)
    )
    for level in TOTAL_LEVELS:
        keys = [*LEVEL_KEYS[level], "ds"]
        sums = series.groupby(keys, as_index=False)[["y", "yhat"]].sum(min_count=1)
        assert_same_rows(rows[rows.level == level][sums.columns], sums)
    assert not np.allclose(series.yhat, series.base_yhat)
    assert absolute_error_vs_mean_baseline(series, chain_history, CUTOFF) < 0.8
