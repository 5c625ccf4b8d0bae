"""Tests for stored histories, forecasts and models under replays, reordering and failures."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from shelfcast.columns import PREDICTION_COLUMNS, SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.models import seasonal
from shelfcast.models.seasonal_fit import Settings
from shelfcast.operators.packed import pack
from shelfcast.plans import stored_forecasts
from shelfcast.plans.resumable_run import ResumableRun
from shelfcast.plans.stored_history import StoredHistory
from shelfcast.queries import upkeep
from shelfcast.queries.inputs import Inputs
from shelfcast.sources.storage import AtomicFolder
from tests import odd_tables
from tests.odd_tables import CONSTANT_SERIES, RUN_DATES
from tests.support import (
    Stopped,
    assert_same_rows,
    assert_valid_bounds,
    interval_coverage,
    absolute_error_vs_mean_baseline,
    snapshot_files,
    read_table,
    inject_failure,
    to_pandas,
)

NEW_YEAR = date(2018, 1, 1)
SPRING = date(2018, 4, 1)
FORECAST_COLUMNS = [*SERIES_DAY_KEYS, *PREDICTION_COLUMNS]
ADDITIVE_SETTINGS = Settings(seasonality_mode="additive", interval_width=0.8)


@pytest.fixture
def inputs(spark, odd_dir):
    return Inputs(spark, odd_dir)


def uninterrupted_forecast(sales_df, settings=seasonal.DEFAULTS, calendar=None):
    fitted_df = seasonal.fit(pack(sales_df), settings, calendar)
    return seasonal.forecast_ahead(fitted_df, calendar=calendar).select(
        *FORECAST_COLUMNS
    )


def test_history_merge_is_atomic_and_idempotent(
    spark, run, inputs, tmp_path, monkeypatch
):
    history = StoredHistory(spark, str(tmp_path))
    history.load(inputs.sales)
    history.merge(inputs.feed.where("message_id % 3 != 0"))
    before_failure = to_pandas(history.read())
    inject_failure(monkeypatch, AtomicFolder, "publish", 2)
    with pytest.raises(Stopped):
        history.merge(inputs.feed.where("message_id % 3 != 1"))
    assert_same_rows(history.read(), before_failure)
    history.merge(inputs.feed.where("message_id % 3 != 1"))
    assert_same_rows(history.read(), run("merge_feed_into_history", inputs.data_dir))
    with pytest.raises(FileExistsError):
        history.load(inputs.sales)


def test_upsert_handles_out_of_order_and_duplicate_runs(spark, run, inputs, tmp_path):
    current = stored_forecasts.CurrentForecasts(spark, str(tmp_path))
    for run_index in (1, 2, 0, 1):
        current.apply(inputs.forecasts, RUN_DATES[run_index])
    assert_same_rows(current.read(), run("upsert_current_forecasts", inputs.data_dir))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 0, 2), (1, 0, 2), (2, 0, 1)])
def test_inserts_and_updates_give_same_table_in_any_order(
    spark, run, inputs, tmp_path, order
):
    current = stored_forecasts.CurrentForecasts(spark, str(tmp_path))
    for run_index in order:
        current.apply(inputs.forecasts, RUN_DATES[run_index])
    assert_same_rows(
        current.read(), run("upsert_current_forecasts", inputs.data_dir), tolerance=0
    )


def test_upsert_shuffles_each_run_once_without_shuffling_target(
    spark, odd_dir, monkeypatch, capsys
):
    original_add = AtomicFolder.add

    def explain_and_add(folder, name, rows):
        rows.explain()
        original_add(folder, name, rows)

    monkeypatch.setattr(AtomicFolder, "add", explain_and_add)
    upkeep.upsert_current_forecasts(spark, odd_dir).explain()
    plans = capsys.readouterr().out
    assert plans.count("Exchange") == len(RUN_DATES)
    assert "Join" not in plans and "Window" not in plans


def test_archive_upsert_is_idempotent(spark, run, odd_dir, tmp_path):
    for _ in range(2):
        result_df = upkeep.upsert_current_forecasts(spark, odd_dir, str(tmp_path))
        assert_same_rows(
            result_df, run("upsert_current_forecasts", odd_dir), tolerance=0
        )


@pytest.mark.parametrize(
    ("key", "kept"),
    [
        ((datetime(2018, 1, 1), 1, 1), [2]),
        ((datetime(2018, 1, 1), None, 1), [0, 2]),
        ((datetime(2018, 1, 1), 1, None), [0, 2]),
        ((None, 1, 1), [0, 2]),
    ],
)
def test_upsert_deduplicates_with_null_keys_and_predictions(spark, tmp_path, key, kept):
    archive = [
        (*key, float(run_index), None, None, day)
        for run_index, day in enumerate(RUN_DATES)
    ] * 2
    data_dir = odd_tables.write(tmp_path, {"forecast_archive": archive})
    result_df = upkeep.upsert_current_forecasts(spark, data_dir).select(
        "training_date", *PREDICTION_COLUMNS
    )
    assert sorted(result_df.collect()) == [
        (RUN_DATES[run_index], run_index, None, None) for run_index in kept
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_only_changed_series_are_refitted(
    spark, inputs, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(stored_forecasts, "MAX_BROADCAST_SERIES", broadcast_limit)
    forecasts = stored_forecasts.RefreshedForecasts(spark, str(tmp_path))
    forecasts.publish(inputs.sales, NEW_YEAR)
    assert forecasts.refresh(inputs.sales, inputs.feed, SPRING) == 3
    rows = to_pandas(forecasts.read())
    assert_same_rows(
        rows[FORECAST_COLUMNS], uninterrupted_forecast(inputs.sales_with_feed)
    )
    refitted = rows[rows.training_date == str(SPRING)].groupby(SERIES_KEYS).size()
    assert refitted.to_dict() == {(1, 1): 90, (2, 1): 90, (8, 8): 90}
    files_before = snapshot_files(tmp_path)
    assert forecasts.refresh(inputs.sales, inputs.feed, date(2018, 5, 1)) == 0
    assert snapshot_files(tmp_path) == files_before


def test_resumed_run_keeps_completed_series_and_fits_only_remaining(
    spark, inputs, tmp_path, monkeypatch
):
    def create_run():
        return ResumableRun(spark, str(tmp_path), NEW_YEAR, chunks=3)

    # The run configuration, the input and one chunk are written before the injected failure.
    inject_failure(monkeypatch, AtomicFolder, "publish", 4)
    with pytest.raises(Stopped):
        create_run().attempt(inputs.series)
    first_attempt_rows = to_pandas(create_run().published())
    assert set(first_attempt_rows.groupby(SERIES_KEYS).size()) == {90}

    assert create_run().attempt(inputs.series)
    rows = to_pandas(create_run().published())
    assert_same_rows(rows[FORECAST_COLUMNS], uninterrupted_forecast(inputs.sales))
    assert_same_rows(rows[rows.attempt == 1], first_attempt_rows, tolerance=0)
    assert set(rows.attempt) == {1, 2}

    files_before = snapshot_files(tmp_path)
    assert create_run().attempt(inputs.series)
    assert snapshot_files(tmp_path) == files_before


def test_refresh_reuses_initial_settings_and_calendar(spark, inputs, tmp_path):
    initial, reopened = (
        stored_forecasts.RefreshedForecasts(spark, str(tmp_path)) for _ in range(2)
    )
    initial.publish(inputs.sales, NEW_YEAR, ADDITIVE_SETTINGS, inputs.calendar)
    reopened.refresh(inputs.sales, inputs.feed, SPRING)
    expected = uninterrupted_forecast(
        inputs.sales_with_feed, ADDITIVE_SETTINGS, inputs.calendar
    )
    assert_same_rows(reopened.read().select(*FORECAST_COLUMNS), expected)


def test_resume_query_publishes_in_both_attempts_without_duplicates(run, odd_dir):
    rows = run("forecast_resume_after_stop", odd_dir)
    assert set(rows.attempt) == {1, 2} and not rows.duplicated(SERIES_DAY_KEYS).any()


def test_saved_models_handle_all_requests_and_match_direct_forecast(
    run, odd_dir, odd_history
):
    predictions = run("score_saved_models", odd_dir)
    requests = read_table(odd_dir, "forecast_requests")
    assert_same_rows(predictions[requests.columns], requests)
    has_history = predictions.set_index(SERIES_KEYS).index.isin(
        odd_history.set_index(SERIES_KEYS).index
    )
    is_invalid = predictions[requests.columns].isna().any(axis=1)
    assert (
        predictions.status
        == np.select([is_invalid, has_history], ["invalid", "ok"], "unknown")
    ).all()
    assert (
        predictions[predictions.status != "ok"][PREDICTION_COLUMNS]
        .isna()
        .all(axis=None)
    )

    scored = predictions[predictions.status == "ok"].rename(columns={"date": "ds"})
    assert_valid_bounds(scored)
    direct_forecast = run("changepoint_forecast", odd_dir)
    expected = scored[SERIES_DAY_KEYS].merge(direct_forecast[FORECAST_COLUMNS])
    assert len(expected) > 200
    assert_same_rows(
        scored[FORECAST_COLUMNS].merge(direct_forecast[SERIES_DAY_KEYS]),
        expected,
        tolerance=1e-12,
    )
    constant_yhat = scored.groupby(SERIES_KEYS).yhat.max()[list(CONSTANT_SERIES)]
    np.testing.assert_allclose(constant_yhat, list(CONSTANT_SERIES.values()))


def test_saved_models_are_accurate_on_in_sample_requests(run, chain_dir, chain_history):
    predictions = run("score_saved_models", chain_dir).rename(columns={"date": "ds"})
    in_sample = predictions.merge(chain_history)
    assert (
        absolute_error_vs_mean_baseline(in_sample, chain_history, pd.Timestamp.max)
        < 0.8
    )
    assert interval_coverage(in_sample) > 0.9
