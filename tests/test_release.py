"""Tests for the production model review job."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from shelfcast.columns import SERIES_KEYS
from shelfcast.models import validation
from shelfcast.models.seasonal_fit import Settings
from shelfcast.plans.review import review_models
from shelfcast.queries.inputs import HOLDOUT_START
from shelfcast.sources.tables import table_path
from tests.support import (
    to_pandas,
)


def test_review_evaluates_given_and_tuned_models_on_holdout(
    spark, run, chain_dir, chain_history, tmp_path
):
    sales_path = table_path(chain_dir, "daily_sales")
    job = review_models(
        spark, sales_path, str(tmp_path), HOLDOUT_START, settings=Settings()
    )
    review = to_pandas(job.tables["review"]).set_index(SERIES_KEYS).sort_index()
    lead_days = (chain_history.ds - pd.Timestamp(HOLDOUT_START)).dt.days
    split_flags = chain_history.assign(
        n_train=lead_days < 0, n_test=lead_days.between(0, 89)
    )
    count_columns = ["n_train", "n_test"]
    assert review[count_columns].equals(
        split_flags.groupby(SERIES_KEYS)[count_columns].sum()
    )
    evaluated = review.query("n_train >= 820 and n_test > 0")
    assert evaluated.notna().all(axis=None)
    assert (
        review.drop(index=evaluated.index, columns=count_columns).isna().all(axis=None)
    )

    backtest = run("rolling_backtest", chain_dir).query(f"cutoff >= '{HOLDOUT_START}'")
    backtest_mae = (
        (backtest.y - backtest.yhat)
        .abs()
        .groupby([backtest.store, backtest.item])
        .mean()
    )
    np.testing.assert_allclose(evaluated.given_mae, backtest_mae[evaluated.index])
    same_settings = evaluated[
        (evaluated.seasonality_mode == "multiplicative") & evaluated.bends
    ]
    assert len(same_settings) > 0 and same_settings.given_mae.equals(
        same_settings.tuned_mae
    )
    assert evaluated.tuned_mae.sum() < 0.8 * evaluated.mean_mae.sum()
    assert (
        job.figures["tuning_won"] == (evaluated.tuned_mae < evaluated.given_mae).sum()
    )
    assert job.tables["candidate_scores"].count() == 4 * len(evaluated)


@pytest.mark.parametrize(
    ("mode", "bends", "n_fits"),
    [("multiplicative", True, 1), ("multiplicative", False, 2), ("additive", True, 2)],
)
def test_review_refits_only_when_tuned_settings_differ(
    monkeypatch, mode, bends, n_fits
):
    fitted_settings = []
    original_fit = validation.fit_series
    monkeypatch.setattr(
        validation,
        "fit_series",
        lambda *args: fitted_settings.append(args[0]) or original_fit(*args),
    )
    days = np.arange(900)
    models = validation.fit_given_and_tuned(
        Settings(), days, 20.0 + days % 7, mode, bends
    )
    assert len(fitted_settings) == len(set(fitted_settings)) == n_fits
    assert models["given"]["multiplicative"]
    assert models["tuned"]["multiplicative"] == (mode == "multiplicative")
    assert (len(models["tuned"]["stretches"]) > 1) == bends
