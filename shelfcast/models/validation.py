"""Backtesting, model selection and impact analysis for the seasonal model on held-out data."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.columns import (
    HORIZON_DAYS,
    PREDICTION_COLUMNS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
)
from shelfcast.functions.stats import error_metrics, array_mean
from shelfcast.models.seasonal import (
    DEFAULTS,
    NO_HOLIDAYS,
    fit_days,
    forecast_ahead,
    predict,
)
from shelfcast.models.seasonal_fit import MODEL_SCHEMA, Settings, fit_series
from shelfcast.operators.numeric import make_series_udf
from shelfcast.operators.packed import (
    count_days,
    days_before,
    days_between,
    days_outside,
    unpack,
    y_values,
)
from shelfcast.operators.series import series_window

TWO_YEARS = 730
# (seasonality mode, changepoints enabled) pairs, in tie-break order.
CANDIDATES = [
    ("multiplicative", False),
    ("multiplicative", True),
    ("additive", False),
    ("additive", True),
]
CANDIDATE = ["seasonality_mode", "bends"]


def backtest(
    series: DataFrame,
    cutoffs: Sequence[date],
    horizon: int = HORIZON_DAYS,
    min_train_days: int = TWO_YEARS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refit each series on data before each cutoff and predict its history within ``horizon``.

    The history is shuffled once, regardless of the number of cutoffs.
    """
    cutoff = F.col("cutoff")
    fitted = (
        series.withColumn(
            "cutoff", F.explode(F.lit(sorted(set(cutoffs))).cast("array<date>"))
        )
        .withColumn("train", days_before(cutoff))
        .withColumn("test", days_between(cutoff, F.date_add(cutoff, horizon - 1)))
        .filter((count_days("train") >= max(min_train_days, 1)) & (F.size("test") > 0))
        .withColumn("model", fit_days("train", settings))
    )
    return predict(unpack(fitted, F.col("test"))).select(
        "cutoff", *SERIES_DAY_KEYS, "y", *PREDICTION_COLUMNS
    )


def backtest_metrics(predictions: DataFrame) -> DataFrame:
    """Compute backtest error metrics and interval coverage by cutoff and series."""
    return predictions.groupBy("cutoff", *SERIES_KEYS).agg(
        F.count("*").alias("n_days"), *error_metrics("mae", "mse", "rmse", "coverage")
    )


def candidate_predictions(
    series: DataFrame,
    test_days: int = HORIZON_DAYS,
    min_train_days: int = TWO_YEARS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Hold out each series' last ``test_days`` days and predict them with all ``CANDIDATES``."""
    candidates = [
        F.struct(
            F.lit(mode).alias("seasonality_mode"),
            F.lit(use_changepoints).alias("bends"),
            fit_days(
                "train", candidate_settings(settings, mode, use_changepoints)
            ).alias("model"),
        )
        for mode, use_changepoints in CANDIDATES
    ]
    test_start = F.date_sub("last_day", test_days - 1)
    fitted = (
        series.withColumn("train", days_before(test_start))
        .filter(count_days("train") >= max(min_train_days, 1))
        .withColumn("train_y", y_values("train"))
        .select(
            *SERIES_KEYS,
            days_between(test_start, F.col("last_day")).alias("test"),
            array_mean("train_y").alias("train_mean"),
            F.array(*candidates).alias("candidates"),
        )
        .select(*SERIES_KEYS, "test", "train_mean", F.inline_outer("candidates"))
    )
    predictions = predict(unpack(fitted, F.col("test")))
    return predictions.select(*SERIES_KEYS, *CANDIDATE, "ds", "y", "yhat", "train_mean")


def candidate_settings(
    settings: Settings, seasonality_mode: str, bends: bool
) -> Settings:
    """Copy ``settings`` with the given seasonality mode, enabling changepoints if ``bends``."""
    max_changepoints = (settings.max_bends or DEFAULTS.max_bends) if bends else 0
    return replace(
        settings, seasonality_mode=seasonality_mode, max_bends=max_changepoints
    )


def score_candidates(predictions: DataFrame) -> DataFrame:
    """Compute holdout MAE for each candidate and the training mean; flag the best per series."""
    rank_window = series_window().orderBy("mae", F.desc("seasonality_mode"), "bends")
    return (
        predictions.groupBy(*SERIES_KEYS, *CANDIDATE)
        .agg(
            F.count("*").alias("n_test"),
            F.avg(F.abs(F.col("y") - F.col("train_mean"))).alias("mean_mae"),
            *error_metrics("mae"),
        )
        .withColumn("chosen", F.row_number().over(rank_window) == 1)
    )


def select_best_candidates(scores: DataFrame) -> DataFrame:
    """Return the best-scoring candidate for each series."""
    return scores.filter("chosen").select(*SERIES_KEYS, *CANDIDATE)


def fit_selected_candidate(days: Column | str, settings: Settings = DEFAULTS) -> Column:
    """Fit a model to a series' ``days`` using the values in its ``CANDIDATE`` columns."""

    def fit_candidate(days: np.ndarray, y: np.ndarray, *candidate: str | bool) -> dict:
        return fit_series(
            candidate_settings(settings, *candidate), NO_HOLIDAYS, days, y
        )

    return make_series_udf(fit_candidate, MODEL_SCHEMA)(days, *CANDIDATE)


def forecast_selected_candidates(
    series: DataFrame,
    selected: DataFrame,
    horizon: int = HORIZON_DAYS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast each series with its ``selected`` candidate, falling back to ``settings``."""
    defaults = {
        "seasonality_mode": settings.seasonality_mode,
        "bends": settings.max_bends > 0,
    }
    with_candidates = series.join(selected, SERIES_KEYS, "left").fillna(defaults)
    fitted = with_candidates.withColumn(
        "model", fit_selected_candidate("blocks", settings)
    )
    return forecast_ahead(fitted, horizon).select(
        *SERIES_DAY_KEYS, *CANDIDATE, *PREDICTION_COLUMNS
    )


def fit_given_and_tuned(
    settings: Settings, days: np.ndarray, y: np.ndarray, *candidate: str | bool
) -> dict:
    """Fit baseline and tuned models for one series, reusing the fit if their settings match."""
    tuned_settings = candidate_settings(settings, *candidate)
    baseline = fit_series(settings, NO_HOLIDAYS, days, y)
    tuned = (
        baseline
        if tuned_settings == settings
        else fit_series(tuned_settings, NO_HOLIDAYS, days, y)
    )
    return {"given": baseline, "tuned": tuned}


def compare_given_and_tuned(
    training: DataFrame, selected: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the ``test`` blocks with baseline and tuned models, for series with a candidate.

    ``fit`` is "given" for the baseline ``settings`` and "tuned" for the ``selected`` candidate.
    """
    model_type = StructType.fromDDL(MODEL_SCHEMA).simpleString()
    fit_udf = make_series_udf(
        partial(fit_given_and_tuned, settings),
        f"given {model_type}, tuned {model_type}",
    )
    fits = [
        F.struct(F.lit(name).alias("fit"), F.col("models")[name].alias("model"))
        for name in ("given", "tuned")
    ]
    fitted = (
        training.join(selected, SERIES_KEYS)
        .withColumn("models", fit_udf("blocks", *CANDIDATE))
        .withColumns(
            {"train_mean": array_mean(y_values("blocks")), "fits": F.array(*fits)}
        )
        .select(*SERIES_KEYS, "test", "train_mean", F.inline_outer("fits"))
    )
    predictions = predict(unpack(fitted, F.col("test")))
    return predictions.select(
        *SERIES_DAY_KEYS, "fit", "y", *PREDICTION_COLUMNS, "train_mean"
    )


def shock_impact(
    series: DataFrame,
    first_day: date,
    last_day: date,
    min_train_days: int = 365,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare sales in a period with a counterfactual from a model fitted on all other days."""
    fitted = (
        series.withColumn("inside", days_between(first_day, last_day))
        .filter(
            count_days("inside").between(1, F.col("n_days") - max(min_train_days, 1))
        )
        .withColumn("model", fit_days(days_outside(first_day, last_day), settings))
    )
    return (
        predict(unpack(fitted, F.col("inside")))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("n_days"),
            F.sum("y").alias("sales"),
            F.sum("yhat").alias("expected_sales"),
        )
        .withColumn("excess", F.col("sales") - F.col("expected_sales"))
    )
