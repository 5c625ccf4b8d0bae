"""Forecast accuracy metrics. Forecasts and actuals are always matched by key."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions.dates import RETAIL_YEAR_DAYS, weekday
from shelfcast.functions.stats import (
    error_metrics,
    forecast_error,
    is_within_interval,
    ratio_if_positive,
)
from shelfcast.operators.history import without_nulls
from shelfcast.operators.holidays import with_holidays
from shelfcast.operators.reports import (
    filter_out_of_sample,
    forecasts_with_known_actuals,
    with_actuals,
    drop_interval_bounds,
    deduplicate_forecasts,
)
from shelfcast.operators.skew import broadcast_if_small, with_preceding_total, with_rank
from shelfcast.sources.storage import materialise

# Maximum number of (store, lead week) pairs to broadcast.
_MAX_BROADCAST_CELLS = 1_000_000


def forecast_vs_actual(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each prediction with its actual, error and in-interval flag (null if unknown)."""
    return with_actuals(forecasts, sales).select(
        "training_date",
        *SERIES_DAY_KEYS,
        "y",
        "yhat",
        forecast_error().alias("error"),
        is_within_interval().alias("inside"),
    )


def fit_metrics(forecasts: DataFrame, sales: DataFrame, cutoff: date) -> DataFrame:
    """Compute MAE, MSE and RMSE by run and series for dates before ``cutoff``."""
    return (
        forecasts_with_known_actuals(
            drop_interval_bounds(forecasts).filter(F.col("ds") < cutoff), sales
        )
        .groupBy("training_date", *SERIES_KEYS)
        .agg(F.count("*").alias("n_days"), *error_metrics("mae", "mse", "rmse"))
    )


def accuracy_by_lead(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute errors, interval coverage and width by lead time; the training date is day 1."""
    width = F.col("yhat_upper").cast("double") - F.col("yhat_lower")
    return (
        forecasts_with_known_actuals(filter_out_of_sample(forecasts), sales)
        .groupBy((F.datediff("ds", "training_date") + 1).alias("lead_day"))
        .agg(
            F.count("*").alias("n"),
            *error_metrics("bias", "mae", "rmse", "coverage"),
            F.avg(width).alias("mean_width"),
        )
    )


def errors_by_calendar(
    forecasts: DataFrame, sales: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute bias and MAE by store, weekday and holiday flag."""
    return (
        with_holidays(
            forecasts_with_known_actuals(
                drop_interval_bounds(filter_out_of_sample(forecasts)), sales
            ),
            calendar,
        )
        .groupBy("store", weekday("ds").alias("weekday"), "is_holiday")
        .agg(
            F.count("*").alias("n"),
            F.sum("y").alias("sales"),
            F.sum("yhat").alias("predicted"),
            *error_metrics("bias", "mae"),
        )
    )


def skill_by_series(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Rank each store's series by MAE relative to a yearly seasonal naive forecast, worst first."""
    with_baseline = with_actuals(
        drop_interval_bounds(filter_out_of_sample(forecasts)),
        sales,
        naive=RETAIL_YEAR_DAYS,
    )
    scores = (
        without_nulls(with_baseline, "y", "naive")
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("n"),
            *error_metrics("mae"),
            F.avg(F.abs(F.col("y") - F.col("naive"))).alias("naive_mae"),
        )
        .withColumn("ratio", ratio_if_positive(F.col("mae"), F.col("naive_mae")))
    )
    return with_rank(scores, "store", "ratio", tiebreak="item")


def calibrate_intervals(
    forecasts: DataFrame, sales: DataFrame, coverage: float = 0.95, min_scores: int = 20
) -> DataFrame:
    """Calibrate the latest run's prediction intervals using split conformal prediction.

    Each earlier forecast for a date before the latest run gets a nonconformity score: its absolute
    error divided by its interval half-width. The scaling ``factor`` per store and ``lead_week`` is
    the ``coverage`` quantile of those scores, or 1 if there are fewer than ``min_scores``.
    The quantile is exact, and no single task sorts all of a store's rows.
    """
    latest_run = forecasts.agg(F.max("training_date")).first()[0]
    out_of_sample = filter_out_of_sample(forecasts)
    lead_week = F.expr("int(datediff(ds, training_date) div 7 + 1)").alias("lead_week")
    group_key = F.struct("store", lead_week).alias("cell")
    half_width = F.abs(F.col("yhat_upper").cast("double") - F.col("yhat_lower")) / 2
    scores = materialise(
        forecasts_with_known_actuals(
            out_of_sample.filter(F.col("ds") < latest_run), sales
        )
        .filter(half_width > 0)
        .groupBy(group_key, (F.abs(forecast_error()) / half_width).alias("score"))
        .count()
    )
    group_sizes = materialise(
        scores.groupBy("cell").agg(F.sum("count").alias("n_scores"))
    )
    meets_coverage = F.col("preceding") + F.col("count") >= Decimal(
        str(coverage)
    ) * F.col("n_scores")
    factors = materialise(
        with_preceding_total(scores, "cell", ["score"], F.col("count"))
        .join(broadcast_if_small(group_sizes, _MAX_BROADCAST_CELLS), "cell")
        .groupBy("cell", "n_scores")
        .agg(F.min(F.when(meets_coverage, F.col("score"))).alias("score"))
    )
    factor = F.when(F.col("n_scores") >= min_scores, F.col("score")).otherwise(1.0)
    return (
        deduplicate_forecasts(
            out_of_sample.filter(F.col("training_date") == latest_run)
        )
        .withColumn("cell", group_key)
        .join(broadcast_if_small(factors, _MAX_BROADCAST_CELLS), "cell", "left")
        .select(
            *SERIES_DAY_KEYS,
            lead_week,
            F.coalesce("n_scores", F.lit(0)).alias("n_scores"),
            factor.alias("factor"),
            "yhat",
            (F.col("yhat") + factor * half_width).alias("yhat_upper"),
            (F.col("yhat") - factor * half_width).alias("yhat_lower"),
        )
    )
