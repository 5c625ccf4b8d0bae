"""Model fitting and forecasting queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import HORIZON_DAYS, PREDICTION_COLUMNS, SERIES_DAY_KEYS
from shelfcast.models import (
    baselines,
    coherent,
    custom,
    fourier,
    lead_time,
    pooled,
    ratio,
    seasonal,
    smoothing,
    validation,
)
from shelfcast.models.seasonal import DEFAULTS
from shelfcast.models.seasonal_fit import Settings
from shelfcast.operators.packed import repartition_series
from shelfcast.plans import studies
from shelfcast.queries.inputs import (
    HISTORY_SQL,
    HOLDOUT_START,
    Inputs,
    resolve_output_dir,
)
from shelfcast.sources.storage import materialise, save_parquet

BACKTEST_CUTOFFS = (date(2017, 4, 6), date(2017, 7, 5), HOLDOUT_START)

RATIO_MODEL_SQL = f"""{HISTORY_SQL},
aged AS (SELECT *, ds - min(ds) OVER (PARTITION BY store, item) AS t FROM history),
lines AS (
    SELECT store, item, min(ds) AS first_day, max(ds) AS last_day,
        if(count(*) > 1, regr_slope(y, t), 0) AS slope, avg(y) - slope * avg(t) AS intercept
    FROM aged GROUP BY store, item
),
factors AS (
    SELECT store, item, term, position,
        if(sum(trend) < 0.000001, 1, sum(y) / sum(trend)) AS value
    FROM (
        SELECT *, intercept + slope * t AS trend, unnest(['weekday', 'month']) AS term,
            unnest([dayofweek(ds), month(ds)]) AS position
        FROM aged JOIN lines USING (store, item)
    )
    GROUP BY ALL
)"""


def trend_season_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an interpretable model: trend coefficients and weekday and month factors."""
    terms = ratio.model_terms(ratio.fit(Inputs(spark, data_dir).history))
    return save_parquet(terms, f"{resolve_output_dir(spark, output_dir)}/model")


TREND_SEASON_MODEL_SQL = f"""
WITH {RATIO_MODEL_SQL},
terms AS (
    SELECT store, item, 'weekday' AS term, unnest(range(7))::INT AS position FROM lines
    UNION ALL SELECT store, item, 'month', unnest(range(1, 13))::INT FROM lines
)
SELECT terms.*, coalesce(value, 1) AS value
FROM terms LEFT JOIN factors USING (store, item, term, position)
UNION ALL SELECT store, item, 'intercept', 0, intercept FROM lines
UNION ALL SELECT store, item, 'slope', 0, slope FROM lines
"""


def seasonal_ratio_forecast(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast with a linear trend multiplied by weekday and month factors.

    The result is deterministic and includes prediction intervals.
    """
    return ratio.forecast(Inputs(spark, data_dir).sales, horizon)


SEASONAL_RATIO_FORECAST_SQL = f"""
WITH {RATIO_MODEL_SQL},
days AS (
    FROM history UNION ALL SELECT store, item, last_day + unnest(range(1, 91))::INT, NULL FROM lines
),
fitted AS (
    SELECT d.*,
        (intercept + slope * (ds - first_day)) * coalesce(w.value, 1) * coalesce(m.value, 1) AS yhat
    FROM days d JOIN lines USING (store, item)
    LEFT JOIN factors w
        ON w.store = d.store AND w.item = d.item AND w.term = 'weekday'
        AND w.position = dayofweek(ds)
    LEFT JOIN factors m
        ON m.store = d.store AND m.item = d.item AND m.term = 'month' AND m.position = month(ds)
)
SELECT *, yhat + 1.959963985 * sqrt(avg((y - yhat) ** 2) OVER w) AS yhat_upper,
    yhat - 1.959963985 * sqrt(avg((y - yhat) ** 2) OVER w) AS yhat_lower
FROM fitted WINDOW w AS (PARTITION BY store, item)
"""


def fourier_forecast(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast deterministically with weekly and yearly Fourier terms instead of month factors."""
    return fourier.forecast(Inputs(spark, data_dir).series, horizon)


def smoothing_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON_DAYS,
    level_rate: float = 0.1,
    weekday_rate: float = 0.05,
) -> DataFrame:
    """Forecast with exponential smoothing and weekly seasonality, adapting quickly to changes."""
    return smoothing.forecast(
        Inputs(spark, data_dir).series, horizon, level_rate, weekday_rate
    )


def intermittent_demand_forecast(
    spark: SparkSession, data_dir: str, rate: float = 0.1
) -> DataFrame:
    """Estimate a daily demand rate for intermittent series too sparse for a seasonal model."""
    return smoothing.intermittent_rates(Inputs(spark, data_dir).sales, rate)


INTERMITTENT_DEMAND_FORECAST_SQL = f"""
WITH {HISTORY_SQL},
demand AS (
    SELECT *, ds - lag(ds) OVER (PARTITION BY store, item ORDER BY ds) AS gap
    FROM history WHERE y > 0
),
sequences AS (
    SELECT store, item, count(*) AS n_demand_days, list(y::DOUBLE ORDER BY ds) AS sizes,
        list(gap::DOUBLE ORDER BY ds) FILTER (gap IS NOT NULL) AS gaps
    FROM demand GROUP BY ALL HAVING count(*) >= 2 AND 2 * count(*) < max(ds) - min(ds) + 1
)
SELECT store, item, n_demand_days,
    list_reduce(sizes, lambda a, b: a + 0.1 * (b - a)) AS demand_size,
    list_reduce(gaps, lambda a, b: a + 0.1 * (b - a)) AS demand_gap,
    demand_size / demand_gap AS daily_rate
FROM sequences
"""


def select_baseline_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the baseline forecast with the lowest MAE over each series' last 90 days."""
    return baselines.select_baseline(Inputs(spark, data_dir).sales)


SELECT_BASELINE_PER_SERIES_SQL = f"""
WITH {HISTORY_SQL},
aged AS (
    SELECT *, ds - max(ds) OVER (PARTITION BY store, item) AS t, dayofweek(ds) AS weekday
    FROM history
),
fits AS (
    SELECT store, item, list_avg(list(y ORDER BY ds DESC)[:28]) AS recent,
        if(count(*) > 1, regr_slope(y, t), 0) AS slope, avg(y) - slope * avg(t) AS intercept
    FROM aged WHERE t <= -90 GROUP BY store, item
),
weekdays AS (
    SELECT store, item, weekday, max_by(y, ds) AS latest FROM aged WHERE t <= -90 GROUP BY ALL
),
errors AS (
    SELECT store, item, count(*) AS n_test, avg(abs(y - recent)) AS mae_recent,
        avg(abs(y - coalesce(latest, recent))) AS mae_weekday,
        avg(abs(y - intercept - slope * t)) AS mae_trend
    FROM aged JOIN fits USING (store, item) LEFT JOIN weekdays USING (store, item, weekday)
    WHERE t > -90 GROUP BY ALL
)
SELECT *, CASE
    WHEN mae_recent <= least(mae_weekday, mae_trend) + 0.000001 THEN 'recent'
    WHEN mae_weekday <= mae_trend + 0.000001 THEN 'weekday' ELSE 'trend' END AS best
FROM errors
"""


def custom_model_per_series(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Apply a user-defined rule per series: here, the mean of the last four same-weekday values."""
    series = Inputs(spark, data_dir).series
    return custom.forecast_with_rule(
        series, custom.same_weekday_rule, custom.SAME_WEEKDAY_SCHEMA, horizon
    )


CUSTOM_MODEL_PER_SERIES_SQL = f"""
WITH {HISTORY_SQL},
days AS (
    FROM history UNION ALL
    SELECT store, item, max(ds) + unnest(range(1, 91))::INT, NULL FROM history GROUP BY store, item
),
recent AS (
    SELECT store, item, ds, avg(y) OVER w AS mean, max(y) OVER w AS high, min(y) OVER w AS low
    FROM history WINDOW w AS (PARTITION BY store, item, dayofweek(ds) ORDER BY ds ROWS 3 PRECEDING)
)
SELECT d.ds, d.store, d.item, y::FLOAT AS y,
    mean::FLOAT AS yhat, high::FLOAT AS yhat_upper, low::FLOAT AS yhat_lower
FROM days d ASOF LEFT JOIN recent r
    ON r.store = d.store AND r.item = d.item AND dayofweek(r.ds) = dayofweek(d.ds) AND d.ds > r.ds
"""


def forecast_components(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON_DAYS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Decompose each series' forecast into trend, weekly and yearly components."""
    forecasts = seasonal.forecast(
        seasonal.fit(Inputs(spark, data_dir).series, settings), horizon
    )
    terms_col = f"{settings.seasonality_mode}_terms"
    return forecasts.select(
        *SERIES_DAY_KEYS, "y", "trend", "weekly", "yearly", terms_col, "yhat"
    )


def component_uncertainty(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON_DAYS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the full forecast with uncertainty intervals for the trend and each seasonality."""
    fitted = seasonal.fit(Inputs(spark, data_dir).series, settings)
    return seasonal.forecast_with_uncertainty(fitted, horizon)


def changepoint_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON_DAYS,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast with a piecewise trend and save the detected changepoints."""
    series = Inputs(spark, data_dir).series
    job_dir = resolve_output_dir(spark, output_dir)
    job = studies.detect_changepoints(series, job_dir, settings)
    forecasts = seasonal.forecast(job.tables["fitted"], horizon)
    return forecasts.select(*SERIES_DAY_KEYS, "y", "trend", *PREDICTION_COLUMNS)


def trend_bends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the dates and magnitudes of each series' trend changepoints."""
    return seasonal.trend_changepoints(
        seasonal.fit(Inputs(spark, data_dir).series, settings)
    )


def season_curves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each series' weekly and yearly seasonality curves, with bounds, for plotting."""
    return seasonal.season_curves(
        seasonal.fit(Inputs(spark, data_dir).series, settings)
    )


def holiday_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON_DAYS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast with fitted holiday effects in addition to trend and seasonality."""
    inputs = Inputs(spark, data_dir)
    calendar = materialise(inputs.calendar)
    forecasts = seasonal.forecast(
        seasonal.fit(inputs.series, settings, calendar), horizon, calendar
    )
    return forecasts.select(
        *SERIES_DAY_KEYS, "y", "is_holiday", "holiday_effect", *PREDICTION_COLUMNS
    )


def pooled_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_START,
    output_dir: str | None = None,
    level_days: int = pooled.LEVEL_DAYS,
) -> DataFrame:
    """Train and save one model across all stores and items, and return its holdout predictions."""
    sales = Inputs(spark, data_dir).sales
    job_dir = resolve_output_dir(spark, output_dir)
    job = studies.train_pooled_model(sales, job_dir, cutoff, level_days=level_days)
    return job.tables["predictions"].select(*SERIES_DAY_KEYS, "y", "yhat")


def new_series_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Forecast cold-start series using seasonality from the stores that already sell the item."""
    return pooled.forecast_new_series(Inputs(spark, data_dir).sales, cutoff)


def coherent_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_START,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return reconciled hierarchical forecasts at the series, item, store and chain levels."""
    return coherent.forecast(Inputs(spark, data_dir).sales, cutoff, settings=settings)


def rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = BACKTEST_CUTOFFS,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refit at each cutoff, save the error metrics and return the out-of-sample predictions."""
    series = Inputs(spark, data_dir).series
    job_dir = resolve_output_dir(spark, output_dir)
    return studies.backtest(series, job_dir, cutoffs, settings=settings).tables[
        "predictions"
    ]


def tune_model_per_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune each series' seasonality mode and trend shape by holdout error and return the scores."""
    series = Inputs(spark, data_dir).series
    job_dir = resolve_output_dir(spark, output_dir)
    return studies.tune(series, job_dir, settings=settings).tables["scores"]


def tuned_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON_DAYS,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast each series using the settings with the lowest holdout error."""
    series = repartition_series(materialise(Inputs(spark, data_dir).series))
    job = studies.tune(series, resolve_output_dir(spark, output_dir), settings=settings)
    return validation.forecast_selected_candidates(
        series, job.tables["chosen_settings"], horizon, settings
    )


def lead_time_demand(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_START,
    spans: Sequence[int] = lead_time.SPANS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return quantiles of each series' total demand over the next week, four weeks and quarter."""
    return lead_time.lead_time_demand(
        Inputs(spark, data_dir).series, cutoff, spans, settings
    )


def shock_impact_estimate(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2016, 3, 7),
    last_day: date = date(2016, 5, 1),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate each series' counterfactual sales without a shock, and the units gained or lost."""
    series = Inputs(spark, data_dir).series
    return validation.shock_impact(series, first_day, last_day, settings=settings)
