"""Queries that report on published forecasts and evaluate them against actual sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import HORIZON_DAYS, PREDICTION_COLUMNS, SERIES_DAY_KEYS
from shelfcast.operators import accuracy, inventory, reports
from shelfcast.queries.inputs import (
    ACTUALS_SQL,
    FORECASTS_SQL,
    HISTORY_END,
    HISTORY_SQL,
    HOLIDAY_DAYS_SQL,
    Inputs,
    resolve_output_dir,
)
from shelfcast.sources.storage import save_csv, save_parquet

OUTCOMES_SQL = f"""{FORECASTS_SQL}, {ACTUALS_SQL},
outcomes AS (
    SELECT *, y - yhat::DOUBLE AS error
    FROM forecasts JOIN actuals USING (store, item, ds) WHERE ds >= training_date
)"""


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's predictions and bounds, with actuals from before its training date."""
    inputs = Inputs(spark, data_dir)
    return reports.forecast_report(inputs.forecasts, inputs.sales)


FORECAST_REPORT_SQL = f"""
WITH {FORECASTS_SQL}, {HISTORY_SQL}
SELECT ds::TIMESTAMP AS date, store, item, if(ds < training_date, y, NULL)::FLOAT AS sales,
    yhat AS sales_predicted, yhat_upper AS sales_predicted_upper,
    yhat_lower AS sales_predicted_lower, training_date
FROM forecasts LEFT JOIN history USING (store, item, ds)
"""


def forecast_report_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast report rows without nulls: in-sample days that have actuals."""
    inputs = Inputs(spark, data_dir)
    return reports.observed_report(inputs.forecasts, inputs.sales)


FORECAST_REPORT_OBSERVED_SQL = (
    f"FROM ({FORECAST_REPORT_SQL}) WHERE COLUMNS(*) IS NOT NULL"
)


def forecast_window(
    spark: SparkSession, data_dir: str, from_days: int = 545, to_days: int = 90
) -> DataFrame:
    """Return each forecast with actuals, ``from_days`` to ``to_days`` before its last date."""
    inputs = Inputs(spark, data_dir)
    df = reports.forecast_windows_with_actuals(
        inputs.forecasts, inputs.sales, from_days, to_days
    )
    return df.select("training_date", *SERIES_DAY_KEYS, "y", *PREDICTION_COLUMNS)


FORECAST_WINDOW_SQL = f"""
WITH {FORECASTS_SQL}, {HISTORY_SQL}
SELECT training_date, store, item, ds, y, yhat, yhat_upper, yhat_lower
FROM forecasts LEFT JOIN history USING (store, item, ds)
QUALIFY max(ds) OVER (PARTITION BY training_date, store, item) - ds BETWEEN 90 AND 545
"""


def forecast_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest forecast to monthly demand at the item, store and chain levels."""
    return reports.monthly_totals(Inputs(spark, data_dir).forecasts)


FORECAST_MONTHLY_TOTALS_SQL = f"""
WITH {FORECASTS_SQL}
SELECT CASE grouping(store, item) WHEN 1 THEN 'store' WHEN 2 THEN 'item' ELSE 'chain' END AS level,
    store, item, month, count(DISTINCT (store, item)) AS n_series, count(*) AS n_rows,
    sum(yhat::DOUBLE) AS predicted
FROM (SELECT *, date_trunc('month', ds)::DATE AS month FROM forecasts)
WHERE training_date = (SELECT max(training_date) FROM forecasts) AND ds >= training_date
GROUP BY GROUPING SETS ((month, item), (month, store), (month))
"""


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in each series' forecast between consecutive runs."""
    return reports.run_over_run_revisions(Inputs(spark, data_dir).forecasts)


FORECAST_REVISIONS_SQL = f"""
WITH {FORECASTS_SQL},
runs AS (
    SELECT *, lag(training_date) OVER (PARTITION BY store, item ORDER BY training_date)
        AS previous_date
    FROM (SELECT DISTINCT store, item, training_date FROM forecasts)
)
SELECT runs.*, count(*) AS n_days, sum(a.yhat::DOUBLE) AS previous_total,
    sum(b.yhat::DOUBLE) AS new_total, avg(abs(b.yhat::DOUBLE - a.yhat)) AS mean_abs_change,
    max(abs(b.yhat::DOUBLE - a.yhat)) AS max_abs_change
FROM runs JOIN forecasts b USING (store, item, training_date)
JOIN forecasts a
    ON a.store = b.store AND a.item = b.item AND a.ds = b.ds AND a.training_date = previous_date
WHERE b.ds >= b.training_date GROUP BY ALL
"""


def export_forecast_csv(
    spark: SparkSession,
    data_dir: str,
    days: int = HORIZON_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the latest run's next ``days`` days to CSV with headers and read the result back."""
    report_df = reports.next_days_report(Inputs(spark, data_dir).forecasts, days)
    return save_csv(report_df, f"{resolve_output_dir(spark, output_dir)}/forecast")


EXPORT_FORECAST_CSV_SQL = f"""
WITH {FORECASTS_SQL}
SELECT ds AS date, store, item, yhat AS sales_predicted, yhat_upper AS sales_predicted_upper,
    yhat_lower AS sales_predicted_lower, training_date
FROM forecasts
WHERE training_date = (SELECT max(training_date) FROM forecasts)
    AND ds - training_date BETWEEN 0 AND 89
"""


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the published predictions to actual sales."""
    inputs = Inputs(spark, data_dir)
    return accuracy.forecast_vs_actual(inputs.forecasts, inputs.sales_with_feed)


FORECAST_VS_ACTUAL_SQL = f"""
WITH {FORECASTS_SQL}, {ACTUALS_SQL}
SELECT training_date, store, item, ds, y, yhat, y - yhat::DOUBLE AS error,
    y::DOUBLE BETWEEN yhat_lower AND yhat_upper AS inside
FROM forecasts LEFT JOIN actuals USING (store, item, ds)
"""


def fit_metrics_by_series(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HISTORY_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Save MAE, MSE and RMSE per run and series before ``cutoff``, partitioned by training date."""
    inputs = Inputs(spark, data_dir)
    metrics = accuracy.fit_metrics(inputs.forecasts, inputs.sales, cutoff)
    path = f"{resolve_output_dir(spark, output_dir)}/metrics"
    return save_parquet(metrics, path, partition_by="training_date").select(
        *metrics.columns
    )


FIT_METRICS_BY_SERIES_SQL = f"""
WITH {FORECASTS_SQL}, {HISTORY_SQL}
SELECT training_date, store, item, count(*) AS n_days, avg(abs(y - yhat::DOUBLE)) AS mae,
    avg((y - yhat::DOUBLE) ** 2) AS mse, sqrt(mse) AS rmse
FROM forecasts JOIN history USING (store, item, ds)
WHERE ds < DATE '2018-01-01' GROUP BY training_date, store, item
"""


def accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast error and prediction interval coverage by lead time."""
    inputs = Inputs(spark, data_dir)
    return accuracy.accuracy_by_lead(inputs.forecasts, inputs.sales_with_feed)


ACCURACY_BY_LEAD_SQL = f"""
WITH {OUTCOMES_SQL}
SELECT (ds - training_date + 1)::INT AS lead_day, count(*) AS n, avg(error) AS bias,
    avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    avg((y::DOUBLE BETWEEN yhat_lower AND yhat_upper)::INT) AS coverage,
    avg(yhat_upper::DOUBLE - yhat_lower) AS mean_width
FROM outcomes GROUP BY ALL
"""


def errors_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast bias and MAE by store, weekday and holiday flag."""
    inputs = Inputs(spark, data_dir)
    return accuracy.errors_by_calendar(
        inputs.forecasts, inputs.sales_with_feed, inputs.calendar
    )


ERRORS_BY_CALENDAR_SQL = f"""
WITH {OUTCOMES_SQL}, {HOLIDAY_DAYS_SQL}
SELECT store, dayofweek(ds)::INT AS weekday, is_holiday, count(*) AS n, sum(y)::BIGINT AS sales,
    sum(yhat::DOUBLE) AS predicted, avg(error) AS bias, avg(abs(error)) AS mae
FROM (SELECT *, ds IN (SELECT ds FROM holiday_days) AS is_holiday FROM outcomes) GROUP BY ALL
"""


def forecast_skill_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each store's series by MAE relative to a yearly seasonal naive baseline, worst first."""
    inputs = Inputs(spark, data_dir)
    return accuracy.skill_by_series(inputs.forecasts, inputs.sales_with_feed)


FORECAST_SKILL_BY_SERIES_SQL = f"""
WITH {OUTCOMES_SQL},
scores AS (
    SELECT o.store, o.item, count(*) AS n, avg(abs(error)) AS mae,
        avg(abs(o.y - p.y)) AS naive_mae, mae / nullif(naive_mae, 0) AS ratio
    FROM outcomes o JOIN actuals p ON p.store = o.store AND p.item = o.item AND p.ds = o.ds - 364
    GROUP BY o.store, o.item
)
SELECT *, if(ratio IS NULL, NULL, rank() OVER (PARTITION BY store ORDER BY ratio DESC))::INT AS rank
FROM scores
"""


def calibrate_intervals(
    spark: SparkSession, data_dir: str, coverage: float = 0.95
) -> DataFrame:
    """Calibrate the latest run's prediction intervals using the observed errors of earlier runs."""
    inputs = Inputs(spark, data_dir)
    return accuracy.calibrate_intervals(inputs.forecasts, inputs.sales, coverage)


CALIBRATE_INTERVALS_SQL = f"""
WITH {FORECASTS_SQL}, {HISTORY_SQL},
ahead AS (
    SELECT *, ((ds - training_date) // 7 + 1)::INT AS lead_week,
        abs(yhat_upper::DOUBLE - yhat_lower) / 2 AS radius,
        (SELECT max(training_date) FROM forecasts) AS latest
    FROM forecasts WHERE ds >= training_date
),
cells AS (
    SELECT store, lead_week, count(*) AS n,
        list_sort(list(abs(y - yhat::DOUBLE) / radius)) AS scores
    FROM ahead JOIN history USING (store, item, ds) WHERE ds < latest AND radius > 0 GROUP BY ALL
),
factors AS (SELECT * EXCLUDE (scores), scores[(95 * n + 99) // 100] AS score FROM cells)
SELECT store, item, ds, lead_week, coalesce(n, 0) AS n_scores, if(n >= 20, score, 1) AS factor,
    yhat, yhat + factor * radius AS yhat_upper, yhat - factor * radius AS yhat_lower
FROM ahead LEFT JOIN factors USING (store, lead_week) WHERE training_date = latest
"""


def replenishment_replay(
    spark: SparkSession, data_dir: str, cover: float = 1.1
) -> DataFrame:
    """Simulate weekly replenishment from the published forecasts against actual sales."""
    inputs = Inputs(spark, data_dir)
    return inventory.replay_replenishment(
        inputs.forecasts, inputs.sales_with_feed, cover
    )


REPLENISHMENT_REPLAY_SQL = f"""
WITH RECURSIVE {FORECASTS_SQL}, {ACTUALS_SQL},
days AS (
    SELECT store, item, ds, date_trunc('week', ds)::DATE AS week,
        arg_max(yhat, training_date) AS yhat
    FROM forecasts WHERE training_date <= week GROUP BY ALL
),
weeks AS MATERIALIZED (
    SELECT store, item, week, greatest(1.1 * sum(yhat::DOUBLE), 0) AS target,
        greatest(sum(y), 0)::BIGINT AS demand,
        row_number() OVER (PARTITION BY store, item ORDER BY week) AS step
    FROM days LEFT JOIN actuals USING (store, item, ds)
    GROUP BY store, item, week HAVING count(*) = 7
),
replay AS (
    SELECT *, 0::DOUBLE AS opening FROM weeks WHERE step = 1
    UNION ALL
    SELECT w.*, greatest(greatest(r.opening, r.target) - r.demand, 0)
    FROM replay r JOIN weeks w ON w.store = r.store AND w.item = r.item AND w.step = r.step + 1
)
SELECT store, item, week, target, demand, greatest(target - opening, 0) AS ordered,
    greatest(demand - opening - ordered, 0) AS lost,
    greatest(opening + ordered - demand, 0) AS closing_stock
FROM replay
"""
