"""Streaming queries that process all available feed data and return the live table.

Rerunning with the same ``output_dir`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.queries.inputs import (
    FORECASTS_SQL,
    MESSAGES_SQL,
    Inputs,
    resolve_output_dir,
)
from shelfcast.sources.tables import table_path
from shelfcast.streaming.monitoring import LiveAlerts, LiveErrors
from shelfcast.streaming.sources import read_feed_stream
from shelfcast.streaming.totals import LiveStoreTotals

MATCHED_DAYS_SQL = f"""{MESSAGES_SQL}, {FORECASTS_SQL},
matched AS (
    SELECT *, y - yhat::DOUBLE AS error
    FROM (SELECT store, item, date AS ds, sum(sales)::BIGINT AS y FROM messages GROUP BY ALL)
    JOIN forecasts USING (store, item, ds) WHERE training_date <= ds
    QUALIFY training_date = max(training_date) OVER (PARTITION BY store, item, ds)
)"""


def stream_store_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return live daily totals per store, with a breakdown of late-arriving data."""
    totals = LiveStoreTotals(
        spark, f"{resolve_output_dir(spark, output_dir)}/store_totals"
    )
    return totals.catch_up(read_feed_stream(spark, table_path(data_dir, "sales_feed")))


STREAM_STORE_DAILY_TOTALS_SQL = f"""
WITH {MESSAGES_SQL}
SELECT store, date AS ds, sum(sales)::BIGINT AS sales, count(*) AS n_messages,
    count(*) FILTER (late) AS n_late, sum(if(late, sales, 0))::BIGINT AS late_sales,
    max(sent_at) AS last_sent_at
FROM (SELECT *, sent_at::DATE - date > 1 AS late FROM messages) GROUP BY store, date
"""


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track forecast error per series as sales arrive, updating it for late-arriving messages."""
    path = f"{resolve_output_dir(spark, output_dir)}/forecast_errors"
    errors = LiveErrors(spark, path, Inputs(spark, data_dir).forecasts)
    return errors.catch_up(read_feed_stream(spark, table_path(data_dir, "sales_feed")))


STREAM_FORECAST_ERRORS_SQL = f"""
WITH {MATCHED_DAYS_SQL}
SELECT store, item, count(*) AS n_days, max(ds) AS last_day, avg(error) AS bias,
    avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM matched GROUP BY ALL
"""


def stream_interval_alerts(
    spark: SparkSession, data_dir: str, min_days: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Alert on series above or below their prediction interval for ``min_days`` days in a row."""
    path = f"{resolve_output_dir(spark, output_dir)}/interval_alerts"
    alerts = LiveAlerts(spark, path, Inputs(spark, data_dir).forecasts, min_days)
    return alerts.catch_up(read_feed_stream(spark, table_path(data_dir, "sales_feed")))


STREAM_INTERVAL_ALERTS_SQL = f"""
WITH {MATCHED_DAYS_SQL},
sided AS (
    SELECT *, CASE WHEN y::DOUBLE > yhat_upper THEN 'above'
        WHEN y::DOUBLE < yhat_lower THEN 'below' END AS side
    FROM matched
),
streaks AS (
    SELECT *, ds - (row_number() OVER (PARTITION BY store, item, side ORDER BY ds))::INT AS streak
    FROM sided WHERE side IS NOT NULL
)
SELECT store, item, min(ds) AS first_day, side, count(*) AS n_days, sum(y)::BIGINT AS sales,
    sum(yhat::DOUBLE) AS predicted
FROM streaks GROUP BY store, item, side, streak HAVING n_days >= 3
"""
