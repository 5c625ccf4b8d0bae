"""Queries that transform sales into daily time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import HORIZON_DAYS, SERIES_DAY_KEYS
from shelfcast.operators import dynamics, history, series, wide
from shelfcast.queries.inputs import HISTORY_SQL, STORE_COLUMNS_SQL, STORES, Inputs

COMPARED_DAYS = (date(2013, 3, 27), date(2013, 1, 8))


def series_history(
    spark: SparkSession, data_dir: str, store: int = 1, item: int = 1
) -> DataFrame:
    """Return the raw rows for one store and item as the model input columns ``ds`` and ``y``."""
    return history.series_history(Inputs(spark, data_dir).sales, store, item)


SERIES_HISTORY_SQL = """
SELECT date AS ds, sales AS y FROM daily_sales
WHERE store = 1 AND item = 1 AND date IS NOT NULL AND sales IS NOT NULL ORDER BY ds, y
"""


def daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily units sold per store and item, including rows with nulls."""
    return history.daily_history(Inputs(spark, data_dir).sales)


DAILY_HISTORY_SQL = """
SELECT store, item, date AS ds, sum(sales)::BIGINT AS y FROM daily_sales GROUP BY ALL
"""


def daily_history_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily history with UTC timestamps, including rows with nulls."""
    return history.with_timestamps(daily_history(spark, data_dir))


DAILY_HISTORY_TS_SQL = (
    f"SELECT * REPLACE (ds::TIMESTAMP AS ds) FROM ({DAILY_HISTORY_SQL})"
)


def daily_history_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily history with UTC timestamps, excluding rows with nulls."""
    history_df = history.complete_history(
        Inputs(spark, data_dir).sales, share_keys=True
    )
    return history.with_timestamps(history_df)


DAILY_HISTORY_COMPLETE_SQL = (
    f"FROM ({DAILY_HISTORY_TS_SQL}) WHERE COLUMNS(*) IS NOT NULL"
)


def wide_history(
    spark: SparkSession, data_dir: str, stores: Sequence[int] | None = STORES
) -> DataFrame:
    """Pivot each item's daily sales to one column per store; ``stores=None`` selects all stores."""
    return wide.wide_history(Inputs(spark, data_dir).sales, stores)


WIDE_HISTORY_SQL = (
    f"SELECT item, date AS ds, {STORE_COLUMNS_SQL} FROM daily_sales GROUP BY 1, 2"
)


def wide_history_no_item(
    spark: SparkSession, data_dir: str, stores: Sequence[int] | None = STORES
) -> DataFrame:
    """Return the wide history without the item column, for plotting."""
    return wide.wide_history_without_item(Inputs(spark, data_dir).sales, stores)


WIDE_HISTORY_NO_ITEM_SQL = f"SELECT * EXCLUDE (item) FROM ({WIDE_HISTORY_SQL})"


def wide_history_days(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = COMPARED_DAYS,
    stores: Sequence[int] | None = STORES,
) -> DataFrame:
    """Return the wide history for the given days, to compare stores item by item."""
    return wide.wide_history_on(Inputs(spark, data_dir).sales, days, stores)


WIDE_HISTORY_DAYS_SQL = f"""
FROM ({WIDE_HISTORY_SQL}) WHERE ds IN (DATE '2013-03-27', DATE '2013-01-08') ORDER BY ds, item
"""


def wide_history_preview(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = COMPARED_DAYS,
    stores: Sequence[int] | None = STORES,
    count: int = 5,
) -> DataFrame:
    """Return the first ``count`` rows of the wide history for the given days."""
    return wide.wide_history_preview(Inputs(spark, data_dir).sales, days, stores, count)


WIDE_HISTORY_PREVIEW_SQL = f"{WIDE_HISTORY_DAYS_SQL} LIMIT 5"


def store_totals_wide(
    spark: SparkSession, data_dir: str, stores: Sequence[int] | None = STORES
) -> DataFrame:
    """Return daily sales summed over all items, pivoted to one column per store."""
    return wide.store_totals_wide(Inputs(spark, data_dir).sales, stores)


STORE_TOTALS_WIDE_SQL = f"""
SELECT date AS ds, {STORE_COLUMNS_SQL}
FROM daily_sales WHERE COLUMNS(*) IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def future_frame(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return the dates to predict for each series: its historical dates plus the horizon."""
    return series.future_frame(Inputs(spark, data_dir).sales, horizon)


FUTURE_FRAME_SQL = """
WITH days AS (
    FROM (SELECT DISTINCT store, item, date AS ds FROM daily_sales) WHERE COLUMNS(*) IS NOT NULL
)
SELECT *, false AS is_future FROM days
UNION ALL
SELECT store, item, max(ds) + unnest(range(1, 91))::INT, true FROM days GROUP BY store, item
"""


def fill_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing days in each series by linear interpolation and flag the filled rows."""
    return series.interpolate_gaps(Inputs(spark, data_dir).history)


FILL_HISTORY_GAPS_SQL = f"""
WITH {HISTORY_SQL},
days AS (
    SELECT store, item, min(ds) + unnest(range(max(ds) - min(ds) + 1))::INT AS ds
    FROM history GROUP BY store, item
)
SELECT d.*, if(a.ds = b.ds, a.y, NULL) AS y,
    a.y + (b.y - a.y) * (d.ds - a.ds) / greatest(b.ds - a.ds, 1) AS y_filled, a.ds <> b.ds AS filled
FROM days d
ASOF JOIN history a ON a.store = d.store AND a.item = d.item AND d.ds >= a.ds
ASOF JOIN history b ON b.store = d.store AND b.item = d.item AND d.ds <= b.ds
"""


def rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 7-, 28- and 365-day mean demand for each series and day."""
    rolling_df = dynamics.rolling_demand(Inputs(spark, data_dir).history, (7, 28, 365))
    return rolling_df.select(
        *SERIES_DAY_KEYS, "y", "mean_7", "mean_28", "mean_365", "n_28"
    )


ROLLING_DEMAND_SQL = f"""
WITH {HISTORY_SQL}
SELECT *,
    avg(y) OVER (w RANGE INTERVAL 6 DAY PRECEDING) AS mean_7,
    avg(y) OVER (w RANGE INTERVAL 27 DAY PRECEDING) AS mean_28,
    avg(y) OVER (w RANGE INTERVAL 364 DAY PRECEDING) AS mean_365,
    count(*) OVER (w RANGE INTERVAL 27 DAY PRECEDING) AS n_28
FROM history WINDOW w AS (PARTITION BY store, item ORDER BY ds)
"""
