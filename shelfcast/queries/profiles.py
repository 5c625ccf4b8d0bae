"""Queries that profile the sales data."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import profile
from shelfcast.operators.history import complete_history
from shelfcast.queries.inputs import Inputs


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per calendar year, showing the long-term trend."""
    return profile.sales_by_year(Inputs(spark, data_dir).sales)


SALES_BY_YEAR_SQL = """
SELECT year(date)::INT AS year, sum(sales)::BIGINT AS sales
FROM daily_sales WHERE date IS NOT NULL AND sales IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per calendar month, showing yearly seasonality."""
    return profile.sales_by_month(Inputs(spark, data_dir).sales)


SALES_BY_MONTH_SQL = """
SELECT date_trunc('month', date)::DATE AS month, sum(sales)::BIGINT AS sales
FROM daily_sales WHERE date IS NOT NULL AND sales IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean daily total per year and weekday, showing weekly seasonality."""
    return profile.sales_by_weekday(Inputs(spark, data_dir).sales)


SALES_BY_WEEKDAY_SQL = """
SELECT year(date)::INT AS year, dayofweek(date)::INT AS weekday, avg(total) AS sales
FROM (SELECT date, sum(sales) AS total FROM daily_sales GROUP BY 1)
WHERE date IS NOT NULL AND total IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def store_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total units sold per store and item."""
    return profile.store_item_totals(Inputs(spark, data_dir).sales)


STORE_ITEM_TOTALS_SQL = """
SELECT store, item, sum(sales)::BIGINT AS total_sale_items FROM daily_sales GROUP BY ALL
"""


def top_store_items(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` store-item pairs by units sold."""
    return profile.top_store_items(Inputs(spark, data_dir).sales, count)


TOP_STORE_ITEMS_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_sale_items DESC, store, item))::INT AS rank, *
FROM ({STORE_ITEM_TOTALS_SQL}) ORDER BY rank LIMIT 10
"""


def top_items_per_store(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` items per store and year, with their share of the store's sales."""
    return profile.top_items_per_store(Inputs(spark, data_dir).sales, count)


TOP_ITEMS_PER_STORE_SQL = """
WITH totals AS (
    SELECT store, year(date)::INT AS year, item, sum(sales)::BIGINT AS total
    FROM daily_sales WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT store, year, (row_number() OVER (w ORDER BY total DESC, item))::INT AS rank, item,
    total AS total_sale_items, if(sum(total) OVER w > 0, total / sum(total) OVER w, NULL) AS share
FROM totals WINDOW w AS (PARTITION BY store, year) QUALIFY rank <= 10
"""


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct items in the sales data."""
    return profile.distinct_items(Inputs(spark, data_dir).sales)


DISTINCT_ITEMS_SQL = """
SELECT count(*) AS distinct_items FROM (SELECT DISTINCT item FROM daily_sales)
"""


def distinct_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stores in ascending order."""
    return profile.distinct_stores(Inputs(spark, data_dir).sales)


DISTINCT_STORES_SQL = (
    "SELECT DISTINCT store FROM daily_sales ORDER BY store NULLS FIRST"
)


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptive statistics for the daily history, with exact quartiles."""
    return profile.describe_history(Inputs(spark, data_dir).sales)


HISTORY_SUMMARY_SQL = """
WITH days AS (SELECT store, item, sum(sales) AS y FROM daily_sales GROUP BY store, item, date)
""" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
    min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
    quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT {name}::DOUBLE AS v FROM days)""" for name in ("store", "item", "y")
)


def approx_history_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of daily demand per store and year."""
    return profile.approx_quantiles(complete_history(Inputs(spark, data_dir).sales))


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct item counts by store and month, with totals over both."""
    return profile.approx_assortment(Inputs(spark, data_dir).sales)
