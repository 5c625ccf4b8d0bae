"""From sales rows (date, store, item, sales) to histories (store, item, ds, y)."""

import operator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SALES_COLUMNS, SERIES_KEYS
from shelfcast.functions.dates import month_start, utc_midnight
from shelfcast.operators.neighbours import densest_key, sum_packed_by_key


def without_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all), allowing predicate pushdown."""
    not_null_conditions = [F.col(name).isNotNull() for name in columns or df.columns]
    return df.filter(reduce(operator.and_, not_null_conditions))


def complete_rows(sales: DataFrame) -> DataFrame:
    """Return the sales rows with a non-null date, store, item and sales value."""
    return without_nulls(sales, *SALES_COLUMNS)


def dated_rows(sales: DataFrame) -> DataFrame:
    """Return the sales rows with a non-null date and series key; units may still be null."""
    return without_nulls(sales, "date", *SERIES_KEYS)


def daily_history(sales: DataFrame, share_keys: bool = False) -> DataFrame:
    """Sum units by store, item and day. Null keys are retained; all-null sales give a null y.

    With ``share_keys``, sums for adjacent keys are packed into one shuffle row if enough of them
    are co-located. Checking this eagerly runs one extra scan.
    """
    if share_keys and (packing_key := densest_key(sales)):
        return sum_packed_by_key(sales, packing_key)
    return sales.groupBy(*SERIES_KEYS, F.col("date").alias("ds")).agg(
        F.sum("sales").alias("y")
    )


def complete_history(sales: DataFrame, share_keys: bool = False) -> DataFrame:
    """Build the daily history from complete rows only, so the result contains no nulls."""
    return daily_history(complete_rows(sales), share_keys)


def monthly_history(sales: DataFrame) -> DataFrame:
    """Sum units and count observed days per series and calendar month, using complete rows."""
    # A day-of-month bitmask counts distinct days without grouping by day first.
    day_mask = F.bit_or(F.expr("shiftleft(1L, dayofmonth(date))"))
    return (
        complete_rows(sales)
        .groupBy(*SERIES_KEYS, month_start("date").alias("month"))
        .agg(
            F.sum("sales").alias("sales"),
            F.bit_count(day_mask).cast("bigint").alias("n_days"),
        )
    )


def as_sales(history: DataFrame) -> DataFrame:
    """Rename history columns to the sales schema, for operators that only sum sales."""
    return history.select(
        F.col("ds").alias("date"), *SERIES_KEYS, F.col("y").alias("sales")
    )


def with_timestamps(history: DataFrame) -> DataFrame:
    """Convert the date ``ds`` to a timestamp at midnight UTC."""
    return history.withColumn("ds", utc_midnight("ds"))


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Drop incomplete messages from a batch or streaming feed and deduplicate by ``message_id``."""
    return complete_rows(feed).dropDuplicates(["message_id"])


def sales_with_feed(sales: DataFrame, feed: DataFrame) -> DataFrame:
    """Union the loaded sales with the deduplicated feed messages."""
    return sales.select(*SALES_COLUMNS).unionByName(
        deduplicate_messages(feed).select(*SALES_COLUMNS)
    )


def filter_series(df: DataFrame, store: int, item: int) -> DataFrame:
    """Return the rows for one store and item."""
    return df.filter((F.col("store") == store) & (F.col("item") == item))


def date_range_prefilter(
    dates: DataFrame, n_days: int = 1, max_ranges: int = 32
) -> Column:
    """Build a ``ds`` predicate covering at least ``n_days`` days from each ``ds`` in ``dates``.

    Apply it before a join so the scan can skip data pages containing none of these days. It uses
    range predicates, which Spark pushes down even through a cast from timestamps. If there are more
    than ``max_ranges``, the closest ranges are merged and the join drops the extra days.
    """
    distinct_days = (
        without_nulls(dates, "ds").select(F.unix_date("ds")).distinct().toArrow()
    )
    days = np.sort(distinct_days.column(0).to_numpy())
    if not len(days):
        return F.lit(False)
    gaps = np.diff(days)
    widest_gap_indices = np.sort(np.argsort(-gaps, kind="stable")[: max_ranges - 1])
    range_predicates = [
        f"ds BETWEEN date_from_unix_date({run[0]}) AND date_from_unix_date({run[-1] + n_days - 1})"
        for run in np.split(
            days, widest_gap_indices[gaps[widest_gap_indices] > n_days] + 1
        )
    ]
    return F.expr(" OR ".join(range_predicates))


def series_history(sales: DataFrame, store: int, item: int) -> DataFrame:
    """Return one series' complete sales rows as ``ds, y``, sorted by date and not aggregated."""
    series_sales = without_nulls(filter_series(sales, store, item), "date", "sales")
    # Break ties by input partition ID to spread the sort of many identical rows across tasks.
    history = series_sales.selectExpr(
        "date AS ds", "sales AS y", "spark_partition_id() AS split"
    )
    return history.orderBy("ds", "y", "split").drop("split")
