"""Demand over time: rolling means, year-over-year growth, autocorrelation and shocks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions.dates import RETAIL_YEAR_DAYS
from shelfcast.functions.stats import correlation, ratio_if_positive
from shelfcast.operators.blocks import explode_blocks
from shelfcast.operators.series import (
    group_streaks,
    series_day_window,
    series_window,
    series_blocks,
    lagged_y,
)


def rolling_demand(
    history: DataFrame, window_sizes: Sequence[int] = (7, 28, 365)
) -> DataFrame:
    """Add ``mean_N`` and ``n_N``: the mean and count of y over the last N calendar days."""
    metrics = []
    for days in window_sizes:
        count = _trailing_total(F.count("y"), days)
        metrics += [(_trailing_total(F.sum("y"), days) / count).alias(f"mean_{days}")]
        metrics += [count.alias(f"n_{days}")]
    return history.select(*SERIES_DAY_KEYS, "y", *metrics)


def year_over_year(monthly: DataFrame) -> DataFrame:
    """Compare each month of a monthly history with the same month of the prior year.

    ``growth_ratio`` compares sales per observed day, so missing days do not look like a decline.
    """
    month_index = F.year("month") * 12 + F.month("month")
    prior_year_window = series_window().orderBy(month_index).rangeBetween(-12, -12)
    growth_ratio = ratio_if_positive(
        F.col("sales") / F.col("n_days"), F.col("prior_sales") / F.col("prior_days")
    )
    return monthly.select(
        "*",
        F.max("sales").over(prior_year_window).alias("prior_sales"),
        F.max("n_days").over(prior_year_window).alias("prior_days"),
    ).withColumn("growth_ratio", growth_ratio)


def autocorrelation(
    sales: DataFrame, lags: Sequence[int] = (1, 7, 28, 182, 364)
) -> DataFrame:
    """Compute the autocorrelation of each series at the given ``lags``, in calendar days."""

    def build_lag_stats(lag: int) -> Column:
        lag_col = F.col(f"y_{lag}")
        return F.struct(
            F.lit(lag).alias("lag_days"),
            F.count(lag_col).alias("n_pairs"),
            correlation(F.when(lag_col.isNotNull(), F.col("y")), lag_col).alias(
                "correlation"
            ),
        )

    lag_columns = {f"y_{lag}": lagged_y(lag) for lag in lags}
    return (
        explode_blocks(
            series_blocks(sales).withColumns(lag_columns), ["y", *lag_columns]
        )
        .groupBy(*SERIES_KEYS)
        .agg(F.array(*map(build_lag_stats, lags)).alias("by_lag"))
        .select(*SERIES_KEYS, F.inline("by_lag"))
    )


def shock_episodes(
    sales: DataFrame,
    surge_ratio: float = 1.5,
    slump_ratio: float = 0.5,
    min_prior_sales: int = 100,
    min_weeks: int = 2,
) -> DataFrame:
    """Find consecutive weeks in which an item sold far more or far less than in the prior year.

    Only days that a series has in both years are compared, so new and closed stores do not count
    as a change in demand.
    """
    paired_blocks = series_blocks(sales).withColumn(
        "prior_y", lagged_y(RETAIL_YEAR_DAYS)
    )
    current = F.col("sales")
    prior = F.col("prior_sales")
    direction = F.when(current >= surge_ratio * prior, "surge").when(
        current <= slump_ratio * prior, "slump"
    )
    shock_weeks = (
        explode_blocks(paired_blocks, ["y", "prior_y"])
        .filter(F.col("prior_y").isNotNull())
        .groupBy("item", F.trunc("ds", "week").alias("week"))
        .agg(F.sum("y").alias("sales"), F.sum("prior_y").alias("prior_sales"))
        .withColumn("direction", direction)
        .filter((prior >= min_prior_sales) & F.col("direction").isNotNull())
    )
    return (
        group_streaks(shock_weeks, ["item", "direction"], "week", step=7)
        .agg(
            F.min("week").alias("first_week"),
            F.count("*").alias("n_weeks"),
            F.sum(current).alias("sales"),
            F.sum(prior).alias("prior_sales"),
        )
        .filter(F.col("n_weeks") >= min_weeks)
        .select("item", "first_week", "direction", "n_weeks", "sales", "prior_sales")
    )


def _trailing_total(aggregate: Column, days: int) -> Column:
    """Compute a sum or count over the last ``days`` days as the difference of two running totals.

    Spark recomputes a sliding frame for every row but extends a growing one in constant time.
    """
    running_total = aggregate.over(
        series_day_window().rangeBetween(Window.unboundedPreceding, 0)
    )
    lagged_total = aggregate.over(
        series_day_window().rangeBetween(Window.unboundedPreceding, -days)
    )
    return running_total - F.coalesce(lagged_total, F.lit(0))
