"""Inventory analysis: ABC/XYZ classification, stockout detection and replenishment simulation."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions.dates import week_start
from shelfcast.operators.blocks import explode_blocks, demand_blocks, sum_in_blocks
from shelfcast.operators.history import complete_rows
from shelfcast.operators.reports import filter_sales_to_date_ranges, series_date_ranges
from shelfcast.operators.series import (
    repartition_blocks,
    sort_blocks_by_series,
    series_day_window,
    series_window,
    materialize_blocks,
)
from shelfcast.operators.skew import with_preceding_total
from shelfcast.sources.storage import materialise


def demand_classes(
    sales: DataFrame,
    volume_limits: Sequence[float] = (0.8, 0.95),
    variation_limits: Sequence[float] = (0.5, 1.0),
) -> DataFrame:
    """Classify each year's series with positive sales by volume (ABC) and variability (XYZ).

    A series is A or B if the share of annual sales from higher-ranked series is below the matching
    entry of ``volume_limits``. It is X or Y if its coefficient of variation is at most the matching
    entry of ``variation_limits``, measured over all calendar days from its first to its last
    observation that year. No single task sorts a whole year.
    """
    y = F.col("y").cast("double")
    span_days = F.datediff(F.max("ds"), F.min("ds")) + 1
    cv_squared = F.try_divide(span_days * F.sum(y * y), F.pow(F.sum("y"), 2)) - 1
    yearly = materialise(
        explode_blocks(sum_in_blocks(complete_rows(sales)))
        .groupBy(F.year("ds").alias("year"), *SERIES_KEYS)
        .agg(
            F.sum("y").alias("sales"),
            F.sqrt(F.greatest(cv_squared, F.lit(0))).alias("variation"),
        )
        .filter("sales > 0")
    )
    cumulative = with_preceding_total(
        yearly, "year", [F.desc("sales"), *SERIES_KEYS], F.col("sales")
    )
    totals = yearly.groupBy("year").agg(F.sum("sales").alias("total"))
    # Use decimal arithmetic so a series starting exactly at a threshold is classified correctly.
    volume_conditions = [
        F.col("preceding") < Decimal(str(limit)) * F.col("total")
        for limit in volume_limits
    ]
    variation_conditions = [F.col("variation") <= limit for limit in variation_limits]
    return cumulative.join(F.broadcast(totals), "year").select(
        "year",
        *SERIES_KEYS,
        "sales",
        F.expr("(preceding + sales) / total AS cumulative_share"),
        _assign_class("ABC", *volume_conditions).alias("volume_class"),
        "variation",
        _assign_class("XYZ", *variation_conditions).alias("steadiness_class"),
    )


def suspected_stockouts(
    sales: DataFrame, min_days: int = 3, min_rate: float = 5.0, lookback_days: int = 28
) -> DataFrame:
    """Find gaps of at least ``min_days`` open days between two sales of a fast-moving series.

    A store counts as open on any day it records a sale. ``daily_rate`` is the series' units per
    open day over the ``lookback_days`` ending on its last sale, and must be at least ``min_rate``.
    ``lost_units`` is that rate times the open days in the gap. Gaps are prefiltered by calendar
    length before being joined with the stores' open days.
    """
    sales_blocks = materialize_blocks(
        demand_blocks(sum_in_blocks(complete_rows(sales)))
    )
    store_window = Window.partitionBy("store").orderBy(F.unix_date("ds"))
    store_blocks = sales_blocks.groupBy("store", "start").agg(
        F.bit_or("seen").alias("seen")
    )
    open_days = materialise(
        explode_blocks(store_blocks, values=[]).select(
            "store",
            "ds",
            F.row_number().over(store_window).cast("long").alias("number"),
            F.count("*")
            .over(store_window.rangeBetween(1 - lookback_days, 0))
            .alias("n_recent"),
        )
    )
    gaps = (
        explode_blocks(
            sort_blocks_by_series(
                repartition_blocks(sales_blocks, SERIES_KEYS, sized_like=sales)
            )
        )
        .select(
            *SERIES_KEYS,
            F.col("ds").alias("last_sale"),
            F.lead("ds").over(series_day_window()).alias("next_sale"),
            F.sum("y")
            .over(series_day_window().rangeBetween(1 - lookback_days, 0))
            .alias("units"),
        )
        .filter(
            (F.datediff("next_sale", "last_sale") > min_days)
            & (F.col("units") >= min_rate)
        )
    )
    last_sale_lookup = open_days.withColumnRenamed("ds", "last_sale")
    next_sale_lookup = open_days.selectExpr(
        "store", "ds AS next_sale", "number AS next_number"
    )
    metrics = "next_number - number - 1 AS n_days", "units / n_recent AS daily_rate"
    return (
        gaps.join(last_sale_lookup, ["store", "last_sale"])
        .join(next_sale_lookup, ["store", "next_sale"])
        .selectExpr(*SERIES_KEYS, "last_sale", "next_sale", *metrics)
        .filter((F.col("n_days") >= min_days) & (F.col("daily_rate") >= min_rate))
        .withColumn("lost_units", F.col("daily_rate") * F.col("n_days"))
    )


def replay_replenishment(
    forecasts: DataFrame, sales: DataFrame, cover_factor: float = 1.1
) -> DataFrame:
    """Simulate a weekly order-up-to policy with a target of ``cover_factor`` times the forecast.

    Orders are placed each Monday, and only weeks with all seven days forecast by then are
    simulated. Each series starts with no stock and lead time is zero. Unmet ``demand`` is ``lost``
    and remaining stock is carried forward.

    No iteration is needed: stock after ordering is the maximum, over all targets so far, of the
    target minus the demand since, which can be computed as a running maximum.
    """
    week = week_start("ds").alias("week")
    available_forecasts = forecasts.filter(F.col("training_date") <= week_start("ds"))
    targets = (
        available_forecasts.groupBy(*SERIES_DAY_KEYS)
        .agg(F.max_by("yhat", "training_date").alias("yhat"))
        .groupBy(*SERIES_KEYS, week)
        .agg(
            F.count("*").alias("n_days"), (cover_factor * F.sum("yhat")).alias("target")
        )
        .filter("n_days = 7")
    )
    weekly_demand = (
        filter_sales_to_date_ranges(sales, series_date_ranges(available_forecasts))
        .groupBy(*SERIES_KEYS, week_start("date").alias("week"))
        .agg(F.sum("sales").alias("demand"))
    )
    week_window = series_window().orderBy("week")
    target = F.col("target")
    demand = F.col("demand")
    stock = F.col("stock")
    return (
        targets.join(weekly_demand, [*SERIES_KEYS, "week"], "left")
        .withColumns(
            {
                "target": _clip_to_nonnegative(target),
                "demand": _clip_to_nonnegative(demand),
            }
        )
        .withColumn("earlier", F.sum(demand).over(week_window) - demand)
        .withColumn(
            "stock",
            F.max(target + F.col("earlier")).over(week_window) - F.col("earlier"),
        )
        .withColumn("closing_stock", _clip_to_nonnegative(stock - demand))
        .select(
            *SERIES_KEYS,
            "week",
            "target",
            "demand",
            _clip_to_nonnegative(
                target - F.lag("closing_stock", 1, 0.0).over(week_window)
            ).alias("ordered"),
            _clip_to_nonnegative(demand - stock).alias("lost"),
            "closing_stock",
        )
    )


def _assign_class(
    labels: str, first_condition: Column, second_condition: Column
) -> Column:
    return (
        F.when(first_condition, labels[0])
        .when(second_condition, labels[1])
        .otherwise(labels[2])
    )


def _clip_to_nonnegative(value: Column) -> Column:
    """Return ``value``, or 0 if it is negative or null."""
    return F.greatest(value, F.lit(0))
