"""What-if forecasts based on weekly factors estimated from a past demand shock."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions.dates import RETAIL_YEAR_DAYS
from shelfcast.operators.hierarchy import expand_to_levels
from shelfcast.operators.history import complete_rows, without_nulls
from shelfcast.operators.reports import (
    filter_latest_run,
    drop_interval_bounds,
    deduplicate_forecasts,
)


def shock_factors(
    sales: DataFrame,
    start: date,
    weeks: int,
    baseline_days: int = 56,
    min_units: int = 100,
) -> DataFrame:
    """Return ``item, week, factor`` where measurable, with week 1 beginning at ``start``.

    An item's year-over-year growth compares each day with the same series one retail year earlier,
    and requires ``min_units`` in total on the prior-year days. The factor is a week's growth
    divided by the growth in the ``baseline_days`` before the shock. Both days of a pair are
    aggregated under the later date to avoid a self-join, and other dates are filtered at the scan.
    """
    first_day = start - timedelta(baseline_days)
    last_day = start + timedelta(7 * weeks - 1)
    retail_year = timedelta(RETAIL_YEAR_DAYS)
    sale_date = F.col("date")
    is_current_year = F.col("date") == F.col("ds")
    yoy_pairs = (
        complete_rows(sales)
        .filter(
            sale_date.between(first_day, last_day)
            | sale_date.between(first_day - retail_year, last_day - retail_year)
        )
        .withColumn(
            "ds", F.explode(F.array(sale_date, F.date_add(sale_date, RETAIL_YEAR_DAYS)))
        )
        .filter(F.col("ds").between(first_day, last_day))
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            F.sum(F.when(is_current_year, F.col("sales"))).alias("later"),
            F.sum(F.when(~is_current_year, F.col("sales"))).alias("earlier"),
        )
    )
    current_units = F.sum("later")
    prior_units = F.sum("earlier")
    growth = F.when(
        (prior_units >= max(min_units, 1)) & (current_units > 0),
        current_units / prior_units,
    )
    baseline_growth = F.expr("max(if(week = 0, growth, NULL)) OVER (PARTITION BY item)")
    return (
        without_nulls(yoy_pairs)
        .groupBy("item", F.greatest(_week_number(start), F.lit(0)).alias("week"))
        .agg(growth.alias("growth"))
        .select("item", "week", (F.col("growth") / baseline_growth).alias("factor"))
        .filter("week > 0 AND factor IS NOT NULL")
    )


def apply_factors(
    forecasts: DataFrame, factors: DataFrame, start: date, weeks: int
) -> DataFrame:
    """Scale the latest run's ``predicted`` units per series and week into ``scenario`` units.

    A missing factor defaults to 1, with ``measured`` set to false.
    """
    last_day = start + timedelta(7 * weeks - 1)
    period_forecasts = filter_latest_run(forecasts).filter(
        F.col("ds").between(start, last_day)
    )
    factor = F.coalesce("factor", F.lit(1.0))
    return (
        deduplicate_forecasts(drop_interval_bounds(period_forecasts))
        .groupBy(*SERIES_KEYS, _week_number(start).alias("week"))
        .agg(F.count("*").alias("n_days"), F.sum("yhat").alias("predicted"))
        .join(factors, ["item", "week"], "left")
        .select(
            *SERIES_KEYS,
            "week",
            "n_days",
            F.col("factor").isNotNull().alias("measured"),
            factor.alias("factor"),
            "predicted",
            (F.col("predicted") * factor).alias("scenario"),
        )
    )


def scenario_uplift(scenario: DataFrame) -> DataFrame:
    """Compute the weekly units ``gained`` at store and chain level; losses are negative."""
    return (
        expand_to_levels(scenario, ["store", "chain"])
        .groupBy("level", "store", "week")
        .agg(F.sum("predicted").alias("predicted"), F.sum("scenario").alias("scenario"))
        .withColumn("gained", F.col("scenario") - F.col("predicted"))
    )


def _week_number(start: date) -> Column:
    return (F.floor(F.datediff("ds", F.lit(start)) / 7) + 1).cast("int")
