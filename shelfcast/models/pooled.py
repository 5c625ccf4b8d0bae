"""A pooled model: seasonal factors shared across series, scaled by each series' own level.

    yhat = level[series] * weekday[item] * week[item]

An item's factors are estimated from all stores that sell it and shrunk towards the chain-wide
factors, with stronger shrinkage for items with less history. A series too short to show
seasonality therefore uses its item's factors, and an unseen item falls back to the chain's.

Each series contributes its ratios of sales to its own linear trend, weighted by its number of days.
The trends and chain-wide factors are estimated alternately, so that the trend of a short series
does not absorb the part of the seasonal cycle that it covers.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import HORIZON_DAYS, SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions.dates import RETAIL_YEAR_DAYS
from shelfcast.functions.stats import clamp, forecast_error, median_of_sorted, array_sum
from shelfcast.models.ratio import WEEKDAY, Season, season_sums
from shelfcast.operators.blocks import explode_blocks
from shelfcast.operators.packed import (
    days_between,
    days_from,
    pack,
    pack_blocks,
    unpack,
)
from shelfcast.operators.series import series_blocks
from shelfcast.sources.storage import materialise


def _week_of_year(day: Column | str) -> Column:
    """Return the zero-based week from January 1; week 51 includes the last one or two days."""
    return F.least(F.floor((F.dayofyear(day) - 1) / 7), F.lit(51)).cast("int")


SEASONS = [WEEKDAY, Season("week", _week_of_year, range(52))]
LEVEL_DAYS = 56
_TERMS = [season.term for season in SEASONS]
# Weight of the chain-wide prior, in equivalent days of item history.
_CHAIN_DAYS = 20
# Trend and seasonality are confounded over about this many days, so such slopes shrink towards 0.
_SLOPE_DAYS = 90
# Convergence threshold on the largest change in a chain-wide factor.
_TOLERANCE = 0.005


def fit(
    sales: DataFrame,
    level_days: int = LEVEL_DAYS,
    ratio_range: tuple[float, float] = (0.05, 3.0),
    donor_days: int = 1,
    max_passes: int = 20,
) -> DataFrame:
    """Fit the model and return one row per series with its ``level`` and shared seasonal factors.

    A series' level is the median of its deseasonalized sales over the last ``level_days`` calendar
    days. Its seasonal ratios are clipped to ``ratio_range`` to limit the effect of data entry
    errors. Series with at least ``donor_days`` days (all, by default) contribute to the factors.
    ``converged`` is true if the chain-wide factors converged within ``max_passes`` iterations.
    """
    series = materialise(_summarize_series(sales, level_days))
    donors = series.where(F.col("n_days") >= donor_days)
    chain_factors, converged = _fit_chain_factors(donors, ratio_range, max_passes)
    seasonal_ratios = _donor_seasonal_ratios(donors, chain_factors, ratio_range)
    recent = (
        unpack(series.drop("terms"))
        .groupBy(*SERIES_KEYS, "first_day", "n_days", "mean_y")
        .agg(F.collect_list(F.struct("ds", "y")).alias("recent"))
    )
    deseasonalized = F.transform("recent", lambda day: day.y / _seasonal_factor(day.ds))
    return (
        recent.join(_fit_item_factors(seasonal_ratios, chain_factors), "item", "left")
        .withColumns({term: F.coalesce(term, chain_factors[term]) for term in _TERMS})
        .withColumn("adjusted", F.sort_array(deseasonalized))
        .select(
            *SERIES_KEYS,
            "first_day",
            "n_days",
            "mean_y",
            F.greatest(median_of_sorted(F.col("adjusted")), F.lit(0.0)).alias("level"),
            *_TERMS,
            F.lit(converged).alias("converged"),
        )
    )


def predict_from(
    model: DataFrame, sales: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return ``yhat`` and actual sales ``y`` for the ``horizon`` days starting at ``cutoff``."""
    held_out = pack(
        sales.where(F.col("date").between(cutoff, cutoff + timedelta(horizon - 1)))
    )
    series = model.join(held_out.select(*SERIES_KEYS, "blocks"), SERIES_KEYS, "left")
    days = unpack(series, days_from(cutoff, horizon))
    return days.withColumn("yhat", F.col("level") * _seasonal_factor("ds"))


def holdout_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the MAE of the model and of a per-series historical mean baseline."""
    return predictions.agg(
        F.count("y").alias("n"),
        F.avg(F.abs(forecast_error())).alias("mae"),
        F.avg(F.abs(F.col("y") - F.col("mean_y"))).alias("mean_mae"),
    )


def forecast_new_series(
    sales: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS, donor_days: int = 730
) -> DataFrame:
    """Forecast series first sold in the year before ``cutoff``, using donor seasonal factors."""
    model = materialise(fit(sales.where(F.col("date") < cutoff), donor_days=donor_days))
    donor_counts = model.groupBy("item").agg(
        F.count_if(F.col("n_days") >= donor_days).alias("n_donors")
    )
    new_series = model.where(F.col("first_day") >= cutoff - timedelta(RETAIL_YEAR_DAYS))
    predictions = predict_from(
        new_series.join(donor_counts, "item"), sales, cutoff, horizon
    )
    return predictions.select(*SERIES_DAY_KEYS, "n_donors", "y", "yhat")


def _summarize_series(sales: DataFrame, level_days: int) -> DataFrame:
    """Return each series' sums by seasonal term and position, and its last ``level_days`` days."""
    blocks = series_blocks(sales)
    cells = F.sort_array(
        F.collect_list(F.struct("position", "n_days", "sales", "t", "tt", "ty"))
    )
    totals = (
        season_sums(explode_blocks(blocks), SEASONS)
        .groupBy(*SERIES_KEYS, "term")
        .agg(cells.alias("cells"), F.expr("sum(sales) / sum(n_days) AS mean_y"))
        .groupBy(*SERIES_KEYS, "mean_y")
        .agg(F.collect_list(F.struct("term", "cells")).alias("terms"))
    )
    recent_blocks = days_between(
        F.date_sub("last_day", level_days - 1), F.col("last_day")
    )
    return (
        pack_blocks(blocks)
        .withColumn("blocks", recent_blocks)
        .join(totals, SERIES_KEYS)
    )


def _donor_seasonal_ratios(
    donors: DataFrame, chain_factors: Column, ratio_range: tuple[float, float]
) -> DataFrame:
    """Return day counts and day-weighted sales-to-trend ``ratios`` by series, term and position.

    The linear trend is fitted so that its product with ``chain_factors`` matches the series' sales.
    """

    def sum_field(name: str, scaled: bool) -> Column:
        def cell_value(cell: Column) -> Column:
            return cell[name] * (
                chain_factors[F.col("term")][cell.position] if scaled else 1
            )

        return array_sum(F.transform("cells", cell_value)).alias(f"all_{name}")

    totals = [sum_field(name, True) for name in ("n_days", "t", "tt")]
    totals += [sum_field(name, False) for name in ("sales", "ty")]
    n, t, tt, y, ty = (
        F.col(f"all_{name}") for name in ("n_days", "t", "tt", "sales", "ty")
    )
    slope = (n * ty - t * y) / (n * tt - t * t + n * n * _SLOPE_DAYS**2)
    return (
        donors.select("item", F.inline("terms"))
        .select("*", *totals)
        .select("*", F.inline("cells"))
        .withColumn(
            "expected", F.col("n_days") * (y - slope * t) / n + slope * F.col("t")
        )
        .where(F.col("expected") > 0)
        .withColumn(
            "ratios", clamp(F.expr("sales / expected"), *ratio_range) * F.col("n_days")
        )
    )


def _fit_chain_factors(
    donors: DataFrame, ratio_range: tuple[float, float], max_passes: int
) -> tuple[Column, bool]:
    """Return the chain-wide factors as a literal map from term to array, and a convergence flag."""
    factors = {season.term: np.ones(len(season.positions)) for season in SEASONS}
    max_change = np.inf

    def build_factor_map() -> Column:
        arrays = [values.tolist() for values in factors.values()]
        return F.map_from_arrays(F.lit(_TERMS), F.lit(arrays))

    for _ in range(max_passes):
        grouped = _donor_seasonal_ratios(
            donors, build_factor_map(), ratio_range
        ).groupBy("term", "position")
        sums = grouped.agg(
            *(F.sum(name).alias(name) for name in ("ratios", "n_days"))
        ).toArrow()
        max_change = 0.0
        for term, term_sums in sums.to_pandas().groupby("term"):
            # Trends and factors are identified only up to scale, so normalize to a daily mean of 1.
            updated = (
                term_sums.ratios
                / term_sums.n_days
                * term_sums.n_days.sum()
                / term_sums.ratios.sum()
            )
            max_change = max(
                max_change, (updated - factors[term][term_sums.position]).abs().max()
            )
            factors[term][term_sums.position] = updated
        if max_change < _TOLERANCE:
            break
    return build_factor_map(), bool(max_change < _TOLERANCE)


def _fit_item_factors(seasonal_ratios: DataFrame, chain_factors: Column) -> DataFrame:
    """Return factor arrays for each item with donor data, shrunk towards ``chain_factors``."""
    prior = chain_factors[F.col("term")][F.col("position")]
    shrunk = (F.sum("ratios") + _CHAIN_DAYS * prior) / (F.sum("n_days") + _CHAIN_DAYS)
    return (
        seasonal_ratios.groupBy("item", "term", "position")
        .agg(shrunk.alias("factor"))
        .groupBy("item")
        .agg(
            *[
                season.factors(chain_factors[season.term]).alias(season.term)
                for season in SEASONS
            ]
        )
    )


def _seasonal_factor(day: Column | str) -> Column:
    weekday, week = (season.factor_on(day) for season in SEASONS)
    return weekday * week
