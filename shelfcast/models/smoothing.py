"""Exponential smoothing models that adapt to recent demand."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import HORIZON_DAYS, SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.models.waves import weekdays
from shelfcast.operators.blocks import (
    explode_blocks,
    demand_blocks,
    first_day_seen,
    last_day_seen,
)
from shelfcast.operators.numeric import from_packed, apply_in_slices
from shelfcast.operators.packed import days_ahead, unpack
from shelfcast.operators.series import series_day_window, series_window, series_blocks


def forecast(
    series: DataFrame,
    horizon: int = HORIZON_DAYS,
    alpha: float = 0.1,
    gamma: float = 0.05,
) -> DataFrame:
    """Forecast ``horizon`` days for each packed series as a smoothed level plus weekday offsets.

    ``alpha`` and ``gamma`` are the smoothing factors for the level and the weekday offsets,
    respectively. ``rmse`` is computed from the one-step-ahead errors.
    """

    @F.arrow_udf("level double, offsets array<double>, squares double")
    def smooth(blocks: pa.Array) -> pa.Array:
        return apply_in_slices(lambda batch: _smooth_batch(batch, alpha, gamma), blocks)

    return unpack(
        series.withColumn("state", smooth("blocks")), days_ahead(horizon)
    ).selectExpr(
        *SERIES_DAY_KEYS,
        "state.level + state.offsets[dayofweek(ds) - 1] AS yhat",
        "sqrt(try_divide(state.squares, n_days - 1)) AS rmse",
    )


def intermittent_rates(
    sales: DataFrame, alpha: float = 0.1, max_share: float = 0.5
) -> DataFrame:
    """Estimate the daily demand rate of intermittent series using Croston's method.

    Includes series with demand on at least two days but on under ``max_share`` of their days.
    Demand size and inter-demand interval are smoothed separately with factor ``alpha``; the rate
    is their ratio. Missing, zero and negative sales all count as no demand.
    """
    window = series_window()
    count = F.col("n_demand_days")
    rank = F.col("place")
    span = (
        F.datediff(
            F.max(last_day_seen()).over(window), F.min(first_day_seen()).over(window)
        )
        + 1
    )
    intermittent_blocks = (
        demand_blocks(series_blocks(sales))
        .withColumns(
            {"n_demand_days": F.sum(F.bit_count("seen")).over(window), "span": span}
        )
        .filter((count >= 2) & (count < max_share * F.col("span")))
    )

    def ewma(name: str, first_rank: int) -> Column:
        """Aggregate a column into its exponentially weighted moving average, as a weighted sum."""
        weight = F.when(rank == first_rank, 1.0).otherwise(alpha) * F.pow(
            1 - alpha, count - rank
        )
        return F.sum(weight * F.col(name))

    gap = F.datediff("ds", F.lag("ds").over(series_day_window()))
    return (
        explode_blocks(intermittent_blocks)
        .withColumns({"place": F.row_number().over(series_day_window()), "gap": gap})
        .groupBy(*SERIES_KEYS, "n_demand_days")
        .agg(ewma("y", 1).alias("demand_size"), ewma("gap", 2).alias("demand_gap"))
        .withColumn("daily_rate", F.col("demand_size") / F.col("demand_gap"))
    )


def _smooth_batch(blocks: pa.ListArray, alpha: float, gamma: float) -> pa.Array:
    """Smooth a batch, vectorising across series because each day depends on the previous one."""
    histories = from_packed(blocks)
    starts = histories.bounds[:-1]
    lengths = histories.lengths()
    y, weekday = histories.y, weekdays(histories.days)
    level = y[starts]
    offsets = np.zeros((len(blocks), 7))
    sse = np.zeros(len(blocks))
    for step in range(1, lengths.max(initial=0)):
        active = np.flatnonzero(lengths > step)
        day_indices = starts[active] + step
        error = y[day_indices] - level[active] - offsets[active, weekday[day_indices]]
        level[active] += alpha * error
        offsets[active, weekday[day_indices]] += gamma * error
        sse[active] += error * error
    state = {"level": level, "offsets": offsets.tolist(), "squares": sse}
    return pa.record_batch(state).to_struct_array()
