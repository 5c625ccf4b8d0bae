"""Coherent hierarchical forecasts at the series, item, store and chain levels.

Base forecasts are made independently per node, so they do not sum consistently. The series are
reconciled with each aggregate level by weighted least squares, the three results are averaged, and
totals are recomputed bottom-up. This needs only sums and equi-joins, not a matrix over all series.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfcast.columns import HORIZON_DAYS, SERIES_DAY_KEYS
from shelfcast.models.seasonal import DEFAULTS, fit_days, predict
from shelfcast.models.seasonal_fit import Settings
from shelfcast.operators.blocks import merge_blocks, bits_between
from shelfcast.operators.hierarchy import (
    ALL_LEVELS,
    LEVEL_KEYS,
    NODE_KEYS,
    TOTAL_LEVELS,
    expand_to_levels,
)
from shelfcast.operators.packed import days_before, days_from, pack_blocks, unpack
from shelfcast.operators.series import repartition_blocks, series_window, series_blocks
from shelfcast.sources.storage import materialise

_MIN_VARIANCE = 1e-9
_MAX_BROADCAST_TOTALS = 1_000_000


def forecast(
    sales: DataFrame,
    cutoff: date,
    horizon: int = HORIZON_DAYS,
    active_days: int = 28,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each node's ``base_yhat`` and reconciled ``yhat`` for the days from ``cutoff``.

    Only series with sales records in the ``active_days`` before the cutoff are included.
    """
    recent_mask = bits_between(
        F.col("start"), cutoff - timedelta(active_days), cutoff - timedelta(1)
    )
    is_active = F.bool_or(F.col("seen").bitwiseAND(recent_mask) != 0).over(
        series_window()
    )
    blocks = series_blocks(sales).withColumn("is_active", is_active).filter("is_active")
    totals = merge_blocks(
        expand_to_levels(blocks, TOTAL_LEVELS).groupBy(*NODE_KEYS, "start")
    )
    nodes = pack_blocks(
        repartition_blocks(totals, NODE_KEYS, sized_like=sales), NODE_KEYS
    ).unionByName(pack_blocks(blocks).withColumn("level", F.lit("series")))
    fitted = nodes.withColumn("model", fit_days(days_before(cutoff), settings))
    base = predict(unpack(fitted, days_from(cutoff, horizon))).select(
        *NODE_KEYS,
        "ds",
        "y",
        F.col("yhat").alias("base_yhat"),
        (F.pow(F.col("yhat_upper") - F.col("yhat"), 2) + _MIN_VARIANCE).alias(
            "variance"
        ),
    )
    return reconcile(materialise(base))


def reconcile(base: DataFrame) -> DataFrame:
    """Return each node's ``y`` and ``base_yhat`` with a coherent ``yhat``.

    The discrepancy between a total and its series is distributed in proportion to ``variance``,
    which must be positive, so the least certain forecast gets the largest adjustment.
    """
    series = base.filter(F.col("level") == "series").select(
        *SERIES_DAY_KEYS, F.col("base_yhat").alias("yhat"), "variance"
    )
    gaps = _group_nodes_with_series(base, series, TOTAL_LEVELS).agg(
        ((F.max("base_yhat") - F.sum("yhat")) / F.sum("variance")).alias("gap")
    )
    row_counts = dict(base.groupBy("level").count().collect())
    for level in TOTAL_LEVELS:
        join_keys = [*LEVEL_KEYS[level], "ds"]
        adjustment = F.col("gap") * F.col("variance") / len(TOTAL_LEVELS)
        level_gaps = gaps.filter(F.col("level") == level).select(*join_keys, "gap")
        # Broadcast small levels to avoid skew. Large levels have enough keys to shuffle evenly.
        use_broadcast = row_counts.get(level, 0) <= _MAX_BROADCAST_TOTALS
        joined = series.join(
            F.broadcast(level_gaps) if use_broadcast else level_gaps, join_keys
        )
        series = joined.withColumn("yhat", F.col("yhat") + adjustment).drop("gap")
    return _group_nodes_with_series(base, series, ALL_LEVELS).agg(
        F.max("y").alias("y"),
        F.max("base_yhat").alias("base_yhat"),
        F.sum("yhat").alias("yhat"),
    )


def _group_nodes_with_series(
    base: DataFrame, series: DataFrame, levels: list[str]
) -> GroupedData:
    """Group each node's row of ``base`` with the rows of its ``series`` on the same day."""
    nodes = base.filter(F.col("level").isin(levels))
    combined = nodes.unionByName(
        expand_to_levels(series, levels), allowMissingColumns=True
    )
    return combined.groupBy(*NODE_KEYS, "ds")
