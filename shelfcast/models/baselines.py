"""Baseline forecasts for benchmarking fitted models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import HORIZON_DAYS, SERIES_KEYS
from shelfcast.functions.dates import weekday
from shelfcast.functions.stats import least_squares_slope
from shelfcast.operators.blocks import explode_blocks, blocks_between, last_day_seen
from shelfcast.operators.series import unpack_with_recency, series_window, series_blocks

_TIE_TOLERANCE = 1e-6


def select_baseline(
    sales: DataFrame, test_days: int = HORIZON_DAYS, recent_days: int = 28
) -> DataFrame:
    """Return each baseline's MAE on a series' last ``test_days`` days, and the ``best`` baseline.

    All three are trained only on earlier days. "recent" is the mean of the last ``recent_days``
    training days, "weekday" is the latest value on the same weekday, and "trend" is the
    least-squares line. Ties are broken in that order.
    """
    blocks = series_blocks(sales).withColumn(
        "last_day", F.max(last_day_seen()).over(series_window())
    )
    train = blocks_between(blocks, F.col("start"), F.date_sub("last_day", test_days))
    test = blocks_between(
        blocks, F.date_sub("last_day", test_days - 1), F.col("last_day")
    )

    t = F.datediff("ds", "last_day").cast("double")
    y = F.col("y")
    latest_by_weekday = [
        F.expr(f"max_by(y, ds) FILTER (WHERE weekday = {day})") for day in range(7)
    ]
    models = (
        unpack_with_recency(train)
        .withColumn("weekday", weekday("ds"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.avg(F.when(F.col("recency") <= recent_days, y)).alias("recent"),
            F.array(*latest_by_weekday).alias("latest"),
            least_squares_slope(F.count("*"), *map(F.sum, (t, y, t * t, t * y))).alias(
                "slope"
            ),
            F.avg(t).alias("mean_t"),
            F.avg(y).alias("mean_y"),
        )
    )
    predictions = {
        "recent": F.col("recent"),
        "weekday": F.coalesce(F.col("latest")[weekday("ds")], "recent"),
        "trend": F.col("mean_y") + F.col("slope") * (t - F.col("mean_t")),
    }
    errors = [
        F.avg(F.abs(y - yhat)).alias(f"mae_{name}")
        for name, yhat in predictions.items()
    ]
    min_mae = F.least(*[f"mae_{name}" for name in predictions])
    best = F.coalesce(
        *[
            F.when(F.col(f"mae_{name}") <= min_mae + _TIE_TOLERANCE, name)
            for name in predictions
        ]
    )
    return (
        explode_blocks(test.join(models, SERIES_KEYS))
        .groupBy(*SERIES_KEYS)
        .agg(F.count("*").alias("n_test"), *errors)
        .withColumn("best", best)
    )
