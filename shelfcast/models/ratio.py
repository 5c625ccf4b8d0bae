"""Linear trend model with weekday and month factors, fitted using only grouped sums.

The model is easy to interpret and verify by hand, and runs entirely in the JVM.
"""

from collections.abc import Callable, Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import HORIZON_DAYS, SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions.dates import weekday
from shelfcast.functions.stats import forecast_error, least_squares_slope
from shelfcast.operators.blocks import explode_blocks
from shelfcast.operators.series import series_window, series_blocks, extend_with_horizon

# A trend total below this is negative or too close to zero to give a meaningful factor.
_MIN_EXPECTED = 1e-6


class Season(NamedTuple):
    """A seasonal term: its name, a date-to-position function, and its valid positions."""

    term: str
    position_of: Callable[[Column | str], Column]
    positions: range

    def factors(self, defaults: Column | None = None) -> Column:
        """Aggregate ``term, position, factor`` rows into an array of seasonal factors.

        Missing factors fall back to the matching element of ``defaults``, or 1 if it is omitted.
        """
        entry = F.when(F.col("term") == self.term, F.struct("position", "factor"))
        factor_by_position = F.map_from_entries(F.collect_list(entry))
        return F.zip_with(
            F.expr(f"sequence({self.positions[0]}, {self.positions[-1]})"),
            (
                F.array_repeat(F.lit(1.0), len(self.positions))
                if defaults is None
                else defaults
            ),
            lambda position, default: F.coalesce(factor_by_position[position], default),
        )

    def factor_on(self, day: Column | str) -> Column:
        """Look up the factor for ``day`` in the array column named after this term."""
        return F.col(self.term)[self.position_of(day) - self.positions[0]]


WEEKDAY = Season("weekday", weekday, range(7))
MONTH_OF_YEAR = Season("month", F.month, range(1, 13))


def season_sums(history: DataFrame, seasons: Sequence[Season]) -> DataFrame:
    """Aggregate day counts, ``sales`` and least-squares sums by series, term and position."""
    t = F.unix_date("ds").cast("double")
    positions = F.array(*[season.position_of("ds") for season in seasons])
    # Group the daily rows by term index, and map indices to names after aggregating.
    return (
        history.select("*", F.posexplode(positions).alias("term", "position"))
        .groupBy(*SERIES_KEYS, "term", "position")
        .agg(
            F.count("*").alias("n_days"),
            F.sum(t).alias("t"),
            F.sum("y").alias("sales"),
            F.sum(t * t).alias("tt"),
            F.sum(t * F.col("y")).alias("ty"),
            F.min("ds").alias("first_day"),
            F.max("ds").alias("last_day"),
        )
        .withColumn("term", F.lit([season.term for season in seasons])[F.col("term")])
    )


def season_totals(history: DataFrame, seasons: Sequence[Season]) -> DataFrame:
    """Return day counts, ``sales`` and ``expected`` trend sales by series, term and position.

    The trend is the series' least-squares line; its ``intercept`` is its value on ``first_day``.
    """
    # Each day has exactly one position per term, so summing over a term gives the series totals.
    window = series_window("term")
    n, t, y, tt, ty = (
        F.sum(name).over(window) for name in ("n_days", "t", "sales", "tt", "ty")
    )
    trend_stats = season_sums(history, seasons).withColumns(
        {
            "series_days": n,
            "mean_t": t / n,
            "mean_y": y / n,
            "slope": least_squares_slope(n, t, y, tt, ty),
            "first_day": F.min("first_day").over(window),
            "last_day": F.max("last_day").over(window),
        }
    )

    def evaluate_trend(day: Column) -> Column:
        return F.col("mean_y") + F.col("slope") * (day - F.col("mean_t"))

    return trend_stats.select(
        *SERIES_KEYS,
        "series_days",
        "first_day",
        "last_day",
        evaluate_trend(F.unix_date("first_day")).alias("intercept"),
        "slope",
        "term",
        "position",
        "n_days",
        "sales",
        (F.col("n_days") * evaluate_trend(F.col("t") / F.col("n_days"))).alias(
            "expected"
        ),
    )


def fit(history: DataFrame) -> DataFrame:
    """Fit a linear trend and ``weekday`` and ``month`` factor arrays, one row per series."""
    factor = F.when(
        F.col("expected") >= _MIN_EXPECTED, F.col("sales") / F.col("expected")
    )
    return (
        season_totals(history, [WEEKDAY, MONTH_OF_YEAR])
        .withColumn("factor", factor)
        .groupBy(*SERIES_KEYS)
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("first_day", "last_day", "intercept", "slope")
            ],
            *[
                season.factors().alias(season.term)
                for season in (WEEKDAY, MONTH_OF_YEAR)
            ],
        )
    )


def model_terms(models: DataFrame) -> DataFrame:
    """Unpivot models to ``term, position, value`` rows: intercept, slope, 7 weekdays, 12 months."""
    entries = [("intercept", 0, F.col("intercept")), ("slope", 0, F.col("slope"))] + [
        (season.term, position, F.col(season.term)[index])
        for season in (WEEKDAY, MONTH_OF_YEAR)
        for index, position in enumerate(season.positions)
    ]
    stack_args = [F.lit(value) for entry in entries for value in entry]
    stacked = F.stack(F.lit(len(entries)), *stack_args).alias(
        "term", "position", "value"
    )
    return models.select(*SERIES_KEYS, stacked)


def forecast(
    sales: DataFrame, horizon: int = HORIZON_DAYS, interval_width: float = 0.95
) -> DataFrame:
    """Predict the history and ``horizon`` future days, with intervals assuming normal residuals."""
    blocks = series_blocks(sales)
    history = explode_blocks(blocks.join(fit(explode_blocks(blocks)), SERIES_KEYS))
    trend = F.col("intercept") + F.col("slope") * F.datediff("ds", "first_day")
    sigma = F.sqrt(F.avg(forecast_error() * forecast_error()).over(series_window()))
    z = NormalDist().inv_cdf(0.5 + interval_width / 2)
    return (
        extend_with_horizon(history, horizon, is_last=F.col("ds") == F.col("last_day"))
        .select(
            *SERIES_DAY_KEYS,
            "y",
            (trend * WEEKDAY.factor_on("ds") * MONTH_OF_YEAR.factor_on("ds")).alias(
                "yhat"
            ),
        )
        .withColumn("margin", z * sigma)
        .withColumns(
            {
                "yhat_upper": F.col("yhat") + F.col("margin"),
                "yhat_lower": F.col("yhat") - F.col("margin"),
            }
        )
        .drop("margin")
    )
