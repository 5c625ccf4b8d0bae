"""Planner reports built from published forecasts.

*Forecasts* have one row per run (``training_date``), series and date ``ds``, with ``yhat`` and,
where needed, ``yhat_upper`` and ``yhat_lower``. Duplicate rows are counted once.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    HORIZON_DAYS,
    PREDICTION_COLUMNS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
)
from shelfcast.functions.dates import SECONDS_PER_DAY, month_start, utc_midnight
from shelfcast.operators.blocks import (
    explode_blocks,
    blocks_between,
    blocks_except,
    group_into_blocks,
    last_day_seen,
    sum_in_blocks,
)
from shelfcast.operators.hierarchy import NODE_KEYS, TOTAL_LEVELS, expand_to_levels
from shelfcast.operators.history import complete_rows, without_nulls
from shelfcast.operators.series import series_window
from shelfcast.sources.storage import materialise

# Maps model column names to business report column names.
BUSINESS_NAMES = {
    "ds": "date",
    "y": "sales",
    "yhat": "sales_predicted",
    "yhat_upper": "sales_predicted_upper",
    "yhat_lower": "sales_predicted_lower",
}
# Close-up window, in days before the last forecast date: from 18 months back to the horizon start.
CLOSE_UP_FROM_DAYS = 545
CLOSE_UP_TO_DAYS = 90
# Broadcast the date ranges of up to this many series to filter sales before the shuffle.
MAX_BROADCAST_SPANS = 2_000_000


def cast_ds_to_date(archive: DataFrame) -> DataFrame:
    """Cast a forecast archive's ``ds`` to a date, interpreting timestamps in UTC."""
    if dict(archive.dtypes)["ds"] == "timestamp":
        epoch_days = F.floor(F.unix_seconds("ds") / SECONDS_PER_DAY).cast("int")
        return archive.withColumn("ds", F.date_from_unix_date(epoch_days))
    return archive.withColumn("ds", F.col("ds").cast("date"))


def drop_interval_bounds(forecasts: DataFrame) -> DataFrame:
    """Keep only the point forecasts, which cuts deduplication and join work to a third."""
    return forecasts.drop("yhat_upper", "yhat_lower")


def deduplicate_forecasts(
    forecasts: DataFrame, exclude: DataFrame | None = None
) -> DataFrame:
    """Deduplicate forecasts and drop those whose run, series and day appear in ``exclude``.

    Excluded keys pass through the deduplication shuffle as one bit each, avoiding an anti join.
    """
    if exclude is None:
        return _unpack_forecast_blocks(_forecast_blocks(forecasts))
    excluded_keys = without_nulls(exclude.select("training_date", *SERIES_DAY_KEYS))
    combined = forecasts.unionByName(
        excluded_keys.withColumn("taken", F.lit(1)), allowMissingColumns=True
    )
    blocks = _forecast_blocks(
        combined, totals=["bit_or(shiftleft(taken, slot)) AS taken"]
    )
    return _unpack_forecast_blocks(blocks_except(blocks, "taken"))


def filter_latest_run(forecasts: DataFrame) -> DataFrame:
    """Return the rows of the run with the latest training date."""
    latest_training_date = forecasts.select(F.max("training_date")).scalar()
    return forecasts.filter(F.col("training_date") == latest_training_date)


def filter_out_of_sample(forecasts: DataFrame) -> DataFrame:
    """Return out-of-sample predictions: rows dated on or after their run's training date."""
    return forecasts.filter("ds >= training_date")


def as_of_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return, for each series and day, the prediction from the latest run as of that day."""
    latest_predictions = [
        F.max_by(name, "training_date").alias(name) for name in PREDICTION_COLUMNS
    ]
    return (
        filter_out_of_sample(forecasts)
        .groupBy(*SERIES_DAY_KEYS)
        .agg(*latest_predictions)
    )


def series_date_ranges(forecasts: DataFrame) -> DataFrame:
    """Materialize each series' forecast date range as ``first_ds`` and ``last_ds``."""
    date_bounds = F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")
    return materialise(forecasts.groupBy(*SERIES_KEYS).agg(*date_bounds))


def filter_sales_to_date_ranges(
    sales: DataFrame, date_ranges: DataFrame, lag_days: int = 0
) -> DataFrame:
    """Shift complete sales rows forward by ``lag_days`` and prefilter them to ``date_ranges``.

    The overall date range is pushed down to the scan. One discontinued series can widen it by
    years, so each series is also filtered to its own range. If there are too many series to
    broadcast, the result may include extra rows that a downstream join must drop.
    """
    n_series, min_date, max_date = date_ranges.agg(
        F.count("*"), F.min("first_ds"), F.max("last_ds")
    ).first()
    in_overall_range = F.col("date").between(
        *(F.date_sub(F.lit(day), lag_days) for day in (min_date, max_date))
    )
    shifted_sales = (
        complete_rows(sales)
        .filter(in_overall_range)
        .withColumn("date", F.date_add("date", lag_days))
    )
    if n_series > MAX_BROADCAST_SPANS:
        return shifted_sales
    filtered_sales = shifted_sales.join(F.broadcast(date_ranges), SERIES_KEYS).filter(
        "date BETWEEN first_ds AND last_ds"
    )
    return filtered_sales.select(shifted_sales.columns)


def with_actuals(
    forecasts: DataFrame, sales: DataFrame, **extra_lags: int
) -> DataFrame:
    """Deduplicate forecasts and add ``y``, the units sold that day (null if there are no sales).

    Each keyword argument adds a column of that name with sales lagged by the given number of days.
    """
    date_ranges = series_date_ranges(forecasts)
    lags = {"y": 0, **extra_lags}
    actuals = {
        name: sum_in_blocks(filter_sales_to_date_ranges(sales, date_ranges, lags[name]))
        for name in lags
    }
    return _unpack_forecast_blocks(_forecast_blocks(forecasts), **actuals)


def forecasts_with_known_actuals(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the rows of ``with_actuals`` where ``y`` is not null."""
    return without_nulls(with_actuals(forecasts, sales), "y")


def to_published_schema(
    forecast: DataFrame, training_date: date | None = None
) -> DataFrame:
    """Convert a forecast with actuals to the stored schema: timestamps, 32-bit floats, run date."""
    run_date = F.col("training_date") if training_date is None else F.lit(training_date)
    return forecast.select(
        utc_midnight("ds").alias("ds"),
        *SERIES_KEYS,
        *[F.col(name).cast("float") for name in ("y", *PREDICTION_COLUMNS)],
        run_date.alias("training_date"),
    )


def rename_to_report_columns(forecast: DataFrame) -> DataFrame:
    """Rename the model's columns to those of the business report."""
    return forecast.withColumnsRenamed(BUSINESS_NAMES)


def forecast_report(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Report each prediction with the sales known at training time; horizon sales are null."""
    rows = with_actuals(forecasts, sales).withColumn(
        "y", F.expr("if(ds < training_date, y, NULL)")
    )
    return rename_to_report_columns(to_published_schema(rows))


def observed_report(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the in-sample rows of ``forecast_report`` that have actual sales."""
    return rename_to_report_columns(
        to_published_schema(
            forecasts_with_known_actuals(forecasts.filter("ds < training_date"), sales)
        )
    )


def next_days_report(forecasts: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Report the latest run's predictions for ``days`` days, starting on its training date."""
    upcoming = filter_out_of_sample(filter_latest_run(forecasts)).filter(
        F.datediff("ds", "training_date") < days
    )
    rows = deduplicate_forecasts(upcoming).select(
        "ds", *SERIES_KEYS, *PREDICTION_COLUMNS, "training_date"
    )
    return rename_to_report_columns(rows)


def close_up(
    forecast: DataFrame,
    from_days: int = CLOSE_UP_FROM_DAYS,
    to_days: int = CLOSE_UP_TO_DAYS,
) -> DataFrame:
    """Filter one run to rows ``from_days`` to ``to_days`` days before their series' last date."""
    return (
        forecast.withColumn(
            "days_left", F.datediff(F.max("ds").over(series_window()), "ds")
        )
        .filter(F.col("days_left").between(to_days, from_days))
        .drop("days_left")
    )


def forecast_windows_with_actuals(
    forecasts: DataFrame,
    sales: DataFrame,
    from_days: int = CLOSE_UP_FROM_DAYS,
    to_days: int = CLOSE_UP_TO_DAYS,
) -> DataFrame:
    """Return the ``close_up`` window of every run, joined with actual daily sales ``y``."""
    last_day = F.max(last_day_seen()).over(series_window("training_date"))
    recent_blocks = blocks_between(
        _forecast_blocks(forecasts).withColumn("last_day", last_day),
        F.date_sub("last_day", from_days),
        F.date_sub("last_day", to_days),
    )
    history = sum_in_blocks(
        filter_sales_to_date_ranges(sales, series_date_ranges(forecasts))
    )
    return _unpack_forecast_blocks(recent_blocks, y=history)


def monthly_totals(forecasts: DataFrame) -> DataFrame:
    """Sum the latest run's predicted units by month at item, store and chain level."""
    by_series = (
        deduplicate_forecasts(
            drop_interval_bounds(filter_out_of_sample(filter_latest_run(forecasts)))
        )
        .groupBy(*SERIES_KEYS, month_start("ds").alias("month"))
        .agg(F.count("*").alias("n_rows"), F.sum("yhat").alias("predicted"))
    )
    by_node = expand_to_levels(by_series, TOTAL_LEVELS).groupBy(*NODE_KEYS, "month")
    return by_node.agg(
        F.count("*").alias("n_series"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("predicted").alias("predicted"),
    )


def run_over_run_revisions(forecasts: DataFrame) -> DataFrame:
    """Measure how much each series' predictions changed between consecutive runs."""
    block_window = series_window("start").orderBy("training_date")
    consecutive_runs = (
        _forecast_blocks(drop_interval_bounds(forecasts))
        .withColumn(
            "run_number", F.dense_rank().over(series_window().orderBy("training_date"))
        )
        .withColumns(
            {
                "runs_apart": F.col("run_number")
                - F.lag("run_number").over(block_window),
                "previous_date": F.lag("training_date").over(block_window),
                "previous_yhat": F.lag("yhat").over(block_window),
            }
        )
        .filter("runs_apart = 1")
    )
    daily_pairs = without_nulls(
        explode_blocks(consecutive_runs, ["yhat", "previous_yhat"]), "previous_yhat"
    )
    abs_change = F.abs(F.col("yhat").cast("double") - F.col("previous_yhat"))
    return (
        filter_out_of_sample(daily_pairs)
        .groupBy(*SERIES_KEYS, "training_date", "previous_date")
        .agg(
            F.count("*").alias("n_days"),
            F.sum("previous_yhat").alias("previous_total"),
            F.sum("yhat").alias("new_total"),
            F.avg(abs_change).alias("mean_abs_change"),
            F.max(abs_change).alias("max_abs_change"),
        )
    )


def summarize_published_runs(published: DataFrame) -> DataFrame:
    """Summarize row count, item count, date range and predicted units per run and store."""
    return published.groupBy("training_date", "store").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("item").alias("n_items"),
        F.min("ds").cast("date").alias("first_ds"),
        F.max("ds").cast("date").alias("last_ds"),
        F.sum("yhat").alias("total_yhat"),
    )


def _prediction_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in PREDICTION_COLUMNS]


def _forecast_blocks(forecasts: DataFrame, totals: Sequence[str] = ()) -> DataFrame:
    """Group each run's predictions into fortnight blocks, merging duplicates before the shuffle."""
    aggregates = {name: f"max({name})" for name in _prediction_columns(forecasts)}
    return group_into_blocks(
        forecasts, ["training_date", *SERIES_KEYS], aggregates, totals=totals
    )


def _unpack_forecast_blocks(blocks: DataFrame, **histories: DataFrame) -> DataFrame:
    """Explode forecast blocks into daily rows, adding each history's ``y`` under its keyword."""
    for name, history in histories.items():
        actuals = history.select(*SERIES_KEYS, "start", F.col("y").alias(name))
        blocks = blocks.join(actuals, [*SERIES_KEYS, "start"], "left")
    value_columns = [*histories, *_prediction_columns(blocks)]
    return explode_blocks(blocks, value_columns).select(
        "training_date", *SERIES_DAY_KEYS, *value_columns
    )
