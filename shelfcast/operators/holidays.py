"""The holiday calendar and its effect on demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_DAY_KEYS
from shelfcast.functions.stats import ratio_if_positive
from shelfcast.operators.history import complete_rows, without_nulls

# Calendars up to this size are broadcast. Larger ones use a shuffle join.
MAX_CARRIED_BYTES = 8 << 20
# Approximate overhead per (day, holiday) entry, excluding the name itself.
_ENTRY_BYTES = 64


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    """Build a calendar with one row per covered day ``ds`` and its sorted ``holidays`` names.

    Each input row covers ``ds + lower_window`` to ``ds + upper_window``. Names are trimmed,
    lowercased and deduplicated, so repeated or overlapping entries never duplicate a day.
    """
    first_day = F.date_add("ds", F.coalesce("lower_window", F.lit(0)))
    last_day = F.date_add("ds", F.coalesce("upper_window", F.lit(0)))
    return (
        without_nulls(holidays, "holiday", "ds")
        .filter(first_day <= last_day)
        .select("holiday", F.explode(F.sequence(first_day, last_day)).alias("ds"))
        .groupBy("ds")
        .agg(F.sort_array(F.collect_set(F.lower(F.trim("holiday")))).alias("holidays"))
    )


def is_broadcastable(calendar: DataFrame) -> bool:
    """Return whether the calendar is small enough to broadcast or collect."""
    names = calendar.select(F.explode("holidays").alias("name"))
    size_bytes = names.agg(F.sum(F.octet_length("name") + _ENTRY_BYTES)).first()[0]
    return (size_bytes or 0) <= MAX_CARRIED_BYTES


def with_holidays(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join the calendar on ``ds`` to add ``is_holiday`` and ``holidays`` (null if none)."""
    lookup = F.broadcast(calendar) if is_broadcastable(calendar) else calendar
    return df.join(lookup, "ds", "left").withColumn(
        "is_holiday", F.col("holidays").isNotNull()
    )


def holiday_uplift(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute uplift per holiday and item against non-holiday baseline days one week earlier.

    Each holiday and its baseline day are aggregated under the holiday's date, which avoids a
    self-join on sales. All other days are dropped before the shuffle.
    """
    eligible_holidays = calendar.join(
        calendar.select(F.date_add("ds", 7).alias("ds")), "ds", "left_anti"
    )
    dates = eligible_holidays.select(
        "ds", F.explode(F.array("ds", F.date_sub("ds", 7))).alias("date")
    )
    is_holiday = F.col("date") == F.col("ds")
    paired_sales = (
        complete_rows(sales)
        .join(F.broadcast(dates) if is_broadcastable(calendar) else dates, "date")
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            F.sum(F.when(is_holiday, F.col("sales"))).alias("y"),
            F.sum(F.when(~is_holiday, F.col("sales"))).alias("base_y"),
        )
    )
    return (
        with_holidays(without_nulls(paired_sales, "y", "base_y"), calendar)
        .withColumn("holiday", F.explode("holidays"))
        .groupBy("holiday", "item")
        .agg(
            F.count("*").alias("n_days"),
            F.sum("y").alias("sales"),
            F.sum("base_y").alias("base_sales"),
        )
        .withColumn("uplift", ratio_if_positive(F.col("sales"), F.col("base_sales")))
    )
