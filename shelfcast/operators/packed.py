"""Packed series: the model input format, with one row per series.

A packed series stores its fortnight blocks in date order in the array ``blocks``, along with
``first_day``, ``last_day`` and ``n_days``. Sales are summed by day before being collected, so row
size is bounded by the date range. The ``days_*`` functions select days from a series and return
another array of blocks, which can be used to fit a model or passed to ``unpack``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEYS
from shelfcast.functions.dates import validate_horizon
from shelfcast.operators.blocks import (
    FORTNIGHT,
    Day,
    bits_before,
    bits_between,
    explode_blocks,
    first_day_seen,
    last_day_seen,
)
from shelfcast.operators.series import estimate_num_partitions, series_blocks

PACKED_SCHEMA = """
    store bigint, item bigint, blocks array<struct<start: date, seen: int, y: array<bigint>>>,
    first_day date, last_day date, n_days bigint
"""


def pack(sales: DataFrame, keep_unknown_days: bool = False) -> DataFrame:
    """Pack the daily history of each series into one row.

    Days with only null sales are dropped, or kept with a null y if ``keep_unknown_days`` is set.
    """
    return pack_blocks(series_blocks(sales, keep_unknown_days))


def pack_blocks(blocks: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Pack blocks into one row per group of ``keys``; fastest if already partitioned by them."""
    # Put the most granular key first, as it resolves most comparisons when Spark sorts the groups.
    return blocks.groupBy(*reversed(keys)).agg(
        F.expr("sort_array(collect_list(struct(start, seen, y))) AS blocks"),
        F.min(first_day_seen()).alias("first_day"),
        F.max(last_day_seen()).alias("last_day"),
        F.expr("sum(bit_count(seen)) AS n_days"),
    )


def repartition_series(series: DataFrame) -> DataFrame:
    """Repartition stored packed series, if needed, to use every core and keep tasks small.

    They are so compact on disk that Spark would otherwise read 100,000 series in one task.
    """
    target_partitions = max(
        series.sparkSession.sparkContext.defaultParallelism,
        estimate_num_partitions(series),
    )
    if series.rdd.getNumPartitions() >= target_partitions:
        return series
    return series.repartition(target_partitions, *SERIES_KEYS)


def truncate_history(series: DataFrame, cutoff: Day) -> DataFrame:
    """Truncate packed series to the days before ``cutoff``; series with none are left empty."""
    last_block = F.try_element_at("blocks", F.lit(-1))
    return series.withColumn("blocks", days_before(cutoff)).withColumns(
        {
            "first_day": F.when(F.size("blocks") > 0, F.col("first_day")),
            "last_day": F.date_add(
                last_block.start, F.length(F.bin(last_block.seen)) - 1
            ),
            "n_days": count_days("blocks").cast("long"),
        }
    )


def unpack(series: DataFrame, days: Column | None = None) -> DataFrame:
    """Explode ``days`` (default: all) into rows with ``ds`` and ``y``, keeping other columns."""
    # Selecting the days inside the generator would prevent code generation for the loop. Using an
    # outer generator avoids the empty-array filter, which would evaluate the selection twice.
    selected = series if days is None else series.withColumn("blocks", days)
    return explode_blocks(
        selected.selectExpr("*", "inline_outer(blocks)").drop("blocks")
    )


def days_before(day: Day) -> Column:
    """Select the history days strictly before ``day``."""
    return _mask_blocks(lambda start: bits_before(start, day))


def days_between(first_day: Day, last_day: Day) -> Column:
    """Select the history days from ``first_day`` to ``last_day``, inclusive."""
    return _mask_blocks(lambda start: bits_between(start, first_day, last_day))


def days_outside(first_day: Day, last_day: Day) -> Column:
    """Select the history days before ``first_day`` or after ``last_day``."""
    return _mask_blocks(
        lambda start: F.bitwise_not(bits_between(start, first_day, last_day))
    )


def days_from(first_day: Day, n_days: int) -> Column:
    """Generate ``n_days`` calendar days from ``first_day``, with historical y where available."""
    validate_horizon(n_days)
    first_day = F.lit(first_day)

    def build_block(index: Column) -> Column:
        start = F.date_add(FORTNIGHT.start_of(first_day), index * FORTNIGHT.days)
        seen = bits_between(start, first_day, F.date_add(first_day, n_days - 1))
        history_block = F.get(F.filter("blocks", lambda block: block.start == start), 0)
        return F.struct(
            start.alias("start"), seen.alias("seen"), history_block.y.alias("y")
        )

    return F.transform(
        F.expr(f"sequence(0, {n_days // FORTNIGHT.days + 1})"), build_block
    )


def days_ahead(horizon: int) -> Column:
    """Generate the ``horizon`` days following the series' last day."""
    return days_from(F.date_add("last_day", 1), horizon)


def count_days(days: Column | str) -> Column:
    """Count the days present in the block array ``days``."""
    return F.aggregate(days, F.lit(0), lambda acc, block: acc + F.bit_count(block.seen))


def y_values(days: Column | str) -> Column:
    """Return the y values of the selected ``days`` as a flat array."""

    def extract_values(block: Column) -> Column:
        return F.filter(block.y, lambda _, slot: F.bit_get(block.seen, slot) == 1)

    return F.flatten(F.transform(days, extract_values))


def _mask_blocks(mask_fn: Callable[[Column], Column]) -> Column:
    masked = F.transform(
        "blocks",
        lambda block: block.withField(
            "seen", block.seen.bitwiseAND(mask_fn(block.start))
        ),
    )
    return F.filter(masked, lambda block: block.seen != 0)
