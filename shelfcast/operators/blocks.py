"""Block encoding of daily data: one row per series and range of consecutive days.

The cost of shuffles, sorts, windows and joins scales with row count. A *block* stores a fortnight
of a series in one row, which reduces that count while still spreading the aggregation of a skewed
series across many tasks.

Each block has a ``start`` date and a ``seen`` bitmask marking the days present. Each value column
is an array with one element per day. For example, sales of 5 units on the first day of a fortnight
and of 3 and 4 units on the third day are encoded as::

    store  item  start       seen   y
    1      7     2017-12-28  0b101  [5, null, 7, null, ...]
"""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEYS
from shelfcast.functions.stats import clamp

Day = Column | date


class Period(NamedTuple):
    """A date bucketing scheme: a day's slot within its block, and the maximum block length."""

    slot_of: Callable[[Column], Column]
    days: int

    def start_of(self, day: Column) -> Column:
        """Return the start date of the block containing ``day``."""
        return F.date_sub(day, self.slot_of(day))

    def each_slot(self, template: str, separator: str = ", ") -> str:
        """Unroll a SQL ``template`` over every ``{slot}`` so Spark can generate code for it."""
        return separator.join(template.format(slot=slot) for slot in range(self.days))


FORTNIGHT = Period(lambda day: F.pmod(F.unix_date(day), 14), 14)
MONTH = Period(lambda day: F.dayofmonth(day) - 1, 31)


def group_into_blocks(
    df: DataFrame,
    keys: Sequence[str],
    values: dict[str, str],
    period: Period = FORTNIGHT,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Aggregate rows into blocks by ``keys`` and ``ds``. Null keys and dates form their own groups.

    ``values`` maps each value column to the SQL aggregate applied to the rows of one day.
    ``totals`` lists additional SQL aggregates computed over the whole block.
    """
    array_exprs = [
        f"array({period.each_slot(aggregate + ' FILTER (WHERE slot = {slot})')}) AS {name}"
        for name, aggregate in values.items()
    ]
    # Keep this non-nullable, or Spark adds null filters to some plan branches and cannot reuse
    # the shuffle between them.
    seen_expr = "coalesce(bit_or(shiftleft(1, slot)), 0) AS seen"
    return (
        df.withColumn("slot", F.coalesce(period.slot_of(F.col("ds")), F.lit(0)))
        .groupBy(*keys, F.expr("date_sub(ds, slot) AS start"))
        .agg(*map(F.expr, [seen_expr, *array_exprs, *totals]))
    )


def sum_in_blocks(sales: DataFrame, period: Period = FORTNIGHT) -> DataFrame:
    """Sum sales into blocks of daily totals ``y``; a day with only null sales has a null y."""
    return group_into_blocks(
        sales.withColumnRenamed("date", "ds"), SERIES_KEYS, {"y": "sum(sales)"}, period
    )


def merge_blocks(grouped: GroupedData) -> DataFrame:
    """Sum y element-wise across fortnight blocks grouped by ``start`` and coarser keys."""
    sum_exprs = FORTNIGHT.each_slot("sum(y[{slot}])")
    return grouped.agg(
        F.expr("bit_or(seen) AS seen"), F.expr(f"array({sum_exprs}) AS y")
    )


def explode_blocks(
    blocks: DataFrame, values: Sequence[str] = ("y",), period: Period = FORTNIGHT
) -> DataFrame:
    """Explode blocks into one row per day present, with its ``slot``, ``ds`` and ``values``.

    A null value array, such as one produced by an outer join, yields null for every day.
    """
    array_exprs = [
        f"sequence(0, {period.days - 1})",
        *(f"coalesce({name}, array())" for name in values),
    ]
    inline_expr = f"inline(arrays_zip({', '.join(array_exprs)})) AS ({', '.join(['slot', *values])})"
    return (
        blocks.selectExpr(
            *[name for name in blocks.columns if name not in values], inline_expr
        )
        .filter("bit_get(seen, slot) = 1")
        .selectExpr("*", "date_add(start, slot) AS ds")
    )


def first_day_seen() -> Column:
    """Return the earliest date present in a block, given by its lowest set bit."""
    return F.expr("date_add(start, bit_count((seen & -seen) - 1))")


def last_day_seen() -> Column:
    """Return the latest date present in a block, given by its highest set bit."""
    return F.expr("date_add(start, length(bin(seen)) - 1)")


def bits_before(start: Column, day: Day) -> Column:
    """Return the bitmask of days strictly before ``day`` in the fortnight from ``start``."""
    n_days = clamp(F.datediff(F.lit(day), start), 0, FORTNIGHT.days)
    return F.call_function("shiftleft", F.lit(1), n_days) - 1


def bits_between(start: Column, first_day: Day, last_day: Day) -> Column:
    """Return the bitmask of an inclusive date range in the fortnight from ``start``."""
    through_last_mask = bits_before(start, F.date_add(F.lit(last_day), 1))
    return through_last_mask.bitwiseAND(F.bitwise_not(bits_before(start, first_day)))


def blocks_between(blocks: DataFrame, first_day: Day, last_day: Day) -> DataFrame:
    """Filter fortnight blocks to the days from ``first_day`` to ``last_day``, inclusive."""
    return _apply_day_mask(blocks, bits_between(F.col("start"), first_day, last_day))


def blocks_except(blocks: DataFrame, mask_col: str) -> DataFrame:
    """Remove the days set in the nullable bitmask column ``mask_col`` from fortnight blocks."""
    return _apply_day_mask(blocks, F.bitwise_not(F.coalesce(mask_col, F.lit(0))))


def demand_blocks(blocks: DataFrame) -> DataFrame:
    """Filter fortnight blocks to the days with a positive y."""
    positive_mask = FORTNIGHT.each_slot(
        "if(y[{slot}] > 0, shiftleft(1, {slot}), 0)", " | "
    )
    return _apply_day_mask(blocks, F.expr(positive_mask))


def _apply_day_mask(blocks: DataFrame, mask: Column) -> DataFrame:
    return blocks.withColumn("seen", F.col("seen").bitwiseAND(mask)).filter("seen != 0")
