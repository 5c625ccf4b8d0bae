"""Data quality checks for missing, duplicate, malformed and outlying input records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SALES_COLUMNS, SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions.stats import median_of_sorted
from shelfcast.operators.blocks import (
    FORTNIGHT,
    MONTH,
    explode_blocks,
    first_day_seen,
    group_into_blocks,
    last_day_seen,
    sum_in_blocks,
)
from shelfcast.operators.history import complete_rows, without_nulls
from shelfcast.operators.series import repartition_blocks, series_day_window


def series_coverage(sales: DataFrame) -> DataFrame:
    """Summarize each series' date range, gaps, incomplete rows and exact duplicates."""
    has_start = F.col("start").isNotNull()
    gap_before = (
        F.datediff(
            first_day_seen(), F.lag(last_day_seen()).over(series_day_window("start"))
        )
        - 1
    )
    gap_within = F.expr("length(array_max(split(trim('0' FROM bin(seen)), '1')))")
    first_day = F.min(first_day_seen())
    last_day = F.max(last_day_seen())
    n_days = F.sum(F.when(has_start, F.bit_count("seen")))
    return (
        repartition_blocks(_block_quality_counts(sales), SERIES_KEYS)
        .withColumn("gap", F.greatest(gap_before, gap_within).cast("bigint"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.when(~has_start, F.col("n_rows"))).alias("n_incomplete"),
            F.sum(F.when(has_start, F.col("n_repeated"))).alias("n_repeated"),
            n_days.alias("n_days"),
            first_day.alias("first_day"),
            last_day.alias("last_day"),
            (F.datediff(last_day, first_day) + 1 - n_days).alias("missing_days"),
            F.max("gap").alias("longest_gap"),
            F.sum(F.when(has_start, F.col("n_nonpositive"))).alias(
                "n_nonpositive_days"
            ),
        )
        .fillna(0)
    )


def demand_outliers(
    sales: DataFrame, threshold: float = 6.0, min_days: int = 7
) -> DataFrame:
    """Return days more than ``threshold`` median absolute deviations (MAD) from the monthly median.

    Months with fewer than ``min_days`` days of history or a MAD of zero are skipped. Each month of
    a series is aggregated into one block, so exact medians need no additional shuffle.
    """
    median, mad = F.col("median_y"), F.col("mad")
    deviation = F.col("y") - median
    monthly_blocks = (
        sum_in_blocks(complete_rows(sales), period=MONTH)
        .filter(F.bit_count("seen") >= min_days)
        .withColumn("values", F.sort_array(F.array_compact("y")))
        .withColumn("median_y", median_of_sorted(F.col("values")))
        .withColumn(
            "deviations",
            F.sort_array(F.transform("values", lambda y: F.abs(y - median))),
        )
        .withColumn("mad", median_of_sorted(F.col("deviations")))
    )
    return (
        explode_blocks(monthly_blocks, period=MONTH)
        .filter(F.abs(deviation) > threshold * F.nullif(mad, F.lit(0.0)))
        .select(*SERIES_DAY_KEYS, "y", median, mad, (deviation / mad).alias("score"))
    )


def file_quality_summary(
    lines: DataFrame, valid_rows: DataFrame, rejected_rows: DataFrame
) -> DataFrame:
    """Summarize valid and rejected rows for each file in ``lines``, including header-only files."""
    combined = (
        lines.select("file_name")
        .unionByName(valid_rows.select("file_name", "sales"), allowMissingColumns=True)
        .unionByName(
            rejected_rows.select("file_name", "bad_cells"), allowMissingColumns=True
        )
    )
    n_valid = F.count("sales")
    n_rejected = F.count("bad_cells")
    return combined.groupBy("file_name").agg(
        (n_valid + n_rejected).alias("n_rows"),
        n_valid.alias("n_good"),
        n_rejected.alias("n_rejected"),
        *[
            F.count_if(F.array_contains("bad_cells", name)).alias(f"bad_{name}")
            for name in SALES_COLUMNS
        ],
        F.coalesce(F.sum("sales"), F.lit(0)).alias("good_units"),
    )


def _block_quality_counts(sales: DataFrame) -> DataFrame:
    """Count rows, duplicates and non-positive days per series and fortnight.

    Only the sign of each daily sum is needed, so the sums are dropped after this step.
    """
    daily_sum = "sum(coalesce(small_y[{slot}], y[{slot}]))"
    seen_mask = FORTNIGHT.each_slot(
        "if(" + daily_sum + " IS NULL, 0, shiftleft(1, {slot}))", " | "
    )
    n_nonpositive = FORTNIGHT.each_slot("if(" + daily_sum + " <= 0, 1, 0)", " + ")
    return (
        repartition_blocks(_aggregate_by_value_band(sales), [*SERIES_KEYS, "start"])
        .groupBy(*SERIES_KEYS, "start")
        .agg(
            F.expr(seen_mask).alias("seen"),
            F.expr(n_nonpositive).alias("n_nonpositive"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_repeated").alias("n_repeated"),
        )
    )


def _aggregate_by_value_band(sales: DataFrame) -> DataFrame:
    """Compute daily sums, ``n_rows`` and ``n_repeated`` per series, fortnight and value band.

    A day's distinct values are tracked in one bitmask per ``band`` of 64 values, so duplicates can
    be counted without creating a group per row. A series' incomplete rows are counted in blocks
    with a null start. Sums are stored in ``small_y``, which is cheaper to shuffle, if they all fit
    in a tinyint, and in ``y`` otherwise.
    """
    banded_sales = without_nulls(sales, *SERIES_KEYS).selectExpr(
        *SERIES_KEYS,
        "if(sales IS NULL, NULL, date) AS ds",
        "sales",
        "shiftright(sales, 6) AS band",
    )
    aggregates = {"y": "sum(sales)", "bits": "bit_or(shiftleft(1L, sales & 63))"}
    # On single-row days the sum determines the bitmask, so keep them adjacent to aid compression.
    daily_aggregates = [
        f"{aggregate} FILTER (WHERE slot = {slot}) AS {name}_{slot}"
        for slot in range(FORTNIGHT.days)
        for name, aggregate in aggregates.items()
    ]
    n_distinct = FORTNIGHT.each_slot("coalesce(bit_count(bits_{slot}), 0)", " + ")
    sums = FORTNIGHT.each_slot("y_{slot}")
    fits_tinyint = f"least({sums}) >= -128 AND greatest({sums}) <= 127"
    blocks = group_into_blocks(
        banded_sales,
        [*SERIES_KEYS, "band"],
        values={},
        totals=[*daily_aggregates, "count(*) AS n_rows"],
    )
    return blocks.selectExpr(
        *SERIES_KEYS,
        "start",
        "n_rows",
        f"n_rows - ({n_distinct}) AS n_repeated",
        f"if({fits_tinyint}, CAST(array({sums}) AS array<tinyint>), NULL) AS small_y",
        f"if({fits_tinyint}, NULL, array({sums})) AS y",
    )
