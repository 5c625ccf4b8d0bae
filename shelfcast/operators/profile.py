"""Sales profiling: totals over time, best sellers, assortment and distribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEYS
from shelfcast.functions.dates import month_start, weekday
from shelfcast.functions.stats import ratio_if_positive
from shelfcast.operators.blocks import sum_in_blocks
from shelfcast.operators.history import complete_rows, without_nulls
from shelfcast.operators.skew import with_preceding_total

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def sales_by_day(sales: DataFrame) -> DataFrame:
    """Sum units by date. The result is valid input to the yearly, monthly and weekday profiles."""
    return _sales_by_period(sales, F.col("date"))


def sales_by_year(sales: DataFrame) -> DataFrame:
    """Sum units by calendar year, in chronological order."""
    return _sales_by_period(sales, F.year("date").alias("year")).orderBy("year")


def sales_by_month(sales: DataFrame) -> DataFrame:
    """Sum units by calendar month, in chronological order."""
    return _sales_by_period(sales, month_start("date").alias("month")).orderBy("month")


def sales_by_weekday(sales: DataFrame) -> DataFrame:
    """Average the daily totals by year and weekday (Sunday = 0)."""
    return (
        sales_by_day(sales)
        .groupBy(F.year("date").alias("year"), weekday("date").alias("weekday"))
        .agg(F.avg("sales").alias("sales"))
        .orderBy("year", "weekday")
    )


def store_item_totals(sales: DataFrame) -> DataFrame:
    """Sum units by store and item; null keys form their own groups."""
    return sales.groupBy(*SERIES_KEYS).agg(F.sum("sales").alias("total_sale_items"))


def top_store_items(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the ``top_n`` best-selling store-item pairs, breaking ties by lowest store and item."""
    sort_order = [
        F.desc_nulls_last("total_sale_items"),
        *map(F.asc_nulls_last, SERIES_KEYS),
    ]
    top_sellers = store_item_totals(sales).orderBy(*sort_order).limit(top_n)
    return top_sellers.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("rank"), "*"
    )


def top_items_per_store(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` best sellers per store and year, with their share of store sales."""
    group_keys = ["store", "year"]
    item_totals = (
        complete_rows(sales)
        .groupBy("store", F.year("date").alias("year"), "item")
        .agg(F.sum("sales").alias("total_sale_items"))
    )
    # Spark applies a rank limit within each task before the shuffle. Store totals are aggregated
    # separately because a windowed sum would disable that optimization.
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("total_sale_items"), "item")
    )
    store_totals = item_totals.groupBy(*group_keys).agg(
        F.sum("total_sale_items").alias("store_total")
    )
    share = ratio_if_positive(F.col("total_sale_items"), F.col("store_total"))
    return (
        item_totals.withColumn("rank", rank)
        .filter(F.col("rank") <= top_n)
        .join(store_totals, group_keys)
        .select(*group_keys, "rank", "item", "total_sale_items", share.alias("share"))
    )


def distinct_stores(sales: DataFrame) -> DataFrame:
    """Return the distinct stores in ascending order, with null first if present."""
    return sales.select("store").distinct().orderBy("store")


def distinct_items(sales: DataFrame) -> DataFrame:
    """Return one row with the distinct item count; null counts as one value."""
    return sales.select("item").distinct().agg(F.count("*").alias("distinct_items"))


def approx_assortment(sales: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate distinct items by store and month; null keys mark subtotals and the grand total.

    HyperLogLog sketches are built once and merged for the totals. The default precision gives
    a standard error of about 0.6%.
    """
    sketches = (
        without_nulls(sales, "date", *SERIES_KEYS)
        .groupBy("store", month_start("date").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("item", precision_bits).alias("items"),
        )
    )
    merged = F.hll_union_agg("items")
    # Union the sketch with itself: its estimate is independent of row order only after a merge.
    return sketches.cube("store", "month").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union(merged, merged)).alias("approx_items"),
    )


def approx_quantiles(history: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute min, max and quantiles of y by store and year, with rank error 1 / ``accuracy``."""
    probabilities = {**QUARTILES, "p95": 0.95}
    quantiles = F.percentile_approx("y", list(probabilities.values()), accuracy)
    return history.groupBy("store", F.year("ds").alias("year")).agg(
        F.count("*").alias("n"),
        F.min("y").alias("min_y"),
        *[
            quantiles[index].cast("double").alias(name)
            for index, name in enumerate(probabilities)
        ],
        F.max("y").alias("max_y"),
    )


def describe(
    df: DataFrame, columns: Sequence[str] = ("store", "item", "y")
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of ``columns``.

    Quartiles are derived from the cumulative counts of a frequency table, so no single task
    holds all values of a column.
    """
    unpivoted = df.select(F.posexplode(F.array(*columns)).alias("column", "value"))
    return _describe_weighted_values(unpivoted.withColumn("weight", F.lit(1)), columns)


def describe_history(sales: DataFrame) -> DataFrame:
    """Compute ``describe`` for the daily history, weighting store and item by days per block."""
    weighted_values = (
        sum_in_blocks(sales)
        .selectExpr("seen", "posexplode(concat(array(store, item), y)) AS (pos, value)")
        .selectExpr(
            "least(pos, 2) AS column",
            "value",
            "if(pos < 2, bit_count(seen), 1) AS weight",
        )
    )
    return _describe_weighted_values(weighted_values, [*SERIES_KEYS, "y"])


def _describe_weighted_values(
    weighted_values: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute summary statistics from rows of ``column`` index, ``value`` and ``weight``."""
    value = F.col("value").cast("double")
    frequency = F.col("frequency")
    count = F.col("count")
    by_value = without_nulls(weighted_values, "value").groupBy("column", "value")
    frequencies = by_value.agg(F.sum("weight").alias("frequency"))
    cumulative = with_preceding_total(frequencies, "column", ["value"], frequency)
    totals = cumulative.groupBy("column").agg(
        F.sum(frequency).alias("count"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
    )
    sum_of_squares = F.sum(F.pow(value - F.col("mean"), 2) * frequency)
    stats = (
        cumulative.join(F.broadcast(totals), "column")
        .groupBy("column", "count", "mean")
        .agg(
            F.sqrt(ratio_if_positive(sum_of_squares, count - 1)).alias("std"),
            F.min(value).alias("min"),
            *[
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
            F.max(value).alias("max"),
        )
    )
    column_names = weighted_values.sparkSession.tvf.posexplode(
        F.lit(list(columns))
    ).toDF("column", "column_name")
    return (
        column_names.join(stats, "column", "left").drop("column").fillna({"count": 0})
    )


def _sales_by_period(sales: DataFrame, period: Column) -> DataFrame:
    return (
        without_nulls(sales, "date", "sales")
        .groupBy(period)
        .agg(F.sum("sales").alias("sales"))
    )


def _quantile(probability: float) -> Column:
    """Build an aggregate that computes a linearly interpolated quantile from a frequency table."""
    position = (F.col("count") - 1) * probability
    lower, upper = (
        F.max(F.when(F.col("preceding") <= rank, F.col("value"))).cast("double")
        for rank in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * (position - F.floor(position))
