"""Window operations over each series' dates.

They run on a history (one row per series and day) or on its blocks. A history's size is bounded by
its date range regardless of the number of raw sales rows, so hot series do not cause skew when
the data is partitioned by series.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.columns import HORIZON_DAYS, SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions.dates import validate_horizon, days_after
from shelfcast.operators.blocks import (
    FORTNIGHT,
    explode_blocks,
    group_into_blocks,
    last_day_seen,
    sum_in_blocks,
)
from shelfcast.operators.history import complete_rows, dated_rows
from shelfcast.session import configured, shuffle_partitions
from shelfcast.sources.storage import (
    materialise,
    parquet_source_path,
    estimate_source_bytes,
    count_source_rows,
)

# In Parquet, this is about two million daily sales rows, or five years of a thousand series.
SOURCE_BYTES_PER_TASK = 4 << 20
# Sorted sales of slow-moving items compress to a tenth of that on disk but use as much memory.
SOURCE_ROWS_PER_TASK = 2_000_000
# If files hold only a day or two per series, partial aggregation creates nearly one block per row.
MAX_SHARES_PER_SUM = 2
# Upper limit on partitions, unless the session's shuffle partition setting is higher.
_MAX_PARTITIONS = 50_000


def series_blocks(sales: DataFrame, keep_unknown_days: bool = False) -> DataFrame:
    """Aggregate sales into blocks of daily history, partitioned by series.

    Windows, aggregations and joins by series need no further shuffle. Days whose sales are all
    null are dropped, or kept with a null ``y`` if ``keep_unknown_days`` is set.
    """
    valid_rows = dated_rows(sales) if keep_unknown_days else complete_rows(sales)
    return repartition_blocks(sum_in_blocks(valid_rows), SERIES_KEYS)


def repartition_blocks(
    blocks: DataFrame, keys: Sequence[str], sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition ``blocks`` by ``keys``.

    Spark coalesces partitions by byte size, but a megabyte of blocks takes seconds to process and
    expands to many megabytes of daily rows. The partition count is therefore based on the source
    size of ``blocks``, or of ``sized_like`` if given. For small sources, coalescing is prevented
    when there is a core for each partition.

    If the source is too large to aggregate at the session's parallelism, the blocks are first
    eagerly materialized to scratch storage using more tasks, unless they are already stored.
    """
    session_partitions = shuffle_partitions(blocks.sparkSession)
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    target_partitions = estimate_num_partitions(
        blocks if sized_like is None else sized_like
    )
    conf = _aggregation_conf(blocks.sparkSession, target_partitions)
    if conf and not parquet_source_path(blocks):
        with configured(blocks.sparkSession, conf):
            blocks = materialise(blocks)
    if target_partitions > min(session_partitions, cores):
        return blocks.repartition(target_partitions, *keys)
    if session_partitions <= cores:
        return blocks.repartition(session_partitions, *keys)
    return blocks.repartition(*keys)


def materialize_blocks(blocks: DataFrame) -> DataFrame:
    """Materialize ``blocks`` to scratch storage, scaling the task count with the source size."""
    spark = blocks.sparkSession
    with configured(spark, _aggregation_conf(spark, estimate_num_partitions(blocks))):
        return materialise(blocks)


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate a partition count from the size of the source of ``df``.

    Targets at most ``SOURCE_BYTES_PER_TASK`` and, for Parquet, ``SOURCE_ROWS_PER_TASK``. Counts
    above the core count are rounded up to a multiple of it, so no core idles in the last wave.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    estimates = (
        estimate_source_bytes(df) / SOURCE_BYTES_PER_TASK,
        count_source_rows(df) / SOURCE_ROWS_PER_TASK,
    )
    target_partitions = math.ceil(max(estimates))
    if target_partitions > cores:
        target_partitions = cores * math.ceil(target_partitions / cores)
    return min(
        target_partitions, max(_MAX_PARTITIONS, shuffle_partitions(df.sparkSession))
    )


def sort_blocks_by_series(blocks: DataFrame) -> DataFrame:
    """Sort blocks within partitions, which makes a later sort of the exploded rows cheap."""
    return blocks.sortWithinPartitions("item", "store", "start")


def series_days(sales: DataFrame) -> DataFrame:
    """Explode ``series_blocks`` into a daily history, partitioned and sorted for windowing."""
    return explode_blocks(sort_blocks_by_series(series_blocks(sales))).select(
        *SERIES_DAY_KEYS, "y"
    )


def series_window(*extra_keys: str) -> WindowSpec:
    """Return a per-series window. Item comes first because it decides most sort comparisons."""
    return Window.partitionBy("item", "store", *extra_keys)


def series_day_window(day: str = "ds") -> WindowSpec:
    """Return a per-series window ordered by ``day``, with range frames in calendar days."""
    return series_window().orderBy(F.unix_date(day))


def lagged_y(lag_days: int) -> Column:
    """Return a window expression over fortnight blocks lagging ``y`` by exact calendar days."""

    def get_lagged_block(offset_days: int) -> Column:
        frame = series_day_window("start").rangeBetween(-offset_days, -offset_days)
        null_block = F.expr(f"array_repeat(CAST(NULL AS bigint), {FORTNIGHT.days})")
        return (
            F.coalesce(F.first("y").over(frame), null_block)
            if offset_days
            else F.col("y")
        )

    remainder = lag_days % FORTNIGHT.days
    if not remainder:
        return get_lagged_block(lag_days)
    adjacent_blocks = F.concat(
        get_lagged_block(lag_days - remainder + FORTNIGHT.days),
        get_lagged_block(lag_days - remainder),
    )
    return F.slice(adjacent_blocks, FORTNIGHT.days - remainder + 1, FORTNIGHT.days)


def unpack_with_recency(blocks: DataFrame) -> DataFrame:
    """Explode blocks into daily rows with a ``recency`` rank, where 1 is a series' latest day."""
    days_in_block = F.bit_count("seen")
    days_in_later_blocks = (
        F.sum(days_in_block).over(series_window().orderBy(F.desc("start")))
        - days_in_block
    )
    return explode_blocks(
        blocks.withColumn("recency", days_in_later_blocks)
    ).withColumn("recency", F.expr("recency + bit_count(shiftright(seen, slot))"))


def extend_with_horizon(history: DataFrame, horizon: int, is_last: Column) -> DataFrame:
    """Repeat each series' last row for the next ``horizon`` days, with a null ``y``.

    Unlike a union with the future days, this preserves the history's partitioning and order.
    """
    validate_horizon(horizon)
    day_offsets = F.when(is_last, F.expr(f"sequence(0, {horizon})")).otherwise(
        F.expr("array(0)")
    )
    return (
        history.withColumn("ahead", F.explode(day_offsets))
        .withColumns(
            {"ds": F.date_add("ds", "ahead"), "y": F.expr("if(ahead = 0, y, NULL)")}
        )
        .drop("ahead")
    )


def future_frame(sales: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return the dates to predict: each series' dates in ``sales`` plus ``horizon`` future days."""
    blocks = group_into_blocks(
        dated_rows(sales).withColumnRenamed("date", "ds"), SERIES_KEYS, values={}
    )
    history_dates = explode_blocks(blocks, values=[]).select(
        *SERIES_DAY_KEYS, F.lit(False).alias("is_future")
    )
    future_dates = (
        blocks.groupBy(*SERIES_KEYS)
        .agg(F.max(last_day_seen()).alias("last_day"))
        .select(*SERIES_KEYS, F.explode(days_after("last_day", horizon)).alias("ds"))
    )
    return history_dates.unionByName(future_dates.withColumn("is_future", F.lit(True)))


def interpolate_gaps(history: DataFrame) -> DataFrame:
    """Fill the missing days in each series by linear interpolation."""
    gap = F.coalesce(F.datediff(F.lead("ds").over(series_day_window()), "ds"), F.lit(1))
    delta_y = F.coalesce(F.lead("y").over(series_day_window()) - F.col("y"), F.lit(0))
    step = F.col("step")
    return (
        history.withColumns({"gap": gap, "rise": delta_y.cast("double")})
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
        .select(
            *SERIES_KEYS,
            F.date_add("ds", step).alias("ds"),
            F.when(step == 0, F.col("y")).alias("y"),
            (F.col("y") + F.col("rise") * step / F.col("gap")).alias("y_filled"),
            (step > 0).alias("filled"),
        )
    )


def group_streaks(
    df: DataFrame, keys: Sequence[str], day: str, step: int = 1
) -> GroupedData:
    """Group rows, unique by ``keys`` and ``day``, into streaks of dates ``step`` days apart."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(day))
    # Gaps and islands: the date minus the scaled row number is constant within a streak.
    return df.withColumn("streak", F.unix_date(day) - row_number * step).groupBy(
        *keys, "streak"
    )


def _aggregation_conf(spark: SparkSession, shares: int) -> dict[str, str]:
    """Return config overrides, if needed, to aggregate ``shares`` input splits in more tasks.

    By default, Spark may scan the files in as few tasks as there are cores, regardless of the
    number of shuffle partitions.
    """
    cores = spark.sparkContext.defaultParallelism
    if shares <= MAX_SHARES_PER_SUM * min(shuffle_partitions(spark), cores):
        return {}
    n_tasks = max(math.ceil(shares / MAX_SHARES_PER_SUM), cores)
    return {
        "spark.sql.files.minPartitionNum": str(n_tasks),
        "spark.sql.shuffle.partitions": str(n_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
