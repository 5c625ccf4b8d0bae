"""Daily aggregation that packs sums for 16 adjacent days or item IDs into each shuffle row.

A series usually has one sales row per day, so map-side aggregation barely reduces the data and
keys dominate the shuffle. Adjacent rows can share a key, but only if the same task reads them.
Files containing weeks of a series have adjacent days; files containing a single day of many series
may still have adjacent items.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEYS

# Must be a power of two, so a bitmask can compute the start of a bucket without overflow.
SUMS_PER_ROW = 16
# In Spark's hash table a single sum takes a 64-byte entry and at least 32 bytes of index.
_SINGLE_SUM_BYTES = 96
_ROW_BYTES = _SINGLE_SUM_BYTES + 8 * SUMS_PER_ROW
_KEYS = [*SERIES_KEYS, "day"]


def densest_key(sales: DataFrame) -> str | None:
    """Return the key ("day" or "item") that packs more densely, estimated in one scan of ``sales``.

    Return None if packed rows would use more memory than unpacked sums, either in total or in the
    largest task.
    """
    groupings = {
        "single": _KEYS,
        "day": _bucketed_keys("day"),
        "item": _bucketed_keys("item"),
    }
    hashes = [F.xxhash64(*keys).alias(name) for name, keys in groupings.items()]
    total_counts, max_counts = (
        sales.withColumn("day", F.unix_date("date"))
        .select(F.spark_partition_id().alias("task"), *hashes)
        .groupBy("task")
        .agg(*[F.approx_count_distinct(name).alias(name) for name in groupings])
        .agg(
            *[
                F.struct(*[agg_fn(name).alias(name) for name in groupings])
                for agg_fn in (F.sum, F.max)
            ]
        )
        .first()
    )
    if not total_counts.single:
        return None
    key = min("day", "item", key=lambda name: total_counts[name])
    should_pack = all(
        counts[key] * _ROW_BYTES <= counts.single * _SINGLE_SUM_BYTES
        for counts in (total_counts, max_counts)
    )
    return key if should_pack else None


def sum_packed_by_key(sales: DataFrame, key: str) -> DataFrame:
    """Sum units ``y`` by series and ``ds``, packing adjacent ``key`` values into one shuffle row.

    Null keys form their own groups, and all-null sales give a null y.
    """
    slot_sums = [
        F.expr(f"sum(sales) FILTER (WHERE slot = {slot})")
        for slot in range(SUMS_PER_ROW)
    ]
    return (
        sales.withColumn("day", F.unix_date("date"))
        .withColumn("slot", F.coalesce(F.pmod(key, SUMS_PER_ROW).cast("int"), F.lit(0)))
        .groupBy(*_bucketed_keys(key))
        .agg(
            F.expr("bit_or(shiftleft(1, slot)) AS seen"),
            F.array(*slot_sums).alias("sums"),
        )
        .select(*_KEYS, "seen", F.posexplode("sums").alias("slot", "y"))
        .filter("bit_get(seen, slot) = 1")
        .withColumn(key, F.col(key) + F.col("slot"))
        .select(*SERIES_KEYS, F.date_from_unix_date("day").alias("ds"), "y")
    )


def _bucketed_keys(key: str) -> list[Column]:
    bucket_start = F.col(key).bitwiseAND(-SUMS_PER_ROW).alias(key)
    return [bucket_start if name == key else F.col(name) for name in _KEYS]
