"""Running totals, ranks and joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import shuffle_partitions
from shelfcast.sources.storage import checkpoint

MAX_SALTED_KEYS = 10_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. Assumes narrow rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def with_preceding_total(
    df: DataFrame, group_key: str, order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add ``preceding``: the group's running total of ``weight``, excluding the current row.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned,
    each partition is summed independently, and only the subtotals are accumulated by group.
    ``order_by`` must be unique within a group.
    """
    # Range boundaries are sampled, so checkpoint to keep them stable across the two reads below.
    partitioned = checkpoint(
        df.repartitionByRange(group_key, *order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    subtotal = F.col("subtotal")
    partition_offset = (
        F.sum(subtotal).over(Window.partitionBy(group_key).orderBy("range")) - subtotal
    )
    offsets = (
        partitioned.groupBy("range", group_key)
        .agg(F.sum(weight).alias("subtotal"))
        .select("range", group_key, partition_offset.alias("offset"))
    )
    local_prefix_sum = (
        F.sum(weight).over(Window.partitionBy("range", group_key).orderBy(*order_by))
        - weight
    )
    return partitioned.join(offsets, ["range", group_key]).select(
        *df.columns, (F.col("offset") + local_prefix_sum).alias("preceding")
    )


def with_rank(
    df: DataFrame, group_key: str, value_column: str, tiebreak: str
) -> DataFrame:
    """Add ``rank`` by descending ``value_column`` within each group; null values get a null rank.

    ``tiebreak`` must be unique per group. It spreads ties across partitions without changing ranks.
    """
    indexed = with_preceding_total(
        df, group_key, [F.desc_nulls_last(value_column), tiebreak], F.lit(1)
    )
    ranks = indexed.groupBy(group_key, value_column).agg(
        (F.min("preceding") + 1).cast("int").alias("rank")
    )
    ranked = indexed.join(ranks, [group_key, value_column])
    unranked = indexed.filter(F.col(value_column).isNull())
    return ranked.unionByName(unranked, allowMissingColumns=True).select(
        *df.columns, "rank"
    )


def salted_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    row_id: str,
    rows_per_shard: int,
) -> DataFrame:
    """Left-join ``df`` to ``lookup``, which must be unique on ``join_keys``, salting hot keys.

    A key with more than ``rows_per_shard`` rows is sharded by a hash of ``row_id``, and only its
    lookup row is replicated. The broadcast list of hot keys holds the top ``MAX_SALTED_KEYS``;
    keys beyond that limit have under 0.01% of the rows each and join unsalted, with the same
    result. Rows with a null join key match nothing and are distributed evenly.
    """
    join_keys = list(join_keys)
    # A few shards per task balance the load; more would only replicate extra lookup rows.
    max_shards = 8 * shuffle_partitions(df.sparkSession)
    hot_keys = F.broadcast(
        df.groupBy(*join_keys)
        .agg(F.ceil(F.count("*") / rows_per_shard).alias("shards"))
        .filter(F.col("shards") > 1)
        .orderBy(F.desc("shards"), *join_keys)
        .limit(MAX_SALTED_KEYS)
        .withColumn("shards", F.least("shards", F.lit(max_shards)))
    )
    n_shards = F.coalesce("shards", F.lit(1))
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in join_keys))
    salt = F.when(has_null_key, F.xxhash64(row_id)).otherwise(
        F.pmod(F.xxhash64(row_id), n_shards)
    )
    salted_rows = df.join(hot_keys, join_keys, "left").withColumn("salt", salt)
    replicated_lookup = lookup.join(hot_keys, join_keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_shards - 1))
    )
    return (
        salted_rows.drop("shards")
        .join(replicated_lookup.drop("shards"), [*join_keys, "salt"], "left")
        .drop("salt")
    )
