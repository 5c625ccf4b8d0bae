"""The stored daily history, updated incrementally from the sales feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_DAY_KEYS
from shelfcast.operators.blocks import explode_blocks, sum_in_blocks
from shelfcast.operators.history import (
    date_range_prefilter,
    complete_rows,
    deduplicate_messages,
)
from shelfcast.sources.keyed_table import KeyedTable

_DAYS_SCHEMA = "store bigint, item bigint, ds date, loaded bigint, fed bigint"
_MESSAGES_SCHEMA = "message_id bigint, store bigint, item bigint, ds date, sales int"


class StoredHistory:
    """A daily history combining an initial load with deduplicated feed messages.

    A merge upserts its messages by ID, then recomputes the affected days from all stored messages.
    Both steps overwrite by key instead of incrementing a stored total, so merges are idempotent:
    messages may be redelivered in any batch, and rerunning an interrupted merge repairs it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.days = KeyedTable(
            spark, f"{path}/days", SERIES_DAY_KEYS, _DAYS_SCHEMA, day="ds"
        )
        # Duplicates of a message share its date, so deduplication only needs to scan that date.
        self.messages = KeyedTable(
            spark, f"{path}/messages", ["message_id", "ds"], _MESSAGES_SCHEMA, day="ds"
        )

    def exists(self) -> bool:
        """Return whether the table has been initialised."""
        return self.days.exists()

    def load(self, sales: DataFrame) -> None:
        """Initialise the table from sales rows. Files are sorted by date so merges scan less."""
        if self.exists():
            raise FileExistsError(
                "the history is already stored; merge changes into it"
            )
        blocks = sum_in_blocks(complete_rows(sales)).sortWithinPartitions("start")
        self.days.upsert(explode_blocks(blocks).withColumnRenamed("y", "loaded"))

    def merge(self, feed: DataFrame) -> None:
        """Upsert the feed's sales into the daily totals, writing only the affected days."""
        self.messages.upsert(deduplicate_messages(feed).withColumnRenamed("date", "ds"))
        affected_keys = (
            complete_rows(feed)
            .withColumnRenamed("date", "ds")
            .select(*SERIES_DAY_KEYS)
            .distinct()
        )
        date_filter = date_range_prefilter(affected_keys)
        grouped_messages = self.messages.read(date_filter).groupBy(*SERIES_DAY_KEYS)
        self.days.upsert(
            grouped_messages.agg(F.sum("sales").alias("fed"))
            .join(affected_keys, SERIES_DAY_KEYS, "left_semi")
            .join(self.days.read(date_filter).drop("fed"), SERIES_DAY_KEYS, "left")
        )

    def read(self) -> DataFrame:
        """Return the history; ``change`` marks each day as kept, updated or inserted by the feed."""
        initial_sales = F.col("loaded")
        feed_sales = F.col("fed")
        change_type = (
            F.when(feed_sales.isNull(), "kept")
            .when(initial_sales.isNull(), "inserted")
            .otherwise("updated")
        )
        return self.days.read().select(
            *SERIES_DAY_KEYS,
            F.coalesce(initial_sales + feed_sales, initial_sales, feed_sales).alias(
                "y"
            ),
            change_type.alias("change"),
        )
