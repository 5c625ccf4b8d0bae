"""Forecast tables updated incrementally by upserting runs or refitting changed series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import HORIZON_DAYS, SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.models.seasonal_fit import Settings
from shelfcast.operators.history import sales_with_feed, deduplicate_messages
from shelfcast.operators.packed import pack
from shelfcast.operators.reports import deduplicate_forecasts
from shelfcast.plans.model_setup import Setup, StoredSetup
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.storage import checkpoint

# Broadcast up to this many changed series to filter out all other sales before the shuffle.
MAX_BROADCAST_SERIES = 2_000_000


class CurrentForecasts:
    """A table of the latest prediction for each series and day, by training date."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "store bigint, item bigint, ds date,"
            " yhat float, yhat_upper float, yhat_lower float, training_date date"
        )
        self.table = KeyedTable(spark, path, SERIES_DAY_KEYS, schema)

    def apply(self, forecasts: DataFrame, training_date: date) -> None:
        """Upsert one run's rows from ``forecasts`` where the key is new or the stored row is older.

        Runs may arrive out of order or more than once. For the newest run, the usual case, file
        statistics rule out any stored row that would take precedence. The oldest run so far can
        only insert keys, so a table backfilled newest first needs no merge on read.
        """
        training_date_col = F.col("training_date")
        stored_df = self.read()
        same_or_newer_df = stored_df.filter(training_date_col >= training_date)
        existing_df = same_or_newer_df.withColumn("training_date", F.lit(training_date))
        updates_df = deduplicate_forecasts(
            forecasts.filter(training_date_col == training_date), existing_df
        )
        insert_only = (
            not self.table.needs_merge()
            and stored_df.filter(training_date_col < training_date).isEmpty()
        )
        self.table.upsert(updates_df, insert_only)

    def read(self) -> DataFrame:
        """Return the current predictions."""
        return self.table.read()


class RefreshedForecasts:
    """Per-series ``horizon``-day forecasts, refitted only when a series has new sales."""

    def __init__(self, spark: SparkSession, path: str, horizon: int = HORIZON_DAYS):
        schema = (
            "store bigint, item bigint, ds date, yhat double, yhat_upper double,"
            " yhat_lower double, training_date date, feed_digest bigint"
        )
        self.table = KeyedTable(spark, path, SERIES_KEYS, schema)
        self._setup = StoredSetup(spark, path)
        self._horizon = horizon

    def exists(self) -> bool:
        """Return whether any forecasts have been published."""
        return self.table.exists()

    def publish(
        self,
        sales: DataFrame,
        training_date: date,
        settings: Settings | None = None,
        calendar: DataFrame | None = None,
    ) -> None:
        """Forecast every series in ``sales``. Later refreshes reuse these settings and calendar."""
        self._refit(pack(sales), training_date, self._setup.settle(settings, calendar))

    def refresh(self, sales: DataFrame, feed: DataFrame, training_date: date) -> int:
        """Refit and overwrite the series whose messages changed, and return the series count.

        ``feed`` must contain every message since the ``sales`` snapshot. Each forecast stores a
        digest of its processed messages, so repeating a refresh fits and writes nothing.
        """
        digests = (
            deduplicate_messages(feed)
            .groupBy(*SERIES_KEYS)
            .agg(F.bit_xor(F.xxhash64("message_id")).alias("feed_digest"))
        )
        stored_digests = self.table.read().select(*digests.columns).distinct()
        changed_series = checkpoint(
            digests.join(stored_digests, digests.columns, "left_anti")
        )
        changed_count = changed_series.count()
        if changed_count:
            combined_sales = sales_with_feed(sales, feed)
            if changed_count <= MAX_BROADCAST_SERIES:
                combined_sales = combined_sales.join(
                    F.broadcast(changed_series), SERIES_KEYS, "left_semi"
                )
            self._refit(
                pack(combined_sales).join(changed_series, SERIES_KEYS),
                training_date,
                self._setup.settle(),
            )
        return changed_count

    def read(self) -> DataFrame:
        """Return the current forecasts with their training dates."""
        return self.table.read().drop("feed_digest")

    def _refit(self, series: DataFrame, training_date: date, setup: Setup) -> None:
        forecasts = setup.forecast_ahead(series, self._horizon)
        self.table.upsert(forecasts.withColumn("training_date", F.lit(training_date)))
