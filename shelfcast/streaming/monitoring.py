"""Monitor published forecasts against actual sales from ``read_feed_stream``."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions.stats import forecast_error
from shelfcast.operators.blocks import FORTNIGHT
from shelfcast.operators.history import date_range_prefilter, deduplicate_messages
from shelfcast.operators.reports import as_of_forecasts
from shelfcast.operators.series import group_streaks, series_window
from shelfcast.operators.skew import broadcast_if_small
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.storage import cached
from shelfcast.streaming.live_table import LiveTable

_BLOCK_KEYS = [*SERIES_KEYS, "start"]
# Broadcast up to this many fortnight keys, to filter out unaffected rows before the shuffle.
_MAX_BROADCAST_BLOCKS = 2_000_000


class ForecastMonitor(LiveTable):
    """Maintains a summary per series and fortnight, updated when a message changes one of its days.

    The state store holds message ids and daily totals with no watermark, so late messages are
    included. Changed days are upserted with their as-of forecast, and the affected fortnights are
    re-aggregated. A batch therefore reads only the forecasts and stored days of those fortnights,
    however long the stream has run. The fortnight summaries are merged on read.
    """

    key = _BLOCK_KEYS

    def __init__(self, spark: SparkSession, path: str, forecasts_df: DataFrame):
        super().__init__(spark, path)
        self._forecasts = forecasts_df
        schema = (
            "store bigint, item bigint, ds date, y bigint,"
            " yhat float, yhat_upper float, yhat_lower float"
        )
        self.days = KeyedTable(spark, f"{path}/days", SERIES_DAY_KEYS, schema, day="ds")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        by_day = deduplicate_messages(stream_df).groupBy(
            *SERIES_KEYS, F.col("date").alias("ds")
        )
        return by_day.agg(F.sum("sales").alias("y"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        start = FORTNIGHT.start_of(F.col("ds"))
        # Counting the fortnights consumes the whole batch, which Spark requires to commit its
        # state, and populates the cache shared by the joins below.
        with cached(batch_df):
            blocks_df = batch_df.select(*SERIES_KEYS, start.alias("start")).distinct()
            affected_df = broadcast_if_small(blocks_df, _MAX_BROADCAST_BLOCKS)

            def filter_to_affected(df: DataFrame) -> DataFrame:
                return df.withColumn("start", start).join(
                    affected_df, _BLOCK_KEYS, "left_semi"
                )

            forecasts_df = filter_to_affected(
                self._forecasts.filter(date_range_prefilter(batch_df))
            )
            matched_df = batch_df.join(as_of_forecasts(forecasts_df), SERIES_DAY_KEYS)
            self.days.upsert(matched_df.sortWithinPartitions("ds"))
            date_filter = date_range_prefilter(
                batch_df.withColumn("ds", start), FORTNIGHT.days
            )
            self.table.upsert(
                self.summarise(filter_to_affected(self.days.read(date_filter)))
            )

    @abstractmethod
    def summarise(self, daily_df: DataFrame) -> DataFrame:
        """Aggregate the days that have a forecast to one row per series and fortnight ``start``."""


class LiveErrors(ForecastMonitor):
    """Running bias, MAE and RMSE for each series."""

    schema = (
        "store bigint, item bigint, start date, n_days bigint, last_day date,"
        " error double, absolute_error double, squared_error double"
    )

    def summarise(self, daily_df: DataFrame) -> DataFrame:
        error = forecast_error()
        return daily_df.groupBy(*_BLOCK_KEYS).agg(
            F.count("*").alias("n_days"),
            F.max("ds").alias("last_day"),
            F.sum(error).alias("error"),
            F.sum(F.abs(error)).alias("absolute_error"),
            F.sum(error * error).alias("squared_error"),
        )

    def read(self) -> DataFrame:
        n_days = F.sum("n_days")
        mae = F.sum("absolute_error") / n_days
        by_series = super().read().groupBy(*SERIES_KEYS)
        return by_series.agg(
            n_days.alias("n_days"),
            F.max("last_day").alias("last_day"),
            (F.sum("error") / n_days).alias("bias"),
            mae.alias("mae"),
            F.greatest(F.sqrt(F.sum("squared_error") / n_days), mae).alias("rmse"),
        )


class LiveAlerts(ForecastMonitor):
    """Alerts for runs of at least ``min_days`` consecutive days above or below the forecast interval.

    Each fortnight's runs are stored in one array and overwritten together, which lets a late
    message extend, merge or retract alerts.
    """

    schema = (
        "store bigint, item bigint, start date, runs array<struct<"
        "first_day: date, side: string, n_days: bigint, sales: bigint, predicted: double>>"
    )

    def __init__(
        self, spark: SparkSession, path: str, forecasts_df: DataFrame, min_days: int = 3
    ):
        super().__init__(spark, path, forecasts_df)
        self._min_days = min_days

    def summarise(self, daily_df: DataFrame) -> DataFrame:
        y = F.col("y").cast("double")
        side = F.when(y > F.col("yhat_upper"), "above").when(
            y < F.col("yhat_lower"), "below"
        )
        labelled_df = daily_df.withColumn("side", side).repartition(*_BLOCK_KEYS)
        runs_df = group_streaks(labelled_df, [*_BLOCK_KEYS, "side"], "ds").agg(
            F.min("ds").alias("first_day"),
            F.count("*").alias("n_days"),
            F.sum("y").alias("sales"),
            F.sum("yhat").alias("predicted"),
        )
        run = F.struct("first_day", "side", "n_days", "sales", "predicted")
        breach_run = F.when(F.col("side").isNotNull(), run)
        return runs_df.groupBy(*_BLOCK_KEYS).agg(
            F.collect_list(breach_run).alias("runs")
        )

    def read(self) -> DataFrame:
        # Gaps and islands: end date minus cumulative length is constant across adjacent runs.
        cum_days = F.sum("n_days").over(series_window("side").orderBy("first_day"))
        runs_df = super().read().select(*SERIES_KEYS, F.inline("runs"))
        totals = [F.sum(name).alias(name) for name in ("n_days", "sales", "predicted")]
        return (
            runs_df.withColumn(
                "streak", F.unix_date("first_day") + F.col("n_days") - cum_days
            )
            .groupBy(*SERIES_KEYS, "side", "streak")
            .agg(F.min("first_day").alias("first_day"), *totals)
            .filter(F.col("n_days") >= self._min_days)
            .select(*SERIES_KEYS, "first_day", "side", "n_days", "sales", "predicted")
        )
