"""A forecast run over all series that can be interrupted and resumed at any point."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    HORIZON_DAYS,
    PREDICTION_COLUMNS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
)
from shelfcast.models.seasonal_fit import Settings
from shelfcast.operators.packed import PACKED_SCHEMA
from shelfcast.plans.model_setup import Setup, StoredSetup
from shelfcast.sources.storage import AtomicFolder, empty_dataframe

_OUTPUT_SCHEMA = (
    "store bigint, item bigint, ds date, yhat double, yhat_upper double, yhat_lower double,"
    " training_date date, attempt int"
)


class ResumableRun:
    """A forecast run persisted under ``path`` and processed in chunks of series.

    The first attempt snapshots the input, hash-partitioned into chunks by series key, so later
    attempts see the same sales even if new ones have arrived. Each chunk's forecasts are committed
    atomically, and a committed chunk is never refitted. A different training date or horizon
    starts a separate run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        training_date: date,
        horizon: int = HORIZON_DAYS,
        chunks: int = 16,
    ):
        self._spark = spark
        self._root = AtomicFolder(spark, f"{path}/{training_date}_{horizon}_days")
        self._input = AtomicFolder(spark, self._root.child("input"))
        self._forecasts = AtomicFolder(spark, self._root.child("forecasts"))
        self._training_date = training_date
        self._horizon = horizon
        self._chunks = chunks

    def attempt(
        self,
        series: DataFrame,
        max_chunks: int | None = None,
        settings: Settings | None = None,
        calendar: DataFrame | None = None,
    ) -> bool:
        """Forecast pending chunks, up to ``max_chunks``, and return whether the run is complete.

        Later attempts reuse the first attempt's settings and calendar and reject different ones.
        """
        setup = StoredSetup(self._spark, self._root.path).settle(settings, calendar)
        if not self._root.has("input"):
            chunk_id = F.pmod(F.xxhash64(*SERIES_KEYS), F.lit(self._chunks))
            self._root.add(
                "input", series.withColumn("chunk", chunk_id), partition_by="chunk"
            )
        completed = self._forecasts.names()
        pending = [
            chunk_name
            for chunk_name in self._input.names()
            if chunk_name not in completed
        ]
        attempt_number = 1
        if completed and pending:
            attempt_number += (
                self.published().agg(F.coalesce(F.max("attempt"), F.lit(0))).first()[0]
            )
        for chunk_name in pending[:max_chunks]:
            self._forecasts.add(
                chunk_name, self._forecast_chunk(chunk_name, attempt_number, setup)
            )
        return max_chunks is None or len(pending) <= max_chunks

    def published(self) -> DataFrame:
        """Return the committed forecasts, each tagged with the ``attempt`` that wrote it."""
        if not self._forecasts.names():
            return empty_dataframe(self._spark, _OUTPUT_SCHEMA)
        return (
            self._spark.read.schema(_OUTPUT_SCHEMA)
            .parquet(self._forecasts.path)
            .drop("chunk")
        )

    def _forecast_chunk(
        self, chunk_name: str, attempt_number: int, setup: Setup
    ) -> DataFrame:
        series = self._spark.read.schema(PACKED_SCHEMA).parquet(
            self._input.child(chunk_name)
        )
        return setup.forecast_ahead(series, self._horizon).select(
            *SERIES_DAY_KEYS,
            *PREDICTION_COLUMNS,
            F.lit(self._training_date).alias("training_date"),
            F.lit(attempt_number).alias("attempt"),
        )
