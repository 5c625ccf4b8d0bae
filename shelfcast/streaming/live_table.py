"""Base class for streaming jobs that incrementally update a stored table."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.session import STATE_ON_DISK, configured, is_local
from shelfcast.sources.keyed_table import KeyedTable


class LiveTable(ABC):
    """A table updated by every micro-batch, stored under ``path`` with its streaming checkpoint.

    On restart, Spark replays the uncommitted batch. Batch writes are idempotent, so no data is
    lost or double-counted.
    """

    key: list[str]
    schema: str

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        date_col = "ds" if "ds" in self.key else None
        self.table = KeyedTable(spark, f"{path}/table", self.key, self.schema, date_col)

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint; ``trigger`` is passed to Spark.

        On a cluster, the query uses the RocksDB state store regardless of the session config.
        """
        spark = stream_df.sparkSession
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self.store)
        )
        with configured(spark, {} if is_local(spark) else STATE_ON_DISK):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query and return the table."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        return self.table.read()

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations; each output batch is passed to ``store``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the table."""
