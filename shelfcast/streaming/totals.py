"""Live sales totals from uploaded files and from the message feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_DAY_KEYS
from shelfcast.functions.dates import ntz_to_utc_timestamp
from shelfcast.operators.history import date_range_prefilter, deduplicate_messages
from shelfcast.sources import sales_files
from shelfcast.sources.storage import AtomicFolder, cached, empty_dataframe
from shelfcast.streaming.live_table import LiveTable


class LiveHistory(LiveTable):
    """Daily sales history from ``read_upload_stream``; incomplete lines are ``quarantined``.

    The stored table is the only state, so arbitrarily late data is accepted. Each row records the
    id of the last batch applied to it, so that replayed batches can be skipped.
    """

    key = SERIES_DAY_KEYS
    schema = (
        "store bigint, item bigint, ds date, y bigint, n_rows bigint, batch_id bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._spark = spark
        self._quarantine = AtomicFolder(spark, f"{path}/quarantine")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return sales_files.drop_valid_raw_text(sales_files.parse_lines(stream_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if not self._quarantine.has(partition := f"batch={batch_id}"):
                self._quarantine.add(partition, sales_files.rejected_lines(batch_df))
            self._add(
                sales_files.valid_rows(batch_df).withColumnRenamed("date", "ds"),
                batch_id,
            )

    def read(self) -> DataFrame:
        return super().read().drop("batch_id")

    def quarantined(self) -> DataFrame:
        """Return all quarantined lines with their file name, invalid cells and batch id."""
        schema = "file_name string, line string, bad_cells array<string>, batch bigint"
        if not self._quarantine.has("batch=*"):
            return empty_dataframe(self._spark, schema)
        return self._spark.read.schema(schema).parquet(self._quarantine.path)

    def _add(self, sales_df: DataFrame, batch_id: int) -> None:
        delta_df = sales_df.groupBy(*SERIES_DAY_KEYS).agg(
            F.sum("sales").alias("new_y"), F.count("*").alias("new_rows")
        )
        self.table.upsert(
            delta_df.join(
                self.table.read(date_range_prefilter(sales_df)), SERIES_DAY_KEYS, "left"
            )
            .fillna({"y": 0, "n_rows": 0, "batch_id": -1})
            .filter(F.col("batch_id") < batch_id)
            .withColumns(
                {
                    "y": F.col("y") + F.col("new_y"),
                    "n_rows": F.col("n_rows") + F.col("new_rows"),
                    "batch_id": F.lit(batch_id),
                }
            )
        )


class LiveStoreTotals(LiveTable):
    """Daily totals and late-arrival metrics per store, from ``read_feed_stream``.

    A message is late if it was sent more than one calendar day after its date. There is no
    watermark: each message is counted exactly once, however late it or its duplicates arrive.
    """

    key = ["store", "ds"]
    schema = (
        "store bigint, ds date, sales bigint, n_messages bigint,"
        " n_late bigint, late_sales bigint, last_sent_at timestamp_ltz"
    )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        is_late = F.datediff(F.col("sent_at").cast("date"), "date") > 1
        return (
            deduplicate_messages(stream_df)
            .groupBy("store", F.col("date").alias("ds"))
            .agg(
                F.sum("sales").alias("sales"),
                F.count("*").alias("n_messages"),
                F.count_if(is_late).alias("n_late"),
                F.sum(F.when(is_late, F.col("sales")).otherwise(0)).alias("late_sales"),
                ntz_to_utc_timestamp(F.max("sent_at")).alias("last_sent_at"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)
