"""Serve forecast requests from saved per-series models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.columns import PREDICTION_COLUMNS, SERIES_KEYS
from shelfcast.models import seasonal
from shelfcast.models.seasonal_fit import MODEL_SCHEMA
from shelfcast.operators.skew import salted_lookup

# A model is about as large as 50 requests, so replicating it per shard of this size is cheap.
_REQUESTS_PER_SHARD = 2000


def predict_requests(
    requests: DataFrame, models: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Return one prediction row per request, for any date, using only ``models`` and ``calendar``.

    ``status`` is "invalid" if the date, store or item is null, "unknown" if the series has no
    model, and "ok" otherwise. The join is salted to spread hot series across several tasks.
    """
    has_null_key = (
        F.col("date").isNull() | F.col("store").isNull() | F.col("item").isNull()
    )
    status = (
        F.when(has_null_key, "invalid")
        .when(F.col("model").isNull(), "unknown")
        .otherwise("ok")
    )
    joined_df = salted_lookup(
        requests,
        models.select(*SERIES_KEYS, "model"),
        SERIES_KEYS,
        "request_id",
        _REQUESTS_PER_SHARD,
    )
    predictions = seasonal.predict(joined_df.withColumn("ds", F.col("date")), calendar)
    return predictions.select(
        "request_id", "date", *SERIES_KEYS, status.alias("status"), *PREDICTION_COLUMNS
    )
