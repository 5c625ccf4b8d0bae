"""Helpers to create, configure and inspect a Spark session. The library works with any session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Sales compress to about two bytes a row, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Each shuffled row expands to two weeks of data, so even a small partition is worth a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}
# RocksDB state store for streams that never evict state, which can outgrow executor memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def get_session(app_name: str, settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session; ``settings`` and ``spark-submit`` override recommended settings."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    spark = builder.config(map=settings or {}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the block keep the overrides."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executor processes."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
