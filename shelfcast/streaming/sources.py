"""Streaming sources for sales data."""

import posixpath
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.history import complete_rows
from shelfcast.sources.sales_files import read_data_lines
from shelfcast.sources.storage import AtomicFolder
from shelfcast.sources.tables import SCHEMAS


def to_glob_pattern(path: str) -> str:
    """Convert ``path`` to a glob, the only way to point a file stream at a single file."""
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, "{%s}" % re.sub(r"([,{}])", r"\\\1", name))


def read_feed_stream(spark: SparkSession, path: str, **options: str | int) -> DataFrame:
    """Stream the complete feed messages from a Parquet file or directory. Duplicates may remain.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits the batch size.
    """
    reader = spark.readStream.schema(SCHEMAS["sales_feed"]).options(**options)
    # Partition discovery only works with a plain directory path, not a glob.
    is_partitioned = AtomicFolder(spark, path).has("*=*")
    feed_df = complete_rows(
        reader.parquet(path if is_partitioned else to_glob_pattern(path))
    )
    return feed_df.mapInArrow(_deduplicate_within_batches, feed_df.schema)


def read_upload_stream(
    spark: SparkSession, upload_dir: str, **options: str | int
) -> DataFrame:
    """Stream ``file_name, line`` from CSV files with headers under ``upload_dir``, recursively.

    Files must be fully written when they appear. Spark reads each once, regardless of its age.
    """
    reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)
    return read_data_lines(reader.options(**options), upload_dir)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``message_id``.

    Spark deduplicates a stream only after the shuffle, so without this step all duplicates of a
    frequently redelivered message would go to one task and cause skew.
    """
    for batch in batches:
        _, first_indices = np.unique(batch["message_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)
