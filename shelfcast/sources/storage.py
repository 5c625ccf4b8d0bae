"""Shared storage utilities: scratch directories, lineage truncation and non-overwriting writes."""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.session import is_local

CSV_OPTIONS = {"header": "true", "dateFormat": "yyyy-MM-dd"}


def scratch_root(spark: SparkSession) -> str:
    """The folder, visible to every executor, that ``spark.checkpoint.dir`` names.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in shared scratch storage."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    root = scratch_root(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return rows.checkpoint()


def materialise(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing Parquet to shared scratch storage and reading it back.

    Unlike ``checkpoint``, this runs the last stage of ``rows`` only once, and readers keep column
    pruning and size estimates. Partitioning is not preserved.
    """
    return save_parquet(rows, new_scratch_path(rows.sparkSession, "table"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is kept to recompute lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def save_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. Fails if ``path`` already exists."""
    rows.write.parquet(path, mode="errorifexists", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def parquet_source_path(rows: DataFrame) -> str | None:
    """Return the source path if ``rows`` is a plain, full scan of one Parquet path, else None."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    if not _is_parquet_table(plan):
        return None
    path = literal_path(plan.relation().location().rootPaths().head().toString())
    full_scan_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return path if set(full_scan_df.inputFiles()) == set(rows.inputFiles()) else None


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables from plan statistics, skipping unknown sizes."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sizes = (int(source.stats().sizeInBytes()) for source in _plan_leaves(rows))
    return sum(size for size in sizes if size < default_size)


def count_source_rows(rows: DataFrame) -> int:
    """Return the total row count of the Parquet source tables of ``rows``.

    Spark gets the counts from the file footers, without reading a column or computing ``rows``.
    """
    to_dataframe = rows.sparkSession._jsparkSession.baseRelationToDataFrame
    parquet_sources = filter(_is_parquet_table, _plan_leaves(rows))
    return sum(to_dataframe(source.relation()).count() for source in parquet_sources)


def _plan_leaves(rows: DataFrame) -> list[JavaObject]:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _is_parquet_table(plan: JavaObject) -> bool:
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def save_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as CSV with headers and read them back. Fails if ``path`` already exists."""
    rows.write.options(**CSV_OPTIONS).csv(path, mode="errorifexists")
    reader = rows.sparkSession.read.schema(rows.schema).options(**CSV_OPTIONS)
    return reader.csv(path, mode="FAILFAST")


class AtomicFolder:
    """A directory whose subdirectories are published atomically and never overwritten.

    Data is written to a hidden staging path and then renamed, so the file system must support
    atomic directory renames, which streaming checkpoints also require.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def child(self, name: str) -> str:
        """Return the path of the entry ``name``."""
        return posixpath.join(self.path, name)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        directory = self._hadoop_path(self.path)
        if not self._file_system.exists(directory):
            return []
        entries = (
            status.getPath().getName()
            for status in self._file_system.listStatus(directory)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def has(self, pattern: str) -> bool:
        """Return whether any entry matches the glob ``pattern``."""
        return bool(
            self._file_system.globStatus(self._hadoop_path(self.child(pattern)))
        )

    def staging_path(self) -> str:
        """Return a unique staging path inside the directory, hidden from Spark readers."""
        return self.child(f"_staging/{uuid.uuid4().hex}")

    def publish(self, staged_path: str, name: str) -> None:
        """Atomically rename the fully written data at ``staged_path`` to ``name``."""
        target = self._hadoop_path(self.child(name))
        if self._file_system.exists(target):
            raise FileExistsError(self.child(name))
        if not self._file_system.rename(self._hadoop_path(staged_path), target):
            raise OSError(f"could not rename {staged_path} to {self.child(name)}")

    def add(self, name: str, rows: DataFrame, partition_by: str | None = None) -> None:
        """Write ``rows`` as Parquet to the new subdirectory ``name``."""
        staged_path = self.staging_path()
        rows.write.parquet(staged_path, partitionBy=partition_by)
        self.publish(staged_path, name)
