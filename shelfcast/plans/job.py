"""Shared job logic: write tables to an output directory and report metrics and elapsed time."""

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.storage import save_csv, save_parquet

log = logging.getLogger("shelfcast")

_MAX_CONCURRENT_WRITES = 8


class Job:
    """A single job run, with its written outputs in ``tables`` and its metrics in ``figures``.

    Each table is a subdirectory of ``output_dir``. Writing fails if that subdirectory exists.
    """

    def __init__(self, name: str, output_dir: str):
        self.name = name
        self.output_dir = output_dir.rstrip("/")
        self.tables: dict[str, DataFrame] = {}
        self.figures: dict[str, object] = {}
        self._started = time.perf_counter()

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps do not recompute it."""
        self.tables[name] = save_parquet(df, f"{self.output_dir}/{name}", partition_by)
        return self.tables[name]

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as CSV files with a header row and read it back."""
        self.tables[name] = save_csv(df, f"{self.output_dir}/{name}")
        return self.tables[name]

    def write_together(
        self, **tables: DataFrame | Callable[[], DataFrame]
    ) -> list[DataFrame]:
        """Write independent Parquet tables concurrently, so small writes share the cluster.

        Prefer passing a callable if building the DataFrame triggers Spark jobs of its own.
        """

        def write_table(
            name: str, table: DataFrame | Callable[[], DataFrame]
        ) -> DataFrame:
            return self.write(name, table if isinstance(table, DataFrame) else table())

        with ThreadPoolExecutor(min(len(tables), _MAX_CONCURRENT_WRITES)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(SparkSession.active())(write_table),
                    name,
                    table,
                )
                for name, table in tables.items()
            ]
            return [future.result() for future in futures]

    def report(self, **metrics: object) -> None:
        """Record and log metrics."""
        self.figures.update(metrics)
        for name, value in metrics.items():
            log.info("%s: %s = %s", self.name, name, value)

    def finish(self) -> "Job":
        """Report the elapsed time and return the job."""
        self.report(elapsed_seconds=time.perf_counter() - self._started)
        return self
