"""Exploratory analysis job covering all stores and items."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEYS
from shelfcast.operators import profile, wide
from shelfcast.operators.history import as_sales, daily_history
from shelfcast.plans.job import Job
from shelfcast.sources.sales_files import InputFormat, read_sales
from shelfcast.sources.storage import materialise


def explore_stores_and_items(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    stores: Sequence[int] | None = None,
    input_format: InputFormat | None = None,
) -> Job:
    """Build rankings, a daily history, summary statistics and store pivots from raw sales.

    ``stores`` selects the pivot columns of the wide tables and defaults to all stores. Stores
    beyond Spark's pivot limit go into additional tables suffixed ``_2``, ``_3`` and so on. The
    input is read once: every other table is derived from the written ``daily_history``.
    """
    job = Job("explore_stores_and_items", output_dir)
    history = job.write(
        "daily_history", daily_history(read_sales(spark, input_path, input_format))
    )
    sales = as_sales(history)
    totals = materialise(sales.groupBy(*SERIES_KEYS).agg(F.sum("sales").alias("sales")))
    all_stores = [row.store for row in profile.distinct_stores(totals).collect()]
    pivot_stores = (
        [store for store in all_stores if store is not None]
        if stores is None
        else list(stores)
    )
    tables = {
        "history_summary": lambda: profile.describe(history),
        "stores": profile.distinct_stores(totals),
        "distinct_items": profile.distinct_items(totals),
        "top_store_items": profile.top_store_items(totals),
    }
    for chunk_number, store_chunk in enumerate(
        wide.chunk_pivot_stores(spark, pivot_stores), 1
    ):
        suffix = f"_{chunk_number}" if chunk_number > 1 else ""
        tables[f"wide_history{suffix}"] = wide.wide_history(sales, store_chunk)
        tables[f"store_totals_wide{suffix}"] = wide.store_totals_wide(
            sales, store_chunk
        )
    job.write_together(**tables)
    for name in [name for name in tables if name.startswith("wide_history")]:
        job.write(
            name.replace("history", "history_without_item"),
            job.tables[name].drop("item"),
        )
    job.report(
        distinct_stores=all_stores,
        distinct_items=job.tables["distinct_items"].first()[0],
        stores_shown=pivot_stores,
    )
    return job.finish()
