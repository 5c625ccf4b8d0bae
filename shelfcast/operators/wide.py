"""Sales pivoted to wide format, with one column per store."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.history import complete_rows, without_nulls
from shelfcast.operators.profile import distinct_stores


def get_pivot_stores(sales: DataFrame) -> list[int]:
    """Return the store IDs in ascending order, raising if they exceed Spark's pivot limit."""
    limit = _max_pivot_values(sales.sparkSession)
    stores = distinct_stores(without_nulls(sales, "store")).take(limit + 1)
    if len(stores) > limit:
        raise ValueError(
            f"more than {limit} stores: show them in several tables, see header_pages"
        )
    return [row.store for row in stores]


def chunk_pivot_stores(
    spark: SparkSession, stores: Sequence[int]
) -> list[Sequence[int]]:
    """Split ``stores`` into chunks that fit within Spark's pivot limit."""
    limit = _max_pivot_values(spark)
    return [
        stores[start : start + limit] for start in range(0, max(len(stores), 1), limit)
    ]


def wide_history(sales: DataFrame, stores: Sequence[int] | None = None) -> DataFrame:
    """Pivot units per item and day into a column for each of ``stores`` (default: all stores)."""
    return _pivot_by_store(sales, ["item", "ds"], _resolve_pivot_stores(sales, stores))


def wide_history_without_item(
    sales: DataFrame, stores: Sequence[int] | None = None
) -> DataFrame:
    """Return ``wide_history`` with only the date and store columns, for plotting."""
    return wide_history(sales, stores).drop("item")


def wide_history_on(
    sales: DataFrame, days: Sequence[date], stores: Sequence[int] | None = None
) -> DataFrame:
    """Return ``wide_history`` for the given ``days``, ordered by day and item."""
    filtered_sales = sales.filter(F.col("date").isin(list(days)))
    return wide_history(filtered_sales, _resolve_pivot_stores(sales, stores)).orderBy(
        "ds", F.asc_nulls_last("item")
    )


def wide_history_preview(
    sales: DataFrame,
    days: Sequence[date],
    stores: Sequence[int] | None = None,
    n_rows: int = 5,
) -> DataFrame:
    """Return the first ``n_rows`` rows of ``wide_history_on``."""
    return wide_history_on(sales, days, stores).limit(n_rows)


def store_totals_wide(
    sales: DataFrame, stores: Sequence[int] | None = None
) -> DataFrame:
    """Pivot daily unit totals across all items by store, using complete rows, ordered by day."""
    complete_sales = complete_rows(sales)
    return _pivot_by_store(
        complete_sales, ["ds"], _resolve_pivot_stores(sales, stores)
    ).orderBy("ds")


def _max_pivot_values(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.pivotMaxValues"))


def _resolve_pivot_stores(
    sales: DataFrame, stores: Sequence[int] | None
) -> Sequence[int]:
    return get_pivot_stores(sales) if stores is None else stores


def _pivot_by_store(
    sales: DataFrame, keys: list[str], stores: Sequence[int]
) -> DataFrame:
    """Pivot using conditional sums, which need one shuffle where ``pivot`` needs two."""
    df = sales.withColumnRenamed("date", "ds")
    store_sums = [
        F.sum(F.when(F.col("store") == store, F.col("sales"))).alias(str(store))
        for store in stores
    ]
    return (
        df.groupBy(*keys).agg(*store_sums)
        if store_sums
        else df.select(*keys).distinct()
    )
