"""Filter rows of Parquet files by locator, without shuffling those rows.

A locator is a row's file path and row index. Locators are packed into bitmaps, one bit per row,
which filter rows during the scan. Files are split across as many passes as needed to bound the
size of each bitmap broadcast, and every file is read in exactly one pass.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.storage import materialise, parquet_source_path, new_scratch_path

LOCATOR = "struct<file string, position bigint>"

# Number of rows covered by one 4 KB Spark bitmap.
_ROWS_PER_BITMAP = 32_768
# A pass broadcasts about 64 MB at most, which covers up to half a billion rows.
_BITMAPS_PER_PASS = 16_384


def locator(df: DataFrame) -> Column:
    """Return the ``locator`` column for a batch or streaming DataFrame read directly from Parquet."""
    metadata = df.metadataColumn("_metadata")
    location = F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("position")
    )
    return location.alias("locator")


def attach_locators(df: DataFrame) -> tuple[str, DataFrame]:
    """Return the Parquet path backing ``df`` and a DataFrame of each ``row`` with its ``locator``.

    Rows read directly from Parquet are used in place. Other inputs are first written to shared
    scratch storage.
    """
    spark = df.sparkSession
    source = parquet_source_path(df)
    if source is None:
        df.write.parquet(source := f"{new_scratch_path(spark, 'located')}/documents")
    stored = spark.read.schema(df.schema).parquet(source)
    return source, stored.select(F.struct("*").alias("row"), locator(stored))


def filter_by_locators(df: DataFrame, locators: DataFrame) -> DataFrame:
    """Return each row whose ``locator`` is in ``locators``, exactly once.

    Other columns of ``locators`` are added as flags, true if any entry for that row has them set.
    """
    return _filter_scan(df, locators, keep_listed=True)


def exclude_by_locators(df: DataFrame, locators: DataFrame) -> DataFrame:
    """Return the rows whose ``locator`` is not in ``locators``."""
    return _filter_scan(df, locators.select("locator"), keep_listed=False)


def _filter_scan(df: DataFrame, locators: DataFrame, keep_listed: bool) -> DataFrame:
    flags = [name for name in locators.columns if name != "locator"]
    bitmaps = materialise(_build_bitmaps(locators, flags))
    n_passes = -(-bitmaps.count() * (1 + len(flags)) // _BITMAPS_PER_PASS)

    def apply_bitmaps(pass_df: DataFrame, pass_bitmaps: DataFrame) -> DataFrame:
        return (
            pass_df.withColumn("page", _page_key())
            .join(F.broadcast(pass_bitmaps), "page", "left")
            .filter(_is_bit_set("listed") == keep_listed)
            .select(*df.columns, *(_is_bit_set(flag).alias(flag) for flag in flags))
        )

    def select_pass(table: DataFrame, file_column: str, pass_idx: int) -> DataFrame:
        # Spark pushes path predicates down to the file listing, so other files are never opened.
        return table.filter(
            F.pmod(F.xxhash64(file_column), F.lit(n_passes)) == pass_idx
        )

    if n_passes <= 1:
        return apply_bitmaps(df, bitmaps)
    # Materialise each pass before starting the next, so only one broadcast is needed at a time.
    passes = (
        materialise(
            apply_bitmaps(
                select_pass(df, "locator.file", i), select_pass(bitmaps, "page.file", i)
            )
        )
        for i in range(n_passes)
    )
    return reduce(lambda acc, pass_df: acc.union(pass_df), passes)


def _build_bitmaps(locators: DataFrame, flags: list[str]) -> DataFrame:
    """Build a bitmap of ``listed`` rows, plus one bitmap per flag, for each ``page`` of a file."""
    conditions = {"listed": F.lit(True)} | {flag: F.col(flag) for flag in flags}
    bitmaps = (
        F.bitmap_construct_agg(F.when(is_set, _bit_offset())).alias(name)
        for name, is_set in conditions.items()
    )
    # Repartition first, or every task would shuffle a full bitmap for each page it touches.
    return (
        locators.withColumn("page", _page_key())
        .repartition("page")
        .groupBy("page")
        .agg(*bitmaps)
    )


def _page_key() -> Column:
    start = F.col("locator.position") - _bit_offset()
    return F.struct(F.col("locator.file").alias("file"), start.alias("start"))


def _bit_offset() -> Column:
    return F.col("locator.position") % _ROWS_PER_BITMAP


def _is_bit_set(bitmap: str) -> Column:
    bit = _bit_offset().cast("int")
    byte = F.conv(F.hex(F.substr(bitmap, F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10)
    return F.getbit(byte.cast("int"), bit % 8).eqNullSafe(1)
