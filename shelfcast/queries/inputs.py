"""Input tables in a data directory, and the derived views that queries use."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.history import sales_with_feed
from shelfcast.operators.holidays import holiday_calendar
from shelfcast.operators.packed import pack
from shelfcast.operators.reports import cast_ds_to_date
from shelfcast.operators.series import series_days
from shelfcast.sources.sales_files import read_sales
from shelfcast.sources.storage import AtomicFolder, new_scratch_path
from shelfcast.sources.tables import read_table, table_path

# Defaults for the named queries: a ten-store chain with sales history through the end of 2017.
STORES = tuple(range(1, 11))
HISTORY_END = date(2018, 1, 1)
HOLDOUT_START = date(2017, 10, 3)


@dataclass(frozen=True)
class Inputs:
    """Lazy views of the tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    @property
    def sales_path(self) -> str:
        """The table ``daily_sales.parquet``, or else the headed CSV ``daily_sales.csv``."""
        folder = AtomicFolder(self.spark, self.data_dir)
        if not folder.has("daily_sales.parquet") and folder.has("daily_sales.csv"):
            return folder.child("daily_sales.csv")
        return table_path(self.data_dir, "daily_sales")

    @property
    def sales(self) -> DataFrame:
        """The raw sales rows."""
        return read_sales(self.spark, self.sales_path)

    @property
    def history(self) -> DataFrame:
        """Daily totals of the sales rows without nulls, partitioned by series."""
        return series_days(self.sales)

    @property
    def series(self) -> DataFrame:
        """The daily history, packed into one row per series."""
        return pack(self.sales)

    @property
    def feed(self) -> DataFrame:
        """The sales feed messages, including redelivered duplicates."""
        return read_table(self.spark, self.data_dir, "sales_feed")

    @property
    def sales_with_feed(self) -> DataFrame:
        """The union of the sales rows and the feed messages."""
        return sales_with_feed(self.sales, self.feed)

    @property
    def archive(self) -> DataFrame:
        """The archived forecast runs, including duplicates."""
        return read_table(self.spark, self.data_dir, "forecast_archive")

    @property
    def forecasts(self) -> DataFrame:
        """The archived predictions by run, series and date, including duplicates."""
        return cast_ds_to_date(self.archive)

    @property
    def requests(self) -> DataFrame:
        """The forecast requests to score with saved models."""
        return read_table(self.spark, self.data_dir, "forecast_requests")

    @property
    def calendar(self) -> DataFrame:
        """The dates within each holiday's window."""
        return holiday_calendar(read_table(self.spark, self.data_dir, "holidays"))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path in shared scratch storage."""
    return output_dir or new_scratch_path(spark, "output")


HISTORY_SQL = """
history AS (
    SELECT store, item, date AS ds, sum(sales)::BIGINT AS y
    FROM daily_sales WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)"""

MESSAGES_SQL = """
messages AS (SELECT DISTINCT * FROM sales_feed WHERE COLUMNS(*) IS NOT NULL)"""

ACTUALS_SQL = f"""{MESSAGES_SQL},
actuals AS (
    SELECT store, item, date AS ds, sum(sales)::BIGINT AS y
    FROM (FROM daily_sales UNION ALL SELECT date, store, item, sales FROM messages)
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)"""

FORECASTS_SQL = """
forecasts AS (SELECT DISTINCT * REPLACE (ds::DATE AS ds) FROM forecast_archive)"""

HOLIDAY_DAYS_SQL = """
holiday_days AS (
    SELECT DISTINCT lower(trim(holiday, ' ')) AS holiday, ds + shift::INT AS ds
    FROM holidays,
        unnest(generate_series(coalesce(lower_window, 0), coalesce(upper_window, 0))) AS s(shift)
    WHERE holiday IS NOT NULL AND ds IS NOT NULL
)"""

PARSED_LINES_SQL = r"""
cells AS (
    SELECT file_name, list_transform(
        regexp_extract_all(line || ',', '((?:"[^"]*"|[^,])*),', 1),
        lambda cell: if(cell LIKE '"%"', cell[2:-2], cell)
    ) AS c
    FROM sales_csv_lines WHERE line_no <> 1 AND trim(line, ' ') <> ''
),
parsed AS (
    SELECT file_name,
        if(regexp_full_match(c[1], '\d{4}-\d{2}-\d{2}'), try_cast(c[1] AS DATE), NULL) AS date,
        if(regexp_full_match(c[2], '[+-]?\d+'), try_cast(c[2] AS BIGINT), NULL) AS store,
        if(regexp_full_match(c[3], '[+-]?\d+'), try_cast(c[3] AS BIGINT), NULL) AS item,
        if(regexp_full_match(c[4], '[+-]?\d+'), try_cast(c[4] AS INT), NULL) AS sales
    FROM cells
)"""

STORE_COLUMNS_SQL = ", ".join(
    f'(sum(sales) FILTER (store = {store}))::BIGINT AS "{store}"' for store in STORES
)
