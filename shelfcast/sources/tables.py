"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

SALES_SCHEMA = "date date, store bigint, item bigint, sales int"

SCHEMAS = {
    "daily_sales": SALES_SCHEMA,
    "sales_feed": f"message_id bigint, sent_at timestamp_ntz, {SALES_SCHEMA}",
    "sales_csv_lines": "line_id bigint, file_name string, line_no int, line string",
    "forecast_archive": (
        "ds timestamp_ntz, store bigint, item bigint,"
        " yhat float, yhat_upper float, yhat_lower float, training_date date"
    ),
    "forecast_requests": "request_id bigint, date date, store bigint, item bigint",
    "holidays": "holiday string, ds date, lower_window int, upper_window int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, either a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
