"""Jobs that ingest uploaded sales files."""

from pyspark.sql import SparkSession

from shelfcast.operators.quality import file_quality_summary
from shelfcast.plans.job import Job
from shelfcast.sources import sales_files
from shelfcast.sources.sales_files import InputFormat
from shelfcast.streaming.sources import read_upload_stream
from shelfcast.streaming.totals import LiveHistory


def ingest_sales(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    input_format: InputFormat | None = None,
) -> Job:
    """Load sales files into the typed ``sales`` table and register it as the temp view ``train``.

    Malformed rows are retained, with their invalid fields set to null.
    """
    job = Job("ingest_sales", output_dir)
    sales = job.write("sales", sales_files.read_sales(spark, input_path, input_format))
    sales.createOrReplaceTempView("train")
    return job.finish()


def validate_uploads(spark: SparkSession, input_path: str, output_dir: str) -> Job:
    """Validate sales files and split their rows into typed ``good_rows`` and a ``quarantine``.

    Also writes ``verdicts``, a per-file quality summary. Its counts come from the two written
    tables, so it is always consistent with them.
    """
    job = Job("validate_uploads", output_dir)
    lines = sales_files.read_numbered_lines(spark, input_path)
    parsed_df = sales_files.parse_lines(sales_files.drop_headers(lines))
    valid_df, rejected_df = job.write_together(
        good_rows=sales_files.valid_rows(parsed_df),
        quarantine=sales_files.rejected_lines(parsed_df),
    )
    job.write("verdicts", file_quality_summary(lines, valid_df, rejected_df))
    return job.finish()


def take_in_uploads(spark: SparkSession, input_path: str, output_dir: str) -> Job:
    """Incrementally ingest the CSV files added since the last run into a stored history.

    ``output_dir`` holds the daily ``history``, the ``quarantine`` and the list of processed files,
    so the job can be run on a schedule and stopped at any time.
    """
    job = Job("take_in_uploads", output_dir)
    live_history = LiveHistory(spark, job.output_dir)
    job.tables["history"] = live_history.catch_up(read_upload_stream(spark, input_path))
    job.tables["quarantine"] = live_history.quarantined()
    return job.finish()
