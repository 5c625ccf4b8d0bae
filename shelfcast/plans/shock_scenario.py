"""Scenario planning job that simulates a repeat of a historical demand shock."""

from datetime import date

from pyspark.sql import SparkSession

from shelfcast.operators import scenarios
from shelfcast.operators.reports import cast_ds_to_date
from shelfcast.plans.job import Job
from shelfcast.sources.sales_files import InputFormat, read_sales


def plan_for_shock(
    spark: SparkSession,
    input_path: str,
    forecasts_path: str,
    output_dir: str,
    shock_start: date,
    scenario_start: date,
    weeks: int = 8,
    input_format: InputFormat | None = None,
) -> Job:
    """Measure a shock's weekly impact on each item and apply it to the latest forecast.

    Writes ``factors`` by item and week, ``scenario`` by series and week, and ``gained``, the weekly
    unit uplift per store and for the whole chain. The input forecasts are not modified.
    """
    job = Job("plan_for_shock", output_dir)
    sales = read_sales(spark, input_path, input_format)
    forecasts = cast_ds_to_date(spark.read.parquet(forecasts_path))
    factors = job.write("factors", scenarios.shock_factors(sales, shock_start, weeks))
    scenario = scenarios.apply_factors(forecasts, factors, scenario_start, weeks)
    job.write("gained", scenarios.scenario_uplift(job.write("scenario", scenario)))
    return job.finish()
