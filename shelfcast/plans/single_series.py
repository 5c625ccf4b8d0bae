"""Jobs that profile all sales and forecast a single store-item series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import HORIZON_DAYS, PREDICTION_COLUMNS
from shelfcast.functions.stats import error_metrics
from shelfcast.models import seasonal
from shelfcast.models.seasonal_fit import Settings
from shelfcast.operators import profile
from shelfcast.operators.history import filter_series
from shelfcast.operators.packed import pack
from shelfcast.operators.reports import close_up
from shelfcast.plans.job import Job
from shelfcast.sources.sales_files import InputFormat, read_sales

FORECAST_WINDOW_DAYS = 60


def forecast_one_series(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    store: int = 1,
    item: int = 1,
    horizon: int = HORIZON_DAYS,
    cutoff: date | None = None,
    input_format: InputFormat | None = None,
    settings: Settings = seasonal.DEFAULTS,
) -> Job:
    """Profile all sales, forecast one series and report its in-sample errors.

    Writes the year, month and weekday profiles, ``components`` and, as CSV, ``forecast``. Reports
    MAE, MSE and RMSE over the history before ``cutoff``, or the full history if it is not set.
    """
    job = Job("forecast_one_series", output_dir)
    sales = read_sales(spark, input_path, input_format)
    components = _profile_and_forecast(job, sales, store, item, horizon, settings)
    # A series has at most one row per day, so it is small enough for a single sorted file.
    sorted_df = (
        components.select("ds", "y", *PREDICTION_COLUMNS)
        .coalesce(1)
        .sortWithinPartitions("ds")
    )
    forecast = job.write_csv("forecast", sorted_df)
    eval_df = forecast if cutoff is None else forecast.filter(F.col("ds") < cutoff)
    job.report(**eval_df.agg(*error_metrics("mae", "mse", "rmse")).first().asDict())
    return job.finish()


def outlook_for_one_series(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    store: int = 1,
    item: int = 1,
    horizon: int = FORECAST_WINDOW_DAYS,
    input_format: InputFormat | None = None,
    settings: Settings = seasonal.DEFAULTS,
) -> Job:
    """Profile all sales and decompose one series' forecast into trend and seasonality.

    Writes the year, month and weekday profiles, ``components`` (the decomposed forecast) and
    ``close_up``.
    """
    job = Job("outlook_for_one_series", output_dir)
    sales = read_sales(spark, input_path, input_format)
    components = _profile_and_forecast(job, sales, store, item, horizon, settings)
    job.write("close_up", close_up(components))
    return job.finish()


def _profile_and_forecast(
    job: Job, sales: DataFrame, store: int, item: int, horizon: int, settings: Settings
) -> DataFrame:
    fitted = seasonal.fit(pack(filter_series(sales, store, item)), settings)
    daily_sales, components = job.write_together(
        sales_by_day=profile.sales_by_day(sales),
        components=seasonal.forecast(fitted, horizon),
    )
    # Only one row per day remains, so use a single partition to avoid further shuffles.
    daily_sales = daily_sales.coalesce(1)
    job.write_together(
        sales_by_year=profile.sales_by_year(daily_sales),
        sales_by_month=profile.sales_by_month(daily_sales),
        sales_by_weekday=profile.sales_by_weekday(daily_sales),
    )
    return components
