"""Jobs that fit a model for every store and item."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import HORIZON_DAYS, SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions.stats import error_metrics, forecast_error
from shelfcast.models import seasonal
from shelfcast.models.seasonal_fit import Settings
from shelfcast.operators.history import dated_rows
from shelfcast.operators.holidays import holiday_calendar
from shelfcast.operators.packed import pack
from shelfcast.operators.reports import to_published_schema, rename_to_report_columns
from shelfcast.plans.job import Job
from shelfcast.plans.model_registry import ModelRegistry
from shelfcast.sources.sales_files import InputFormat, read_holidays, read_sales
from shelfcast.sources.storage import materialise


def forecast_all_series(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    horizon: int = HORIZON_DAYS,
    training_date: date | None = None,
    input_format: InputFormat | None = None,
    settings: Settings = seasonal.DEFAULTS,
    holidays_path: str | None = None,
    save_models: bool = False,
) -> Job:
    """Forecast every series and publish the forecast table and business report.

    Writes ``forecasts`` and registers it as the temp view ``new_forecasts``. The same rows are
    written to ``report`` with business column names. Its ``observed=true`` partition holds the
    rows with actual sales and can be read independently. ``training_date`` defaults to today.

    If ``holidays_path`` is given, each holiday in that table gets its own effect. If
    ``save_models`` is set, the fitted models are saved to the ``models`` registry for serving.
    """
    job = Job("forecast_all_series", output_dir)
    sales = read_sales(spark, input_path, input_format)
    calendar = (
        holiday_calendar(read_holidays(spark, holidays_path)) if holidays_path else None
    )
    models = seasonal.fit(pack(sales, keep_unknown_days=True), settings, calendar)
    models = materialise(models) if save_models else models
    predictions = seasonal.forecast(models, horizon, calendar)
    forecasts = job.write(
        "forecasts", to_published_schema(predictions, training_date or date.today())
    )
    if save_models:
        registry = ModelRegistry(spark, f"{job.output_dir}/models")
        registry.setup.settle(settings, calendar)
        registry.save(models)
        job.report(unconverged_models=seasonal.count_unconverged(models))
    forecasts.createOrReplaceTempView("new_forecasts")
    report = rename_to_report_columns(forecasts)
    # Two filtered writes avoid the sort that a partitionBy write would require.
    report_partitions = {
        "report/observed=true": report.filter("sales IS NOT NULL"),
        "report/observed=false": report.filter("sales IS NULL"),
    }
    observed, unobserved = job.write_together(**report_partitions)
    job.tables.update(report=observed.unionByName(unobserved), report_observed=observed)
    return job.finish()


def forecast_with_run_log(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    horizon: int = HORIZON_DAYS,
    training_date: date | None = None,
    input_format: InputFormat | None = None,
    settings: Settings = seasonal.DEFAULTS,
) -> Job:
    """Forecast every series and write the ``forecasts`` and ``run_log`` tables.

    The log has one row per series, including series skipped because they have no usable days.
    """
    job = Job("forecast_with_run_log", output_dir)
    training_date = training_date or date.today()
    sales = read_sales(spark, input_path, input_format)
    predictions = seasonal.forecast(
        seasonal.fit(pack(sales, keep_unknown_days=True), settings), horizon
    )
    forecasts = job.write("forecasts", to_published_schema(predictions, training_date))
    job.write("run_log", build_run_log(sales, forecasts, horizon, training_date))
    return job.finish()


def evaluate_all_series(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    cutoff: date | None = None,
    training_date: date | None = None,
    input_format: InputFormat | None = None,
    settings: Settings = seasonal.DEFAULTS,
) -> Job:
    """Fit every series and evaluate its in-sample error on the days before ``cutoff``.

    Writes ``daily_errors`` and the ``metrics`` computed from them. Without a cutoff, all days are
    evaluated. ``training_date`` defaults to today.
    """
    job = Job("evaluate_all_series", output_dir)
    series = pack(read_sales(spark, input_path, input_format))
    predictions = seasonal.forecast(seasonal.fit(series, settings), horizon=0)
    eval_rows = (
        predictions if cutoff is None else predictions.filter(F.col("ds") < cutoff)
    )
    errors = job.write(
        "daily_errors",
        eval_rows.select(
            *SERIES_DAY_KEYS, "y", "yhat", forecast_error().alias("error")
        ),
    )
    metrics = errors.groupBy(*SERIES_KEYS).agg(
        F.lit(training_date or date.today()).alias("training_date"),
        F.count("*").alias("n_days"),
        F.var_pop("y").alias("y_variance"),
        *error_metrics("mae", "mse", "rmse"),
    )
    job.write("metrics", metrics)
    return job.finish()


def build_run_log(
    sales: DataFrame, forecasts: DataFrame, horizon: int, training_date: date
) -> DataFrame:
    """Summarize each series' input data, forecast status and in-sample error."""
    input_stats = (
        dated_rows(sales)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
        )
    )
    forecast_stats = forecasts.groupBy(*SERIES_KEYS).agg(
        F.count("y").alias("n_days"),
        F.count("*").alias("n_forecast_rows"),
        *error_metrics("rmse"),
    )
    has_forecast = F.col("n_days") > 0
    return (
        input_stats.join(forecast_stats, SERIES_KEYS, "left")
        .fillna(0, ["n_days", "n_forecast_rows"])
        .select(
            *SERIES_KEYS,
            F.lit(training_date).alias("training_date"),
            F.when(has_forecast, "forecast").otherwise("skipped").alias("status"),
            "n_rows",
            "n_days",
            "first_day",
            "last_day",
            F.when(has_forecast, horizon).otherwise(0).alias("horizon"),
            "n_forecast_rows",
            F.col("rmse").alias("sigma"),
        )
    )
