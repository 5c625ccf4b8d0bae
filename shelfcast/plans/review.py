"""Pre-production review job for a dataset and its model settings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import HORIZON_DAYS, SERIES_KEYS
from shelfcast.functions.stats import forecast_error
from shelfcast.models import seasonal, validation
from shelfcast.models.seasonal_fit import Settings
from shelfcast.operators import quality
from shelfcast.operators.packed import (
    count_days,
    days_between,
    pack,
    repartition_series,
    truncate_history,
)
from shelfcast.plans.job import Job
from shelfcast.sources.sales_files import InputFormat, read_sales
from shelfcast.sources.storage import materialise


def review_models(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    cutoff: date,
    test_days: int = HORIZON_DAYS,
    input_format: InputFormat | None = None,
    settings: Settings = seasonal.DEFAULTS,
) -> Job:
    """Check each series' data quality and compare tuned and given settings on a holdout set.

    Writes each series' ``coverage`` and ``outliers``. A series is evaluated if it has sales in the
    ``test_days`` days from ``cutoff`` and at least two years plus ``test_days`` days of earlier
    history. Tuning uses only that history and writes ``candidate_scores`` and ``chosen_settings``.
    Also writes the holdout ``predictions`` of both fits and a ``review`` with one row per series.
    Reports how many series were evaluated and how many had a lower MAE after tuning.
    """
    job = Job("review_models", output_dir)
    sales = materialise(read_sales(spark, input_path, input_format))
    holdout = days_between(cutoff, cutoff + timedelta(test_days - 1))
    series = materialise(
        truncate_history(pack(sales).withColumn("test", holdout), cutoff)
    )
    has_enough_history = F.col("n_days") >= validation.TWO_YEARS + test_days
    eligible_series = repartition_series(
        series.filter(has_enough_history & (F.size("test") > 0))
    )
    candidate_predictions = validation.candidate_predictions(
        eligible_series, test_days, settings=settings
    )
    *_, scores = job.write_together(
        coverage=quality.series_coverage(sales),
        outliers=quality.demand_outliers(sales),
        candidate_scores=validation.score_candidates(candidate_predictions),
    )
    best_settings = job.write(
        "chosen_settings", validation.select_best_candidates(scores)
    )
    predictions = validation.compare_given_and_tuned(
        eligible_series, best_settings, settings
    )
    review = job.write(
        "review",
        _build_review(series, best_settings, job.write("predictions", predictions)),
    )
    count_exprs = (
        "count(given_mae) AS tested_series",
        "count_if(tuned_mae < given_mae) AS tuning_won",
    )
    job.report(**review.selectExpr(*count_exprs).first().asDict())
    return job.finish()


def _build_review(
    series: DataFrame, best_settings: DataFrame, predictions: DataFrame
) -> DataFrame:
    errors = predictions.groupBy(*SERIES_KEYS).agg(
        *(
            F.avg(F.when(F.col("fit") == fit, F.abs(forecast_error()))).alias(
                f"{fit}_mae"
            )
            for fit in ("given", "tuned")
        ),
        F.avg(F.abs(F.col("y") - F.col("train_mean"))).alias("mean_mae"),
    )
    split_sizes = series.select(
        *SERIES_KEYS,
        F.col("n_days").alias("n_train"),
        count_days("test").cast("long").alias("n_test"),
    )
    return split_sizes.join(best_settings, SERIES_KEYS, "left").join(
        errors, SERIES_KEYS, "left"
    )
