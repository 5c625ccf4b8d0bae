"""Table maintenance queries. Rerunning with the same ``output_dir`` resumes from stored state."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models import seasonal
from shelfcast.models.seasonal_fit import Settings
from shelfcast.operators.reports import summarize_published_runs
from shelfcast.plans.model_registry import ModelRegistry
from shelfcast.plans.resumable_run import ResumableRun
from shelfcast.plans.stored_forecasts import CurrentForecasts, RefreshedForecasts
from shelfcast.plans.stored_history import StoredHistory
from shelfcast.queries.inputs import (
    FORECASTS_SQL,
    HISTORY_END,
    HISTORY_SQL,
    MESSAGES_SQL,
    Inputs,
    resolve_output_dir,
)
from shelfcast.sources.published_runs import (
    PublishedRuns,
    RunExistsError,
    training_dates,
)
from shelfcast.sources.tables import SCHEMAS

log = logging.getLogger("shelfcast")


def publish_forecast_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each archived run, verify that republishing is rejected, and summarize the runs."""
    archive = Inputs(spark, data_dir).archive.distinct()
    runs = PublishedRuns(spark, f"{resolve_output_dir(spark, output_dir)}/runs")
    runs.publish(archive.filter(~F.col("training_date").isin(runs.dates())))
    for latest_date in runs.dates()[-1:]:
        try:
            runs.publish(spark.read.parquet(runs.path_of(latest_date)))
        except RunExistsError as exc:
            log.info("a repeat was refused, as it should be: %s", exc)
        else:
            raise RuntimeError(
                f"the published run of {latest_date} was not protected from a repeat"
            )
    return summarize_published_runs(runs.read(SCHEMAS["forecast_archive"]))


PUBLISH_FORECAST_RUNS_SQL = f"""
WITH {FORECASTS_SQL}
SELECT training_date, store, count(*) AS n_rows, count(DISTINCT item) AS n_items,
    min(ds) AS first_ds, max(ds) AS last_ds, sum(yhat::DOUBLE) AS total_yhat
FROM forecasts GROUP BY ALL
"""


def upsert_current_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the archived runs into the current forecasts table, one run at a time.

    Runs are applied newest first to avoid writing rows that would be overwritten. Order only
    affects the result for rows with a null key column; if any exist, runs are applied oldest first.
    """
    forecasts = Inputs(spark, data_dir).forecasts
    current = CurrentForecasts(
        spark, f"{resolve_output_dir(spark, output_dir)}/current_forecasts"
    )
    no_null_keys = forecasts.filter(
        "store IS NULL OR item IS NULL OR ds IS NULL"
    ).isEmpty()
    for training_date in sorted(training_dates(forecasts), reverse=no_null_keys):
        current.apply(forecasts, training_date)
    return current.read()


UPSERT_CURRENT_FORECASTS_SQL = f"""
WITH {FORECASTS_SQL}
SELECT store, item, ds, yhat, yhat_upper, yhat_lower, training_date FROM forecasts
QUALIFY training_date = max(training_date) OVER (PARTITION BY store, item, ds)
"""


def merge_feed_into_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the daily history and merge the feed's new days, late rows and adjustments into it."""
    inputs = Inputs(spark, data_dir)
    history_table = StoredHistory(
        spark, f"{resolve_output_dir(spark, output_dir)}/history"
    )
    if not history_table.exists():
        history_table.load(inputs.sales)
    history_table.merge(inputs.feed)
    return history_table.read()


MERGE_FEED_INTO_HISTORY_SQL = f"""
WITH {HISTORY_SQL}, {MESSAGES_SQL},
fed AS (SELECT store, item, date AS ds, sum(sales) AS units FROM messages GROUP BY ALL)
SELECT store, item, ds, (coalesce(y, 0) + coalesce(units, 0))::BIGINT AS y,
    CASE WHEN units IS NULL THEN 'kept' WHEN history.y IS NULL THEN 'inserted' ELSE 'updated' END
    AS change
FROM history FULL JOIN fed USING (store, item, ds)
"""


def refresh_changed_forecasts(
    spark: SparkSession,
    data_dir: str,
    training_date: date = HISTORY_END,
    refresh_date: date = date(2018, 4, 1),
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Publish forecasts for all series, then refit only the series with updates in the feed."""
    inputs = Inputs(spark, data_dir)
    forecasts = RefreshedForecasts(
        spark, f"{resolve_output_dir(spark, output_dir)}/refreshed_forecasts"
    )
    if not forecasts.exists():
        forecasts.publish(inputs.sales, training_date, settings)
    forecasts.refresh(inputs.sales, inputs.feed, refresh_date)
    return forecasts.read()


def forecast_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    training_date: date = HISTORY_END,
    chunks: int = 2,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Stop a forecast run halfway, then resume it to process only the remaining chunks."""
    series = Inputs(spark, data_dir).series
    path = f"{resolve_output_dir(spark, output_dir)}/run"
    ResumableRun(spark, path, training_date, chunks=chunks).attempt(
        series, chunks // 2, settings
    )
    resumed_run = ResumableRun(spark, path, training_date, chunks=chunks)
    resumed_run.attempt(series)
    return resumed_run.published()


def score_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Fit and save a model per series, then score the forecast requests with the saved models."""
    inputs = Inputs(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/models"
    registry = ModelRegistry(spark, path)
    registry.save(seasonal.fit(inputs.series, *registry.setup.settle(settings)))
    return ModelRegistry(spark, path).answer(inputs.requests)
