"""Jobs that evaluate and analyse models and persist the results."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import HORIZON_DAYS, SERIES_DAY_KEYS
from shelfcast.models import clusters, pooled, seasonal, validation
from shelfcast.models.seasonal import DEFAULTS
from shelfcast.models.seasonal_fit import Settings
from shelfcast.plans.job import Job


def backtest(
    series: DataFrame,
    output_dir: str,
    cutoffs: Sequence[date],
    horizon: int = HORIZON_DAYS,
    settings: Settings = DEFAULTS,
) -> Job:
    """Refit at each cutoff; write the out-of-sample ``predictions`` and their ``metrics``."""
    job = Job("backtest", output_dir)
    predictions = validation.backtest(series, cutoffs, horizon, settings=settings)
    job.write(
        "metrics", validation.backtest_metrics(job.write("predictions", predictions))
    )
    return job.finish()


def tune(
    series: DataFrame,
    output_dir: str,
    test_days: int = HORIZON_DAYS,
    settings: Settings = DEFAULTS,
) -> Job:
    """Evaluate candidate settings; write ``predictions``, ``scores`` and ``chosen_settings``."""
    job = Job("tune", output_dir)
    predictions = validation.candidate_predictions(series, test_days, settings=settings)
    scores = validation.score_candidates(job.write("predictions", predictions))
    job.write(
        "chosen_settings",
        validation.select_best_candidates(job.write("scores", scores)),
    )
    return job.finish()


def detect_changepoints(
    series: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> Job:
    """Fit every series once and detect its trend changepoints.

    Writes the series and their models to ``fitted`` and the changepoints to ``bends``.
    """
    job = Job("find_bends", output_dir)
    fitted = job.write("fitted", seasonal.fit(series, settings))
    job.write("bends", seasonal.trend_changepoints(fitted))
    job.report(unconverged_models=seasonal.count_unconverged(fitted))
    return job.finish()


def train_pooled_model(
    sales: DataFrame,
    output_dir: str,
    cutoff: date,
    horizon: int = HORIZON_DAYS,
    level_days: int = pooled.LEVEL_DAYS,
) -> Job:
    """Train a pooled ``model`` on sales before ``cutoff`` and write its holdout ``predictions``.

    Reports the holdout ``mae`` and ``mean_mae``, the baseline error from predicting each series'
    historical mean.
    """
    job = Job("train_pooled_model", output_dir)
    model = job.write(
        "model", pooled.fit(sales.filter(F.col("date") < cutoff), level_days)
    )
    holdout_df = pooled.predict_from(model, sales, cutoff, horizon)
    predictions = job.write(
        "predictions", holdout_df.select(*SERIES_DAY_KEYS, "y", "yhat", "mean_y")
    )
    job.report(**pooled.holdout_errors(predictions).first().asDict())
    return job.finish()


def cluster_by_season(
    monthly_history: DataFrame, output_dir: str, n_clusters: int = 5
) -> Job:
    """Cluster series by monthly seasonal profile; write the ``members`` and the ``centres``."""
    job = Job("cluster_by_season", output_dir)
    clustering = clusters.cluster_profiles(
        clusters.season_profiles(monthly_history), n_clusters
    )
    job.write_together(members=clustering.members, centres=clustering.centres)
    job.report(converged=clustering.converged)
    return job.finish()
