"""Cluster series by their yearly seasonal profile, independent of sales volume."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEYS
from shelfcast.functions.stats import array_mean
from shelfcast.sources.storage import checkpoint

MONTHS = 12


class Clustering(NamedTuple):
    """``members`` holds each series' cluster and distance; ``centres`` holds the mean profiles.

    ``converged`` is true if k-means converged before reaching the iteration limit.
    """

    members: DataFrame
    centres: DataFrame
    converged: bool


def season_profiles(monthly: DataFrame) -> DataFrame:
    """Return each series' mean daily sales per calendar month, normalized to average 1.

    Series with a missing month or a non-positive overall mean are dropped.
    """
    monthly_means = [
        F.sum(F.when(F.month("month") == month, F.col("sales")))
        / F.sum(F.when(F.month("month") == month, F.col("n_days")))
        for month in range(1, MONTHS + 1)
    ]
    profile = F.transform("means", lambda mean: mean / F.col("overall"))
    return (
        monthly.groupBy(*SERIES_KEYS)
        .agg(F.sum("n_days").alias("n_days"), F.array(*monthly_means).alias("means"))
        .withColumn("overall", array_mean("means"))
        .filter(F.col("overall") > 0)
        .select(*SERIES_KEYS, "n_days", profile.alias("profile"))
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 5, seed: int = 0, max_steps: int = 100
) -> Clustering:
    """Run k-means on the profiles with at most ``n_clusters`` and ``max_steps`` iterations."""
    profiles = checkpoint(profiles)
    labelled = profiles.withColumn("cluster", F.lit(0))
    converged = True
    # Spark's k-means fails unless it can find two distinct centres.
    if n_clusters > 1 and profiles.select("profile").distinct().limit(2).count() > 1:
        vectors = profiles.withColumn("features", array_to_vector("profile"))
        k_means = KMeans(
            k=n_clusters, seed=seed, maxIter=max_steps, predictionCol="cluster"
        )
        model = k_means.fit(vectors)
        labelled = model.transform(vectors)
        converged = model.summary.numIter < max_steps
    centres = labelled.groupBy("cluster").agg(
        F.count("*").alias("n_series"),
        F.array(*[F.avg(F.col("profile")[month]) for month in range(MONTHS)]).alias(
            "mean_profile"
        ),
    )
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda x, mean: (x - mean) * (x - mean)
    )
    members = labelled.join(F.broadcast(centres), "cluster").select(
        *SERIES_KEYS,
        "n_days",
        "cluster",
        F.sqrt(array_mean(squared_diffs) * MONTHS).alias("distance")
    )
    return Clustering(members, centres, converged)
