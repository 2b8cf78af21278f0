"""Cluster routes by their daily speed profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.analytics.speed_patterns import route_speeds
from routepulse.functions.numbers import lower_median
from routepulse.functions.times import hour_of_day
from routepulse.operators.parallelism import run_concurrently
from routepulse.sources.scratch import checkpoint_with_metrics

# Maps each profile column to the hours of the day it covers.
PERIODS = {
    "morning_mph": range(6, 10),
    "midday_mph": range(10, 15),
    "evening_mph": range(15, 19),
    "night_mph": [*range(19, 24), *range(6)],
}


def speed_profiles(positions: DataFrame, min_samples: int = 30) -> DataFrame:
    """Return each route's median speed per period of the day, filling empty periods with its overall median."""
    hour = hour_of_day("vehicle_timestamp")
    period_speeds = {
        name: F.when(hour.isin(*hours), F.col("derived_speed_mph"))
        for name, hours in PERIODS.items()
    }
    medians = (
        F.coalesce(lower_median(name), lower_median("derived_speed_mph")).alias(name)
        for name in PERIODS
    )
    return (
        route_speeds(positions)
        .withColumns(period_speeds)
        .groupBy("route")
        .agg(F.count("*").alias("speeds"), *medians)
        .filter(F.col("speeds") >= min_samples)
        .drop("speeds")
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, n_init: int = 3, max_steps: int = 1_000
) -> DataFrame:
    """Add a ``cluster`` label to the output of ``speed_profiles``, numbered from slowest to fastest.

    K-means runs to convergence, so every route is nearest to its own cluster's mean. Use the lowest-cost
    run that converges within ``max_steps`` iterations, or raise ``RuntimeError`` if none does.
    """
    profiles, metrics = checkpoint_with_metrics(
        profiles.sortWithinPartitions("route"), routes=F.count("*")
    )
    if not metrics["routes"]:
        return profiles.withColumn("cluster", F.lit(0))
    features = VectorAssembler(inputCols=list(PERIODS), outputCol="features").transform(
        profiles
    )
    estimators = [
        KMeans(k=n_clusters, seed=seed, tol=1e-9, maxIter=max_steps + 1)
        for seed in range(n_init)
    ]
    models = run_concurrently(
        profiles.sparkSession, lambda estimator: estimator.fit(features), estimators
    )
    converged_models = [model for model in models if model.summary.numIter <= max_steps]
    if not converged_models:
        raise RuntimeError(f"K-means has not settled after {max_steps} steps")
    best_model = min(converged_models, key=lambda model: model.summary.trainingCost)

    sort_keys = [
        (centroid.sum(), index)
        for index, centroid in enumerate(best_model.clusterCenters())
    ]
    ranks = [sorted(sort_keys).index(key) for key in sort_keys]
    return best_model.transform(features).select(
        *profiles.columns, F.lit(ranks)[F.col("prediction")].alias("cluster")
    )
