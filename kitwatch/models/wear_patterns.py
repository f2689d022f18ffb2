"""Cluster wearable days into typical wear patterns, such as daytime only or day and night."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from kitwatch.operators.wearables import HOURS
from kitwatch.runtime import materialize, run_concurrently

# A day's pattern is the bitmask ``worn``, with a bit set for each hour that has a sample.
_HOUR_BITS = [f"double(bit_get(worn, {hour}))" for hour in HOURS]


def cluster_wear_patterns(
    holders: DataFrame, profiles: DataFrame, num_clusters: int = 4, num_runs: int = 4
) -> DataFrame:
    """Assign each holder's ``day_profiles`` to a k-means cluster of worn and unworn hours.

    The model is fitted on distinct patterns, weighted by frequency. ``distance`` is the squared
    distance to the cluster mean. Of ``num_runs`` seeded runs, the one with the lowest cost is kept.
    Days are assigned without shuffling by pattern, so the most common one can't cause skew.
    """
    bitmask_sql = " + ".join(
        f"if(counts[{hour}] > 0, {1 << hour}, 0)" for hour in HOURS
    )
    days = materialize(
        holders.join(
            profiles.selectExpr("token", "date", f"{bitmask_sql} AS worn"), "token"
        )
    )
    patterns = materialize(days.groupBy("worn").count())
    cluster = _nearest_cluster(_fit_centroids(patterns, num_clusters, num_runs))
    hourly_means_sql = ", ".join(
        f"sum({bit} * count) / sum(count)" for bit in _HOUR_BITS
    )
    # One row per cluster, so small enough to broadcast.
    means = patterns.groupBy(cluster).agg(expr(f"array({hourly_means_sql}) AS mean"))
    return (
        days.select("*", cluster)
        .join(broadcast(means), "cluster", "left")
        .selectExpr(
            "participant_id",
            "token",
            "date",
            "bit_count(worn) AS worn_hours",
            "cluster",
            f"{_squared_distance_sql('mean')} AS distance",
        )
    )


def _fit_centroids(
    patterns: DataFrame, num_clusters: int, num_runs: int
) -> list[Sequence[float]]:
    if patterns.isEmpty():
        return [[0.0] * len(HOURS)]
    features = array_to_vector(expr(f"array({', '.join(_HOUR_BITS)})"))
    points = patterns.withColumn("features", features)
    kmeans = KMeans(k=num_clusters, weightCol="count", maxIter=200, tol=0.0)
    fit_tasks = (
        partial(kmeans.fit, points, {kmeans.seed: seed}) for seed in range(num_runs)
    )
    models = run_concurrently(patterns.sparkSession, *fit_tasks)
    return min(models, key=lambda model: model.summary.trainingCost).clusterCenters()


def _nearest_cluster(centroids: Sequence[Sequence[float]]) -> Column:
    points = ", ".join(
        f"array({', '.join(f'{x}D' for x in centroid)})" for centroid in centroids
    )
    distance = _squared_distance_sql("centre")
    candidates = (
        f"transform(array({points}), (centre, cluster) -> struct({distance}, cluster))"
    )
    return expr(f"array_min({candidates}).cluster AS cluster")


def _squared_distance_sql(point: str) -> str:
    return " + ".join(
        f"pow({bit} - {point}[{hour}], 2)" for hour, bit in enumerate(_HOUR_BITS)
    )
