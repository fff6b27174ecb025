"""Cluster users by their working hours."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
    transform,
    zip_with,
)

from lagledger.sinks.scratch import materialize
from lagledger.sources import Logs, Source

MAX_ATTEMPTS = 20


def cluster_users_by_hours(
    spark: SparkSession, source: Source, *, clusters: int = 4, min_calls: int = 20
) -> DataFrame:
    """Cluster users by the hourly distribution of their API calls, to show who a maintenance window would affect.

    Users with at least ``min_calls`` calls are divided by k-means into exactly ``clusters`` clusters, or one
    per distinct profile if there are fewer. Clusters are numbered from 1 in order of their smallest user id.
    """
    calls = Logs(spark, source).api_calls.dropna(subset=["user_id", "call_start_time"])
    hourly_shares = (count_if(col("hour") == hour) / count("*") for hour in range(24))
    users = materialize(
        calls.withColumn("hour", F.hour("call_start_time"))
        .groupBy("user_id")
        .agg(count("*").alias("calls"), array(*hourly_shares).alias("profile"))
        .filter(col("calls") >= min_calls)
    )
    profiles = users.groupBy("profile").count()
    sample_profiles = [row.profile for row in profiles.take(clusters + 1)]
    if not sample_profiles:
        return users.select("user_id", "calls", lit(1).alias("cluster_no"))

    # K-means can leave a cluster empty, so retry with a different seed.
    for seed in range(MAX_ATTEMPTS):
        centroids = (
            sample_profiles
            if len(sample_profiles) <= clusters
            else _fit_centroids(profiles, clusters, seed)
        )
        assigned = users.withColumn("centre", _nearest_centroid(centroids))
        min_user_ids = (
            assigned.groupBy("centre").agg(F.min("user_id").alias("user_id")).collect()
        )
        if len(min_user_ids) == min(clusters, len(sample_profiles)):
            centroid_order = [
                row.centre for row in sorted(min_user_ids, key=lambda row: row.user_id)
            ]
            cluster_no = array_position(lit(centroid_order), col("centre")).cast("int")
            return assigned.select("user_id", "calls", cluster_no.alias("cluster_no"))
    raise ArithmeticError(
        f"k-means did not find {clusters} non-empty clusters in {MAX_ATTEMPTS} attempts"
    )


def _fit_centroids(profiles: DataFrame, clusters: int, seed: int) -> list[list[float]]:
    points = profiles.select(array_to_vector(col("profile")).alias("features"), "count")
    kmeans = KMeans(
        k=clusters, seed=seed, initSteps=2 + seed, maxIter=100, weightCol="count"
    )
    return [centroid.tolist() for centroid in kmeans.fit(points).clusterCenters()]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with(
            "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
        )
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    distances = transform(lit(centroids), squared_distance)
    return array_position(distances, array_min(distances))
