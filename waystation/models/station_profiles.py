"""Cluster stations by their hourly departure profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from waystation.feed import Feed, scattered_rows_by_trip
from waystation.sources.scratch import materialize

_HOURS = range(24)


def build_hourly_profiles(feed: Feed, min_departures: int = 20) -> DataFrame:
    """Build a ``profile`` of hourly departure shares per station with at least ``min_departures``."""
    hourly_counts = (
        feed.distinct_calls("departure_hour", gather=scattered_rows_by_trip)
        .filter("departure_hour IS NOT NULL")
        .groupBy("stop_name_normal", expr("departure_hour % 24 AS hour"))
        .count()
    )
    fractions_sql = ", ".join(
        f"sum(IF(hour = {hour}, count, 0)) / sum(count)" for hour in _HOURS
    )
    return (
        hourly_counts.groupBy("stop_name_normal")
        .agg(
            expr("sum(count) AS n_departures"),
            expr(f"array({fractions_sql}) AS profile"),
        )
        .filter(col("n_departures") >= min_departures)
    )


def cluster_stations(feed: Feed, n_clusters: int = 4, seed: int = 7) -> DataFrame:
    """Return each station's k-means ``cluster`` and its Euclidean ``distance`` to the centroid."""
    profiles = materialize(build_hourly_profiles(feed))
    if not profiles.isEmpty():
        kmeans = KMeans(k=n_clusters, seed=seed, maxIter=50, predictionCol="cluster")
        vectorized_profiles = profiles.withColumn(
            "features", array_to_vector("profile")
        )
        profiles = kmeans.fit(vectorized_profiles).transform(vectorized_profiles)
    else:
        profiles = profiles.withColumn("cluster", lit(0))
    centroid_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    centroids = profiles.groupBy("cluster").agg(
        expr(f"array({centroid_sql}) AS centre")
    )
    squared_diffs_sql = "zip_with(profile, centre, (a, b) -> pow(a - b, 2))"
    return profiles.join(broadcast(centroids), "cluster").selectExpr(
        "stop_name_normal",
        "n_departures",
        "cluster",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS distance",
    )
