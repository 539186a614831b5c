"""Clustering, PCA and similarity search on stations' daily usage profiles.

A station's profile is the share of its passengers in each time band, boardings first and then
alightings. It captures when a station is used, independent of volume.
"""

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.analytics.totals import sum_bands_by_direction, filter_not_null
from faregate.functions.vectors import array_literal, dot, mean_vector, squared_distance
from faregate.operators.kmeans import assign_clusters, initialize_centroids
from faregate.operators.similarity import find_top_k_similar
from faregate.schema import BANDS, DIRECTIONS
from faregate.scratch import checkpoint
from faregate.session import create_local_df

PROFILE_LENGTH = len(DIRECTIONS) * len(BANDS)


def build_station_profiles(ridership: DataFrame) -> DataFrame:
    """Return ``station_no`` and the profile as ``vector``, for stations with a positive total."""
    band_totals = sum_bands_by_direction(
        filter_not_null(ridership, "station_no"), "station_no"
    )
    return (
        band_totals.select(
            "station_no", F.array(*band_totals.columns[1:]).alias("sums")
        )
        .withColumn("total", F.expr("aggregate(sums, 0L, (a, b) -> a + b)"))
        .filter("total > 0")
        .selectExpr("station_no", "transform(sums, part -> part / total) AS vector")
    )


def cluster_station_profiles(
    ridership: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster stations into types, such as residential or business, by k-means on their profiles.

    Clusters are numbered from 0 in order of their lowest ``station_no``. ``distance`` is the
    Euclidean distance to the cluster mean.
    """
    spark = ridership.sparkSession
    profiles = checkpoint(build_station_profiles(ridership))
    centroids = initialize_centroids(profiles, num_clusters, seed)
    if not len(centroids):
        return create_local_df(
            spark, [], "station_no bigint, cluster_no int, distance double"
        )
    assignments = assign_clusters(profiles, centroids)
    cluster_stats = assignments.groupBy("cluster").agg(
        F.min("station_no"), mean_vector("vector", PROFILE_LENGTH)
    )
    sorted_clusters = sorted(cluster_stats.collect(), key=lambda row: row[1])
    cluster_lookup = create_local_df(
        spark,
        [
            (cluster, cluster_no, mean)
            for cluster_no, (cluster, _, mean) in enumerate(sorted_clusters)
        ],
        "cluster bigint, cluster_no int, mean array<double>",
    )
    distance = F.sqrt(squared_distance("vector", "mean")).alias("distance")
    with_means = assignments.join(F.broadcast(cluster_lookup), "cluster")
    return with_means.select("station_no", "cluster_no", distance)


def compute_profile_pca(ridership: DataFrame, num_components: int = 2) -> DataFrame:
    """Project each centred profile onto the top principal components, starting with ``score_1``.

    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    profiles = checkpoint(build_station_profiles(ridership))
    num_stations, mean = profiles.agg(
        F.count("*"), mean_vector("vector", PROFILE_LENGTH)
    ).first()
    scores = [F.lit(0.0)] * num_components
    if num_stations > 1:
        features = profiles.select(array_to_vector(F.col("vector")).alias("features"))
        axes = PCA(k=num_components, inputCol="features").fit(features).pc.toArray().T
        oriented_axes = [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
        scores = [
            dot("vector", array_literal(axis)) - float(axis @ mean)
            for axis in oriented_axes
        ]
    return profiles.select(
        "station_no", *(s.alias(f"score_{n}") for n, s in enumerate(scores, 1))
    )


def find_similar_stations(ridership: DataFrame, k: int = 5) -> DataFrame:
    """Find each station's approximate ``k`` nearest neighbours by profile cosine similarity."""
    profiles = checkpoint(
        build_station_profiles(ridership).withColumnRenamed("station_no", "id")
    )
    return find_top_k_similar(profiles, k).toDF(
        "station_no", "ranking", "similar_no", "similarity"
    )
