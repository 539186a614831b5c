"""Tests for distributed operators against brute-force references on adversarial inputs."""

import random
from collections import Counter
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from faregate.operators import boxes, density, kmeans, ordering, similarity, thinning
from faregate.operators.catchment import count_points_within_radii
from faregate.operators.components import connected_components
from faregate.operators.proximity import join_within_distance
from faregate.operators.skew import skew_join
from faregate.session import session_settings, create_local_df
from tests import brute_force
from tests.building import DEGREES_PER_METRE
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_points_df(spark, points):
    rows = [(key, *point) for key, point in enumerate(points)]
    return create_local_df(spark, rows, "id bigint, lat double, lng double")


def generate_local_points(rng, count, east_m=0.0, width_m=100.0):
    """Generate random points in a square near the equator, where lat and lng share a scale."""
    return [
        (
            rng.uniform(0, width_m) * DEGREES_PER_METRE,
            10 + (east_m + rng.uniform(0, width_m)) * DEGREES_PER_METRE,
        )
        for _ in range(count)
    ]


def generate_global_points(rng, count):
    return [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count)]


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 21 != 0 THEN id % 500 END AS key"
    return spark.range(0, 8000, numPartitions=16).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, skewed, how):
    lookup_df = spark.range(400).selectExpr("int(id % 300) AS key", "id AS value")
    assert_same_rows(
        skew_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how).collect(),
    )


def test_skew_join_splits_hot_key_with_duplicate_rows(spark, skewed):
    joined_df = skew_join(skewed.select("key"), spark.range(500).toDF("key"), ["key"])
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert (
        max(
            Counter(
                partition_id for key, partition_id in key_partitions if key == 0
            ).values()
        )
        <= 2000
    )


def test_index_duplicate_rows_matches_row_index_and_splits_hot_key(skewed):
    keys_df = skewed.select("key")
    indexed_df = ordering.index_duplicate_rows(keys_df, ["key"], "n")
    assert_same_rows(
        indexed_df, ordering.with_row_index(keys_df, ["key"], "n").collect()
    )
    key_partitions = indexed_df.select("key", F.spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 1


def test_preceding_aggregates_match_window_functions(skewed):
    df = skewed.dropna()
    value = F.when(F.col("id") % 7 > 2, F.col("id") * 37 % 1001)
    aggregates = {"sum": (F.sum, value), "max": (F.max, value)}
    sliced_df = ordering.assign_range_slices(df, ["key", "id"])
    actual_df = ordering.with_preceding_aggregates(
        sliced_df, ["key"], ["id"], aggregates
    ).select("id", "sum", "max")
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "id", F.sum(value).over(preceding_window), F.max(value).over(preceding_window)
    )
    assert_same_rows(actual_df, expected_df.collect())


def test_connected_components_on_long_path_star_and_isolated_nodes(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(-200, 200), 400)),
        *((5000, leaf) for leaf in range(1000, 1600)),
        *((rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)),
        (9000, 9000),
    ]
    actual_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    assert_same_rows(actual_df, brute_force.components(edges).items())


@pytest.mark.parametrize("reach", [100, 1_500_000])
def test_join_within_distance_on_global_points(spark, reach):
    rng = random.Random(2)
    boundary_points = [(5.0, 180.0), (5.0, -179.9999), (90.0, 0.0), (89.9999, 120.0)]
    points = (
        generate_global_points(rng, 100)
        + generate_local_points(rng, 100, width_m=600)
        + boundary_points
    )
    df = make_points_df(spark, points)
    distances = (
        (i, j, brute_force.haversine_distance(a, b))
        for i, a in enumerate(points)
        for j, b in enumerate(points)
    )
    actual_df = join_within_distance(df, df, reach).select(
        "id", "near_id", "distance_m"
    )
    assert_same_rows(actual_df, (row for row in distances if row[2] <= reach))


def test_nearest_neighbour_with_dense_and_distant_candidates(spark):
    rng = random.Random(3)
    candidates = generate_local_points(rng, 500, width_m=30) + generate_global_points(
        rng, 20
    )
    points = generate_local_points(rng, 100, width_m=300) + generate_global_points(
        rng, 100
    )
    actual_df = boxes.find_nearest_candidates(
        make_points_df(spark, points), make_points_df(spark, candidates)
    )
    expected = [
        (i, min(brute_force.haversine_distance(a, b) for b in candidates))
        for i, a in enumerate(points)
    ]
    assert_same_rows(actual_df.select("id", "distance_m"), expected)


@pytest.mark.parametrize("crowd", [10, 1000])
def test_radius_counts_with_overlapping_centres_in_dense_and_sparse_areas(spark, crowd):
    rng = random.Random(7)
    centres = [
        (rng.randrange(40), *point)
        for point in generate_local_points(rng, 80, width_m=150)
    ]
    centres += [
        (key, *point)
        for key, point in enumerate(generate_local_points(rng, 30, width_m=2000), 38)
    ]
    locations = generate_local_points(rng, 900, width_m=120) + generate_local_points(
        rng, 300, width_m=2000
    )
    points = [
        (rng.choice(["a", "b", None]), *location)
        for location in locations + locations[:50]
    ]

    expected = []
    for key in {key for key, *_ in centres}:
        key_centres = [centre for centre_key, *centre in centres if centre_key == key]
        for kind in ("a", "b", None):
            kind_locations = (
                location for point_kind, *location in points if point_kind == kind
            )
            distances = [
                min(brute_force.haversine_distance(c, location) for c in key_centres)
                for location in kind_locations
            ]
            if min(distances) <= 100:
                counts = [
                    sum(distance_m <= radius for distance_m in distances)
                    for radius in (30, 100)
                ]
                expected.append((key, kind, counts, min(distances)))
    actual_df = count_points_within_radii(
        create_local_df(spark, centres, "id bigint, lat double, lng double"),
        create_local_df(spark, points, "kind string, lat double, lng double"),
        (30, 100),
        crowd,
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("scouts", [1, 16])
def test_connectivity_edges_find_single_bridge_between_dense_clusters(spark, scouts):
    rng = random.Random(4)
    cluster_points = [
        point
        for east_m in (0, 121, 242, 363)
        for point in generate_local_points(rng, 60, east_m, 20)
    ]
    bridge = [
        (10 * DEGREES_PER_METRE, 10 + 20.6 * DEGREES_PER_METRE),
        (10 * DEGREES_PER_METRE, 10 + 120.5 * DEGREES_PER_METRE),
    ]
    points = cluster_points + bridge
    neighbour_pairs = [
        (i, j)
        for i, j in combinations_with_replacement(range(len(points)), 2)
        if brute_force.haversine_distance(points[i], points[j]) <= 100
    ]
    expected = brute_force.components(neighbour_pairs)
    edges = density.build_connectivity_edges(
        make_points_df(spark, points), 100, scouts
    ).collect()
    assert len(set(expected.values())) == 3
    assert brute_force.components(edges) == expected
    assert len(edges) < 2 * len(points)


@pytest.mark.parametrize("per_tile", [25, 1000])
def test_thinning_matches_sequential_reference(spark, per_tile):
    rng = random.Random(5)
    chain_points = [(0.5, 10 + 70 * step * DEGREES_PER_METRE) for step in range(90)]
    points = (
        chain_points + generate_local_points(rng, 150, width_m=500) + [(3.0, 3.0)] * 60
    )
    weights = [0] * len(chain_points) + [rng.randrange(20) for _ in range(210)]
    rows = [(key, weights[key], *point) for key, point in enumerate(points)]
    df = create_local_df(
        spark, rows, "id bigint, weight bigint, lat double, lng double"
    )
    expected = brute_force.thin_points(
        dict(enumerate(points)), dict(enumerate(weights)), 100
    )
    actual_df = thinning.thin_points(df, 100, per_tile).select("id", "shown_as")
    assert_same_rows(actual_df, expected.items())


def test_top_k_similar_with_small_blocks_and_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_ROWS", 64)
    matrix = np.random.default_rng(6).normal(size=(1500, 6))
    matrix[1000:] = matrix[0]
    df = create_local_df(
        spark, list(enumerate(matrix.tolist())), "id bigint, vector array<double>"
    )
    actual = sorted(similarity.find_top_k_similar(df, 5).collect())

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
    fifth_best = np.sort(cosines)[:, -5]
    assert [row[:2] for row in actual] == [
        (i, n) for i in range(1500) for n in range(1, 6)
    ]
    assert np.allclose(
        [r.similarity for r in actual], [cosines[r.id, r.similar_id] for r in actual]
    )
    assert (
        np.mean([row.similarity >= fifth_best[row.id] - 1e-9 for row in actual]) > 0.95
    )
    assert [row.similar_id for row in actual if row.id == 1001] == [
        0,
        1000,
        1002,
        1003,
        1004,
    ]


def test_kmeans_reseeds_empty_cluster(spark):
    df = create_local_df(
        spark, [([x],) for x in (0.0, 1.0, 10.0, 11.0)], "vector array<double>"
    )
    assignments = dict(
        (vector[0], cluster)
        for vector, cluster in kmeans.assign_clusters(
            df, np.array([[5.0], [500.0]])
        ).collect()
    )
    assert assignments[0] == assignments[1] != assignments[10] == assignments[11]


def test_top_k_similar_is_exact_when_reach_is_one(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_ROWS", 100)
    matrix = np.random.default_rng(7).normal(size=(400, 4))
    df = create_local_df(
        spark, list(enumerate(matrix.tolist())), "id bigint, vector array<double>"
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    actual = sorted(similarity.find_top_k_similar(df, 3, reach=1).collect())
    expected = np.argsort(-unit_vectors @ unit_vectors.T)[:, 1:4]
    assert [row.similar_id for row in actual] == expected.ravel().tolist()


def test_kmeans_initialization_covers_rare_outliers(spark, caplog):
    values = [*np.random.default_rng(8).normal(size=5000).tolist(), 900.0, -900.0]
    df = create_local_df(spark, [([x],) for x in values], "vector array<double>")
    assert sorted(kmeans.initialize_centroids(df, 3).ravel().round()) == [-900, 0, 900]
    kmeans.assign_clusters(df, np.array([[2.0], [3.0]]), max_steps=1)
    assert "not converged" in caplog.text


def test_distance_join_partitions_dense_cluster_with_broadcast_enabled(spark):
    dense_df = make_points_df(
        spark, [(37.5, 127 + n * DEGREES_PER_METRE) for n in range(200)]
    ).coalesce(1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        partition_counts = (
            join_within_distance(dense_df, dense_df, 2000)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(pair_count for _, pair_count in partition_counts) <= 200**2 / 4


@pytest.mark.parametrize("broadcast_boxes", [0, 100_000])
def test_wide_viewport_aggregates_rectangles_in_coarse_boxes(
    spark, monkeypatch, broadcast_boxes
):
    monkeypatch.setattr(boxes, "BROADCAST_BOXES", broadcast_boxes)
    rectangles_df = spark.range(10_000).selectExpr(
        "id % 100 / 100 lat", "id div 100 / 100 lng", "1 n"
    )
    rectangles_df = rectangles_df.selectExpr(
        "*", "lat + 0.002 AS far_lat", "lng + 0.002 AS far_lng"
    )
    viewport_df = spark.sql("SELECT 0.101D south, -1D west, 2D north, 2D east")
    partial_aggregates = boxes.aggregate_in_viewports(
        viewport_df, rectangles_df, ["n"]
    ).collect()
    assert sum(row.n for row in partial_aggregates if row.inside) == 8900
    assert sum(not row.inside for row in partial_aggregates) == 100
    assert len(partial_aggregates) < 700
