import duckdb
import numpy as np
import pytest

from faregate.llm.queries import TOP_PRODUCTS_SQL, top_products
from faregate.llm.top_k import (
    find_coordinate_candidates,
    scan_bucket,
    find_top_k_inner_products,
)
from faregate.llm.vectors import normalize_rows
from tests.llm.building import EMBEDDINGS_SCHEMA, make_df


def brute_force_top_k(matrix, query_ids, k):
    for query_id in query_ids:
        ranked = sorted(
            (-score, n)
            for n, score in enumerate(matrix @ matrix[query_id])
            if n != query_id
        )
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        )


def generate_vectors(kind):
    rng = np.random.default_rng(5)
    noise = rng.standard_normal((1500, 8))
    if kind == "spread lengths":
        return np.floor(20 * noise * rng.lognormal(0, 1.5, (1500, 1)))
    if kind == "tight clusters":
        return np.floor(
            300 * normalize_rows(noise[rng.integers(0, 30, 1500)] + noise / 20)
        )
    return rng.integers(-1, 2, (1500, 3)).astype(float)


@pytest.mark.parametrize("kind", ["spread lengths", "tight clusters", "ties and zeros"])
def test_matches_brute_force_across_many_tiles(spark, kind, as_if_large):
    matrix = generate_vectors(kind)
    vectors_df = make_df(spark, list(enumerate(matrix.tolist())), EMBEDDINGS_SCHEMA)
    top_k_df = find_top_k_inner_products(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, k=4, task_values=1600
    )
    assert sorted(map(tuple, top_k_df.collect())) == list(
        brute_force_top_k(matrix, range(0, 1500, 3), 4)
    )


def test_coordinate_pruning_drops_most_pairs_without_false_negatives():
    unit_vectors = normalize_rows(generate_vectors("tight clusters"))
    query_indices, candidate_indices = find_coordinate_candidates(
        unit_vectors[:100], np.full(100, 0.97), unit_vectors
    )
    similar_pairs = set(
        zip(*np.nonzero(unit_vectors[:100] @ unit_vectors.T >= 0.97), strict=True)
    )
    assert similar_pairs <= set(zip(query_indices, candidate_indices, strict=True))
    assert len(query_indices) < 0.1 * 100 * len(unit_vectors)


def test_skips_bucket_when_norm_bound_is_below_threshold():
    assert not list(
        scan_bucket(np.ones((1, 2)), np.array([5.0]), np.eye(2), np.ones(2))
    )


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(TOP_PRODUCTS_SQL).fetchall()
    assert sorted(map(tuple, top_products(spark, data_dir).collect())) == sorted(
        expected
    )


def test_handles_edge_case_rows(spark, odd_dir):
    actual = sorted(map(tuple, top_products(spark, odd_dir).collect()))
    max_score = 256 * 512
    assert actual == [
        (0, 1, 1, max_score),
        (0, 2, 2, max_score),
        (0, 3, 3, 0),
        (0, 4, 3, 0),
        (0, 5, 4, 0),
    ]


def test_handles_fewer_candidates_than_k(spark):
    vectors_df = make_df(spark, [(0, [1.0]), (1, [-2.0])], EMBEDDINGS_SCHEMA)
    top_k_df = find_top_k_inner_products(vectors_df.union(vectors_df), vectors_df, k=5)
    assert sorted(map(tuple, top_k_df.collect())) == [(0, 1, 1, -2), (1, 1, 0, -2)]


def test_handles_empty_input(spark, empty_dir):
    assert top_products(spark, empty_dir).count() == 0
    queries_df = make_df(spark, [(0, [1.0])], EMBEDDINGS_SCHEMA)
    assert find_top_k_inner_products(queries_df, queries_df.limit(0), k=5).count() == 0
