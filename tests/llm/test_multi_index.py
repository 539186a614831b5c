import numpy as np

from faregate.llm import vector_duplicates
from faregate.llm.multi_index import (
    IndexSettings,
    MultiIndex,
    sample_unit_vectors,
    fit_index,
)
from faregate.llm.queries import embedding_duplicates
from faregate.llm.vector_duplicates import find_near_duplicate_vectors
from faregate.llm.vectors import normalize_rows
from tests.llm.building import EMBEDDINGS_SCHEMA, collect_sorted_by_id, make_df


def brute_force_components(matrix):
    """Return each row's degree and the lowest row index in its connected component."""
    adjacency = normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.95
    labels = np.arange(len(matrix))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(matrix)).min(axis=1)
    ):
        labels = next_labels
    return adjacency.sum(axis=1) - 1, labels


def make_near_threshold_pairs():
    rng = np.random.default_rng(3)
    originals = normalize_rows(rng.standard_normal((1500, 32)))
    return np.vstack(
        [originals, originals + 0.32 * normalize_rows(rng.standard_normal((1500, 32)))]
    )


def test_nearest_cells_are_sorted_by_distance():
    rng = np.random.default_rng(0)
    first_codebook, second_codebook, queries = (
        rng.standard_normal(shape) for shape in ((6, 3), (5, 4), (40, 7))
    )
    centroids = np.array(
        [np.concatenate([a, b]) for a in first_codebook for b in second_codebook]
    )
    expected = np.linalg.norm(queries[:, None] - centroids, axis=2).argsort(axis=1)
    for probes in (1, 4, 30):
        cells = MultiIndex(first_codebook, second_codebook, probes).nearest_cells(
            queries
        )
        assert np.array_equal(cells, expected[:, :probes])


def test_high_recall_near_threshold_without_false_positives(spark):
    matrix = make_near_threshold_pairs()
    vectors_df = make_df(spark, list(enumerate(matrix.tolist())), EMBEDDINGS_SCHEMA)
    settings = IndexSettings(cell_rows=8)
    actual_degrees = np.array(
        collect_sorted_by_id(
            find_near_duplicate_vectors(vectors_df, 0.95, settings), "n_links"
        )
    )
    expected_degrees, _ = brute_force_components(matrix)
    assert 1000 < expected_degrees.sum() < 3000
    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() >= 0.95 * expected_degrees.sum()

    points_df = vectors_df.selectExpr("embedding AS vector")
    index = fit_index(
        points_df, *sample_unit_vectors(points_df, settings), 0.95, settings
    )
    assert index.probes < index.cells / 10


def test_dense_cluster_is_split_without_double_counting_edges(spark, as_if_large):
    rng = np.random.default_rng(4)
    matrix = rng.standard_normal((900, 16))
    matrix[:300] = matrix[0] + 0.2 * rng.standard_normal((300, 16))
    matrix[300:400] = matrix[1]
    vectors_df = make_df(spark, list(enumerate(matrix.tolist())), EMBEDDINGS_SCHEMA)
    settings = IndexSettings(target_recall=1, cell_rows=30, task_rows=64)
    result_df = find_near_duplicate_vectors(vectors_df, 0.95, settings)
    actual = collect_sorted_by_id(result_df, "n_links", "component_id", "kept")
    degrees, labels = brute_force_components(matrix)
    assert actual == list(zip(degrees, labels, labels == np.arange(900), strict=True))


def test_skips_pairwise_comparisons_within_tight_cluster(spark, monkeypatch):
    rng = np.random.default_rng(5)
    matrix = rng.standard_normal((3100, 16))
    matrix[:3000] = matrix[0] + 0.05 * rng.standard_normal((3000, 16))
    comparisons = spark.sparkContext.accumulator(0)
    original_verify_tile = vector_duplicates._verify_tile

    def verify_tile_spy(index, threshold, queries, candidates):
        comparisons.add(len(queries) * len(candidates))
        return original_verify_tile(index, threshold, queries, candidates)

    monkeypatch.setattr(vector_duplicates, "_verify_tile", verify_tile_spy)
    vectors_df = make_df(spark, list(enumerate(matrix.tolist())), EMBEDDINGS_SCHEMA)
    result_df = find_near_duplicate_vectors(
        vectors_df, 0.95, IndexSettings(task_rows=100)
    )
    assert collect_sorted_by_id(result_df, "n_links") == [2999] * 3000 + [0] * 100
    assert 0 < comparisons.value < 3000**2 / 20


def test_handles_edge_case_rows(spark, odd_dir):
    result_df = embedding_duplicates(spark, odd_dir)
    assert collect_sorted_by_id(result_df, *result_df.columns) == [
        (None, 0, None, True),
        (0, 2, 0, True),
        (1, 2, 0, False),
        (2, 2, 0, False),
        (3, 1, 3, True),
        (3, 1, 3, True),
        *((n, 0, n, True) for n in (4, 5, 6, 7, 8, 50, 100)),
    ]


def test_handles_empty_input(spark, empty_dir):
    assert embedding_duplicates(spark, empty_dir).count() == 0
