import random
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from faregate.llm import jaccard
from faregate.llm.corpus import read_corpus
from faregate.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_jaccard_clusters,
    find_jaccard_pairs,
)
from faregate.llm.queries import SHINGLE_CLASSES_SQL, shingle_classes
from faregate.llm.voronoi import Region
from tests.llm.building import (
    collect_sorted_by_id,
    make_df,
    generate_text,
    make_documents_df,
    generate_words,
)


def shingles(text, width):
    tokens = text.encode().lower().split()
    return {
        tuple(tokens[n : n + width])
        for n in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_similar_pairs(sets, threshold):
    return {
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if x and len(x & y) >= threshold * len(x | y)
    }


def label_components(num_nodes, edges):
    labels = list(range(num_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_near_duplicate_texts():
    """Return shuffled texts covering several near-duplicate patterns.

    Includes dense clusters, a chain of overlapping windows, shared boilerplate,
    exact duplicates, and short texts drawn from a two-word vocabulary.
    """
    rng = random.Random(2)

    def replace_random_words(original, num_edits):
        words = list(original)
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"w{rng.randrange(40)}"
        return words

    texts = [
        replace_random_words(generate_words(n % 3, 70), rng.randint(0, 4))
        for n in range(180)
    ]
    texts += [generate_words(7, 400)[n : n + 60] for n in range(0, 300, 3)]
    texts += [
        generate_words(8, 50) + generate_words(100 + n, rng.randint(0, 25))
        for n in range(80)
    ]
    texts += [rng.choices("ab", k=rng.randint(0, 14)) for _ in range(120)]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9),
        SimilarityConfig(5, 0.8, task_sets=16),
        SimilarityConfig(1, 0.5),
    ],
)
def test_clusters_match_brute_force(spark, similarity):
    texts = make_near_duplicate_texts()
    shingle_sets = [shingles(text, similarity.width) for text in texts]
    labels = label_components(
        len(shingle_sets), find_similar_pairs(shingle_sets, similarity.ratio)
    )
    clusters_df = find_jaccard_clusters(make_documents_df(spark, texts), similarity)
    expected = list(zip(map(len, shingle_sets), labels, strict=True))
    assert collect_sorted_by_id(clusters_df, "n_shingles", "component_id") == expected


def test_finds_all_pairs_when_regions_are_split_across_tasks(spark, as_if_large):
    texts = make_near_duplicate_texts()
    shingle_sets = [shingles(text, 3) for text in texts]
    canonical_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    expected = {
        (a, b)
        for a, b in find_similar_pairs(shingle_sets, Fraction(4, 5))
        if canonical_ids[a] == a and canonical_ids[b] in (a, b)
    }
    actual = find_jaccard_pairs(
        make_documents_df(spark, texts), SimilarityConfig(3, 0.8, task_sets=16)
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


class CountingRegion(Region):
    comparisons = 0

    def compare(self, members, pivots):
        self.comparisons += len(members) * len(pivots)
        return super().compare(members, pivots)


def test_region_finds_all_chain_edges_and_prunes_most_comparisons():
    starts = np.random.default_rng(0).permutation(600)
    sets = [set(range(start, start + 300)) for start in starts]
    region = CountingRegion(pa.chunked_array([list(map(list, sets))]), Fraction(49, 50))
    actual = {tuple(sorted(pair)) for pair in region.links().T.tolist()}
    assert actual == find_similar_pairs(sets, Fraction(49, 50))
    assert region.comparisons < 600**2 / 2 / 5


def test_near_duplicate_cluster_is_connected_in_linear_time():
    sets = [[*range(100), 1000 + n] for n in range(2000)]
    region = CountingRegion(pa.chunked_array([sets]), Fraction(9, 10))
    assert region.links(np.arange(2000))[1].tolist() == [0] * 1999
    assert region.comparisons <= 10 * 2000


def test_handles_whitespace_case_short_texts_and_threshold_boundary(spark):
    nine_shingles, ten_shingles = (
        " ".join(map(str, range(count + 2))) for count in (9, 10)
    )
    texts = [
        "A b",
        "a\t\x0bB\n",
        "a\xa0b",
        "É b",
        "é b",
        "a b c",
        "b a",
        nine_shingles,
        ten_shingles,
        ten_shingles + " x y",
    ]
    clusters_df = find_jaccard_clusters(
        make_documents_df(spark, texts), SimilarityConfig(3, 0.9)
    )
    assert collect_sorted_by_id(clusters_df, "component_id") == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        9,
    ]


def test_duplicate_doc_id_merges_clusters_of_all_its_texts(spark):
    rows = [
        (5, generate_text(1, 99)),
        (5, generate_text(2, 99)),
        (5, generate_text(3, 99)),
        (1, generate_text(1, 100)),
    ]
    docs_df = make_df(
        spark, [*rows, (9, generate_text(2, 100))], "doc_id int, text string"
    )
    assert (
        collect_sorted_by_id(find_jaccard_clusters(docs_df), "component_id") == [1] * 5
    )


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(SHINGLE_CLASSES_SQL).fetchall()
    assert sorted(map(tuple, shingle_classes(spark, data_dir).collect())) == sorted(
        expected
    )


@pytest.mark.parametrize("broadcast_ids", [0, jaccard.BROADCAST_IDS])
def test_handles_edge_case_rows(
    spark, odd_dir, monkeypatch, broadcast_ids, as_if_large
):
    monkeypatch.setattr(jaccard, "BROADCAST_IDS", broadcast_ids)
    rows = shingle_classes(spark, odd_dir).collect()
    docs_df = read_corpus(spark, odd_dir)
    assert len(rows) == docs_df.count()
    assert [(r.doc_id, r.component_id) for r in rows if r.doc_id != r.component_id] == [
        (37, 1)
    ]
    assert {row.doc_id for row in rows if row.n_shingles == 0} == {None, 30, 31, 32}

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert set(deduplicated_df.collect()) <= set(docs_df.collect())
    assert collect_sorted_by_id(deduplicated_df, "doc_id") == [None, None, *range(37)]


def test_handles_empty_input(spark, empty_dir):
    assert shingle_classes(spark, empty_dir).count() == 0
