"""Tests for the toxicity classifier. The insults are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faregate.llm.corpus import read_corpus
from faregate.llm.queries import toxicity_scores
from faregate.llm.toxicity import (
    SubwordBags,
    TrainingConfig,
    score_toxicity,
    train_toxicity,
)
from tests.llm.building import (
    collect_sorted_by_id,
    make_df,
    generate_text,
    make_documents_df,
)

SMALL_TRAINING_CONFIG = TrainingConfig(bucket_bits=15)


@pytest.fixture(scope="module")
def labelled(spark):
    insults = ["", "", "", "blockhead", "nincompoop"]
    docs_df = make_documents_df(
        spark, [f"{generate_text(n, 30)} {insults[n % 5]}" for n in range(300)]
    )
    return docs_df, make_df(
        spark, [(n, int(n % 5 > 2)) for n in range(300)], "doc_id int, toxic int"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled, SMALL_TRAINING_CONFIG)


def test_held_out_accuracy(spark, data_dir):
    scores_df = toxicity_scores(spark, data_dir)
    rows = (
        scores_df.filter("held_out")
        .join(read_corpus(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.8
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.05


def test_detects_unseen_misspellings(spark, model):
    suffixes = ["BLOCKHEADS", "blockheadd", "nincompo0p", "n1ncompoop", "timetable", ""]
    docs_df = make_documents_df(
        spark, [f"{generate_text(900, 12)} {suffix}" for suffix in suffixes]
    )
    assert collect_sorted_by_id(score_toxicity(docs_df, model), "predicted") == [
        1,
        1,
        1,
        1,
        0,
        0,
    ]


def test_scoring_does_not_truncate_long_text(spark, model):
    docs_df = make_documents_df(
        spark, [generate_text(1, 50_000) + " blockhead" * n for n in (0, 3000)]
    )
    assert collect_sorted_by_id(score_toxicity(docs_df, model), "predicted") == [0, 1]


def test_scores_match_softmax_of_mean_embedding_logits(model):
    bags = model.bags(pa.array(["kalo mi " * 15 + "blockhead", "é😀 a", ""]))
    logits = bags.average(model.embeddings) @ model.weights + model.bias
    softmax = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    assert model.probabilities(bags) == pytest.approx(softmax[:, 1], rel=1e-3)


def test_spread_is_transpose_of_average():
    rng = np.random.default_rng(0)
    bags = SubwordBags(
        pa.array([generate_text(1, 9), None, generate_text(2, 40)]), bucket_bits=8
    )
    embeddings = rng.standard_normal(256)
    gradients = rng.standard_normal(3)
    assert bags.average(embeddings) @ gradients == pytest.approx(
        embeddings @ bags.spread(gradients)
    )


def test_capped_training_is_invariant_to_duplicates_and_partitioning(labelled, model):
    docs_df, labels_df = labelled
    capped_config = TrainingConfig(bucket_bits=15, max_documents=200, max_bytes=20_000)
    capped_model = train_toxicity(docs_df, labels_df, capped_config)
    null_labels_df = labels_df.withColumn("toxic", F.lit(None))
    model_with_duplicates = train_toxicity(
        docs_df.union(docs_df).repartition(3),
        labels_df.union(null_labels_df),
        capped_config,
    )
    assert np.array_equal(capped_model.embeddings, model_with_duplicates.embeddings)
    assert not np.array_equal(capped_model.embeddings, model.embeddings)


def test_handles_edge_case_rows(spark, odd_dir):
    docs_df = read_corpus(spark, odd_dir)
    model = train_toxicity(
        docs_df, read_corpus(spark, odd_dir, "labels"), SMALL_TRAINING_CONFIG
    )
    rows = score_toxicity(docs_df, model).collect()
    assert len(rows) == docs_df.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (30, 31, 32)}) == 1


def test_handles_empty_input_and_no_labels(spark, empty_dir, labelled):
    assert toxicity_scores(spark, empty_dir).count() == 0
    docs_df, labels_df = labelled
    untrained_model = train_toxicity(docs_df, labels_df.limit(0), SMALL_TRAINING_CONFIG)
    assert set(
        collect_sorted_by_id(score_toxicity(docs_df, untrained_model), "score")
    ) == {0.5}
