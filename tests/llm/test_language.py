import random
import zlib

import numpy as np
import pytest

from faregate.llm.corpus import read_corpus
from faregate.llm.language import (
    Automaton,
    identify_language,
    filter_by_language,
    train_language_models,
    build_suffix_automaton,
)
from faregate.llm.queries import document_languages
from tests.llm.building import (
    collect_sorted_by_id,
    make_df,
    generate_text,
    make_documents_df,
)

# Two synthetic languages that share an alphabet.
SYLLABLES = {"ka": "ka lo mi nu pe ra", "ak": "ak ol im un ep ar"}


def generate_language_text(lang, seed, num_words):
    return generate_text(seed, num_words, syllables=SYLLABLES[lang])


@pytest.fixture(scope="module")
def automata(spark):
    rows = [
        (generate_language_text(lang, n, 80), lang)
        for n, lang in enumerate(["ka"] * 60 + ["ak"] * 6)
    ]
    return train_language_models(
        make_df(spark, rows + rows[:1] * 500, "text string, lang string")
    )


def test_count_phrases_uses_greedy_longest_match():
    rng = random.Random(0)
    training_text = bytes(rng.choices(b"abc", k=400))
    states = build_suffix_automaton(training_text)
    arcs = [
        (state, *arc)
        for state, transitions in enumerate(states)
        for arc in transitions.items()
    ]
    texts = [bytes(rng.choices(b"abcabcabcz", k=90)) for _ in range(50)] + [
        training_text[7:97]
    ]

    def brute_force_phrase_count(text):
        count, start = 1, 0
        for end in range(2, len(text) + 1):
            if text[start:end] not in training_text:
                count, start = count + 1, end - 1
        return count

    automaton = Automaton("x", len(training_text), *np.array(arcs, np.int32).T)
    byte_matrix = np.array([list(text) for text in texts], np.uint8).T
    assert automaton.count_phrases(byte_matrix).tolist() == [
        brute_force_phrase_count(text) for text in texts
    ]
    assert len(states) < 2 * len(training_text)


def test_held_out_accuracy(spark, data_dir):
    true_labels = dict(read_corpus(spark, data_dir).select("doc_id", "lang").collect())
    rows = document_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_prediction_uses_full_text(spark, automata):
    texts = [
        generate_language_text("ka", 1, 2000)
        + " "
        + generate_language_text("ak", 2, count)
        for count in (200, 9000)
    ]
    docs_df = make_documents_df(
        spark, [*texts, generate_language_text("ak", 3, 12).upper()]
    )
    assert collect_sorted_by_id(identify_language(docs_df, automata), "lang_pred") == [
        "ka",
        "ak",
        "ak",
    ]


def test_filter_drops_unknown_and_unselected_languages(spark, automata):
    texts = [
        generate_language_text("ka", 7, 20),
        generate_language_text("ak", 8, 20),
        "지하철 승차 인원",
        "123 !?",
        "",
        None,
    ]
    docs_df = make_documents_df(spark, texts)
    assert collect_sorted_by_id(filter_by_language(docs_df, automata), "doc_id") == [
        0,
        1,
    ]
    assert collect_sorted_by_id(
        filter_by_language(docs_df, automata, languages=["ak"]), "doc_id"
    ) == [1]


def test_handles_edge_case_rows(spark, odd_dir):
    rows = document_languages(spark, odd_dir).collect()
    assert len(rows) == read_corpus(spark, odd_dir).count()
    assert all(0 <= row.score <= 1 and row.lang_pred in ("xx", "und") for row in rows)
    undetermined = {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"}
    assert undetermined == {(doc_id, 0) for doc_id in (None, 30, 31, 32, 33, 35)}


def test_ties_are_broken_alphabetically(spark):
    docs_df = make_df(
        spark, [("same words", "b"), ("same words", "a")], "text string, lang string"
    )
    predictions_df = identify_language(docs_df, train_language_models(docs_df))
    assert (
        collect_sorted_by_id(predictions_df, "lang_pred", "score") == [("a", 0.5)] * 2
    )


def test_handles_empty_input_and_no_models(spark, empty_dir):
    assert document_languages(spark, empty_dir).count() == 0
    assert collect_sorted_by_id(
        identify_language(make_documents_df(spark, ["words"]), []), "lang_pred"
    ) == ["und"]
