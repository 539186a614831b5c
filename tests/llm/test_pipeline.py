"""End-to-end tests for the corpus pipeline. The email address is synthetic."""

from collections import Counter

import corpus_pipeline
from faregate.llm.corpus import read_corpus
from faregate.llm.queries import read_default_piece_model
from faregate.llm.tokenizing import decode_documents
from faregate.scratch import checkpoint_to_parquet
from tests.llm.building import DOCUMENTS_SCHEMA, make_df, generate_text


def test_each_stage_applies_its_transformation(spark):
    texts = [generate_text(n, 100) for n in range(40)]
    texts += [
        texts[0],
        texts[1] + " kalo",
        "0 1 2 !",
        None,
        generate_text(44, 99) + " jo [at] example.org",
    ]
    docs_df = make_df(
        spark,
        [(n, t, "xx", f"s{n % 2}", 0) for n, t in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs_df = checkpoint_to_parquet(stage(spark, docs_df, ""))
    id_counts = {
        name: Counter(row.doc_id for row in df.collect())
        for name, df in stage_outputs.items()
    }
    assert (
        len({df.schema.simpleString() for df in list(stage_outputs.values())[:-1]}) == 1
    )
    assert set(id_counts["language_id"]) == {*range(42), 44}
    assert id_counts["near_duplicates"] == id_counts["pii"] == Counter([*range(40), 44])
    redacted_row = stage_outputs["pii"].filter("doc_id = 44").first()
    assert (redacted_row.text[-8:], redacted_row.n_chars) == (
        " [EMAIL]",
        len(redacted_row.text),
    )
    assert {id_counts["mixing"][n] for n in range(0, 40, 2)} == {2}
    assert id_counts["mixing"].total() in (61, 62)

    decoded_df = decode_documents(
        stage_outputs["sentencepiece"], read_default_piece_model(spark)
    )
    mixed_df = stage_outputs["mixing"].select("doc_id", "text")
    assert Counter(decoded_df.select("doc_id", "text").collect()) == Counter(
        mixed_df.collect()
    )


def test_pipeline_and_individual_stages_handle_edge_case_rows(spark, odd_dir):
    output_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, odd_dir).select("doc_id").collect()
    }
    assert {1, 2, 34, None} <= output_ids and output_ids.isdisjoint(
        {30, 31, 32, 33, 35, 37}
    )
    docs_df = read_corpus(spark, odd_dir)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert (
            checkpoint_to_parquet(stage(spark, docs_df, odd_dir)).dtypes
            == docs_df.dtypes
        )


def test_handles_empty_input(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).count() == 0
