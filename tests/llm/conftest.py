"""Fixtures for an edge-case corpus and an empty corpus."""

import pytest

from tests.llm.building import (
    DOCUMENTS_SCHEMA,
    EMBEDDINGS_SCHEMA,
    LABELS_SCHEMA,
    make_df,
    make_edge_case_documents,
    make_edge_case_embeddings,
)


def _write_tables(folder, **tables):
    for table_name, df in tables.items():
        df.write.parquet(str(folder / f"{table_name}.parquet"))
    return str(folder)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    labels = [(n, 1, n % 2) for n in range(40)] + [
        (None, 1, 1),
        (3, None, None),
        (4, 0, 1),
    ]
    return _write_tables(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=make_edge_case_documents(spark),
        embeddings=make_edge_case_embeddings(spark),
        labels=make_df(spark, labels, LABELS_SCHEMA),
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return _write_tables(
        tmp_path_factory.mktemp("empty_corpus"),
        documents=make_df(spark, [], DOCUMENTS_SCHEMA),
        embeddings=make_df(spark, [], EMBEDDINGS_SCHEMA),
        labels=make_df(spark, [], LABELS_SCHEMA),
    )
