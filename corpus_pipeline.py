"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage.
All stages but the last preserve the columns of ``docs``. Empty input always yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.corpus import read_corpus
from faregate.llm.jaccard import SimilarityConfig, drop_near_duplicates
from faregate.llm.language import filter_by_language, train_language_models
from faregate.llm.mixing import assign_cyclic_weights, mix_sources
from faregate.llm.pii import redact_pii
from faregate.llm.queries import (
    MIX_MAX_EPOCHS,
    MIX_SHARE,
    MIX_WEIGHTS,
    read_default_piece_model,
)
from faregate.llm.tokenizing import encode_documents
from faregate.scratch import scratch_folder
from faregate.sources.dataset import write_parquet


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    A row's own label is not used to classify it and may be null. Duplicates get the same result.
    """
    return filter_by_language(docs, train_language_models(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, from each cluster of near-duplicate documents.

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Rows with a null
    id or no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace plain and obfuscated PII with its type, and recompute ``n_chars``.

    No rows are dropped, and null text stays null.
    """
    return redact_pii(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights. Each row appears at most twice and keeps its id.

    A null source is ordered last, and documents without words have zero weight.
    """
    return mix_sources(
        docs, assign_cyclic_weights(docs, MIX_WEIGHTS), MIX_SHARE, MIX_MAX_EPOCHS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and check that it round-trips. Null or empty text has no tokens."""
    encoded = encode_documents(docs, read_default_piece_model(spark))
    return encoded.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "round_trip"
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, writing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), scratch_folder(spark, name))
    return docs
