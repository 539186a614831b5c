"""Predefined queries that take ``(spark, data_dir)`` and apply one operator to a full table."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.corpus import in_fold, read_corpus
from faregate.llm.jaccard import SimilarityConfig, find_jaccard_clusters
from faregate.llm.language import identify_language, train_language_models
from faregate.llm.mixing import assign_cyclic_weights, plan_mix
from faregate.llm.piece_model import PieceModel, parse_piece_model, read_piece_model
from faregate.llm.pii import PII_KINDS, find_pii
from faregate.llm.sharding import write_shards
from faregate.llm.tokenizing import encode_documents
from faregate.llm.top_k import find_top_k_inner_products
from faregate.llm.toxicity import score_toxicity, train_toxicity
from faregate.llm.vector_duplicates import find_near_duplicate_vectors
from faregate.scratch import scratch_folder

MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_MAX_EPOCHS = 2
SHARD_BYTES = 16 << 20
PIECE_MODEL = "piece_bpe_32k.model"


def read_default_piece_model(
    spark: SparkSession, model_dir: str | None = None
) -> PieceModel:
    """Read the default model from a shared ``model_dir`` if given, else the local TOKENIZER_DIR."""
    if model_dir:
        return read_piece_model(spark, f"{model_dir}/{PIECE_MODEL}")
    return parse_piece_model(
        Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes()
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, capped at 2 epochs."""
    docs = read_corpus(spark, data_dir)
    planned = plan_mix(
        docs, assign_cyclic_weights(docs, MIX_WEIGHTS), MIX_SHARE, MIX_MAX_EPOCHS
    )
    return planned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats AS taken",
        "source",
        "repeats",
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner products for every 50th embedding, after integer quantisation."""

    def quantize(component: Column) -> Column:
        # Unlike floor(), this returns a double, which preserves NaN and infinities.
        scaled = component.cast("double") * 256
        return F.rint(scaled) - (F.rint(scaled) > scaled).cast("double")

    vectors = read_corpus(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", F.transform("embedding", quantize))
    top_matches = find_top_k_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5
    )
    return top_matches.withColumn("score", F.col("score").try_cast("bigint"))


TOP_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings connected by a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.95
    )


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they round-trip to the original text."""
    encoded = encode_documents(
        read_corpus(spark, data_dir), read_default_piece_model(spark)
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the unobfuscated ones."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_plain_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    plain_spans = F.filter("pii", lambda span: ~span["disguised"])
    return find_pii(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
        (F.size("pii") - F.size(plain_spans)).cast("bigint").alias("n_disguised"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    docs = read_corpus(spark, data_dir)
    is_held_out = in_fold(0, 5)
    model = train_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to shards of at most 16 MiB of text and return their shard assignments."""
    docs = read_corpus(spark, data_dir)
    sharded_docs = write_shards(docs, scratch_folder(spark, "shards"), SHARD_BYTES)
    return sharded_docs.selectExpr(
        "doc_id",
        "shard",
        "shard_depth",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using automata trained with one of four folds held out."""
    docs = read_corpus(spark, data_dir)
    is_held_out = in_fold(2, 4)
    predictions = identify_language(
        docs, train_language_models(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.9 on 3-word shingles."""
    return find_jaccard_clusters(
        read_corpus(spark, data_dir), SimilarityConfig(width=3, threshold=0.9)
    )


SHINGLE_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.n + y.n - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
"""
