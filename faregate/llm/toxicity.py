"""Toxicity scoring with a fastText-style bag-of-subwords classifier (Joulin et al., 2017).

Each character n-gram of a word is hashed to an embedding. A text is represented by the mean of its
n-gram embeddings and classified by a linear softmax layer, trained jointly with the embeddings. An
unseen misspelling shares most n-grams with the original word, so it gets a similar vector.
"""

from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    iter_chunks,
    concat_ranges,
    sum_segments,
    flatten_text_bytes,
    with_computed_columns,
    find_word_spans,
)
from faregate.llm.corpus import sample_bottom_k, valid_utf8_text
from faregate.scratch import checkpoint_to_parquet

NGRAM_LENGTHS = range(3, 7)

# Other symbols do not split words because they can be used as substitutes for letters.
_SEPARATORS = b' \t\n\v\f\r.,;:?"()[]<>'
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_BYTES = 1 << 20
_SOFTMAX_LEARNING_RATE = 0.3
# Adam epsilon: damps updates for gradients below this size, which come from rare n-grams.
_GRADIENT_FLOOR = 3e-6


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and size limits for the labelled training sample."""

    max_documents: int = 20_000
    max_bytes: int = 32 << 20
    bucket_bits: int = 19
    dimensions: int = 8
    steps: int = 250
    # High because each n-gram contributes very little to the mean embedding.
    learning_rate: float = 8.0
    # Regularisation strength: each embedding shrinks towards zero by this fraction of a full step.
    shrinkage: float = 0.08
    seed: int = 0


class SubwordBags:
    """Texts encoded as bags of hashed n-grams, with n-grams stored once per distinct word."""

    def __init__(self, texts: pa.Array, bucket_bits: int) -> None:
        data, offsets = flatten_text_bytes(pc.utf8_lower(texts))
        starts, lengths, self._words_per_text = find_word_spans(
            data, offsets, _SEPARATORS
        )
        words = to_binary_array(
            data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ).dictionary_encode()
        self._words = words.indices.to_numpy()
        self._buckets = 1 << bucket_bits
        self._ngrams, self._ngrams_per_word = _hash_ngrams(
            words.dictionary, bucket_bits
        )
        ngram_counts = sum_segments(
            self._ngrams_per_word[self._words], self._words_per_text
        )
        self._sizes = np.maximum(ngram_counts, 1)

    def average(self, table: np.ndarray) -> np.ndarray:
        """Look up each n-gram in the bucket-indexed ``table`` and return the mean per text."""
        per_word = sum_segments(table[self._ngrams], self._ngrams_per_word)
        return (
            sum_segments(per_word[self._words], self._words_per_text).T / self._sizes
        ).T

    def spread(self, per_text: np.ndarray) -> np.ndarray:
        """Distribute each text's value across its buckets (the transpose of :meth:`average`)."""
        per_word = np.bincount(
            self._words, np.repeat(per_text / self._sizes, self._words_per_text)
        )
        return np.bincount(
            self._ngrams, np.repeat(per_word, self._ngrams_per_word), self._buckets
        )


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram embeddings and a two-class (clean, toxic) softmax layer."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def bags(self, texts: pa.Array) -> SubwordBags:
        return SubwordBags(texts, len(self.embeddings).bit_length() - 1)

    def probabilities(self, bags: SubwordBags) -> np.ndarray:
        """Return the probability of the toxic class for each text.

        It depends only on the difference between the two logits. This difference is linear, so it
        is computed before averaging, which cuts the cost by a factor of the embedding dimension.
        """
        margins = bags.average(self.embeddings @ np.diff(self.weights)[:, 0]) + np.diff(
            self.bias
        )
        return np.exp(-np.logaddexp(0, -margins))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the full texts of a size-limited, seeded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``. Null ids and labels other than 0 and 1 are ignored.
    Documents are deduplicated by id and treated as toxic if any of their labels is 1. Null text is
    treated as empty. With no labels, the model scores every text 0.5.
    """
    sample = _sample_labelled_docs(docs, labels, config)
    return fit_toxicity(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), config
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` in [0, 1] for each full ``text``, and ``predicted`` (1 if score >= 0.5).

    Null or empty text is scored from the bias alone. Rows are scored independently, and empty
    input returns an empty result.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        scores = model.probabilities(model.bags(texts))
        return [scores, (scores >= 0.5).astype(np.int32)]

    return with_computed_columns(
        docs, valid_utf8_text(), score_batch, "score double, predicted int"
    )


def fit_toxicity(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Jointly fit the embeddings and softmax layer by minimising cross-entropy over mini-batches.

    Embeddings use Adam with one scale per row, followed by group lasso shrinkage. Only n-grams with
    a consistent gradient direction stay non-zero, which prevents overfitting to individual texts.
    """
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
    weights = rng.standard_normal((config.dimensions, 2), np.float32)
    bias = np.zeros(2)
    model = ToxicityModel(embeddings, weights, bias)
    if not len(texts):
        return model
    text_chunks = list(iter_chunks(texts, _BATCH_BYTES))
    label_chunks = np.split(
        labels, lengths_to_offsets([len(chunk) for chunk in text_chunks])[1:-1]
    )
    batches = cycle(zip(map(model.bags, text_chunks), label_chunks, strict=True))
    # Upweight the minority class by the square root of the imbalance ratio.
    class_counts = np.bincount(labels, minlength=2) + 1
    class_weights = np.sqrt(class_counts.max() / class_counts)

    first_moment, second_moment = np.zeros((2, len(embeddings)), np.float32)
    softmax_grad_sq_sum = np.full(config.dimensions + 1, 1e-12)
    for step, (bags, targets) in enumerate(islice(batches, config.steps)):
        errors = (
            (model.probabilities(bags) - targets)
            * class_weights[targets]
            / len(targets)
        )
        bucket_errors = bags.spread(errors).astype(np.float32)
        softmax_gradient = np.append(bucket_errors @ embeddings, errors.sum())

        # An embedding's gradient is its bucket's error times the difference of the weight vectors.
        direction = np.diff(weights)[:, 0]
        learning_rate = config.learning_rate * (1 - step / config.steps)
        first_moment += (bucket_errors - first_moment) / 10
        second_moment += (bucket_errors**2 - second_moment) / min(step + 1, 100)
        step_sizes = (
            learning_rate * first_moment / (np.sqrt(second_moment) + _GRADIENT_FLOOR)
        )
        embeddings -= np.outer(step_sizes, direction / np.linalg.norm(direction))
        norms = np.sqrt(np.einsum("ij,ij->i", embeddings, embeddings))
        embeddings *= np.maximum(
            1 - learning_rate * config.shrinkage / (norms + 1e-12), 0
        )[:, None]

        softmax_grad_sq_sum += softmax_gradient**2
        update = _SOFTMAX_LEARNING_RATE * np.outer(
            softmax_gradient / np.sqrt(softmax_grad_sq_sum), [1, -1]
        )
        weights += update[:-1] / config.dimensions
        bias += update[-1]
    return model


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Collect ``text`` and ``toxic`` in seeded hash order, up to the document and byte limits."""
    doc_labels = checkpoint_to_parquet(
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", F.xxhash64(F.lit(config.seed), "doc_id"))
    )
    sampled_labels = sample_bottom_k(doc_labels, F.col("draw"), config.max_documents)
    sample = checkpoint_to_parquet(
        docs.select("doc_id", F.coalesce(valid_utf8_text(), F.lit("")).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("bytes", F.octet_length("text"))
        .filter(F.col("bytes") <= config.max_bytes)
    )
    sizes = sample.select("draw", "bytes").toArrow().sort_by("draw")
    overflow_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) > config.max_bytes
    ]
    capped_sample = (
        sample.filter(F.col("draw") < int(overflow_hashes[0]))
        if overflow_hashes.size
        else sample
    )
    return capped_sample.toArrow().sort_by("draw")


def _hash_ngrams(words: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each word in ``<`` and ``>``, and return the n-gram hash buckets and counts per word."""
    wrapped_words = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    lengths = pc.utf8_length(wrapped_words).to_numpy()
    padded_text = (
        flatten_text_bytes(wrapped_words)[0].tobytes().decode()
        + " " * NGRAM_LENGTHS[-1]
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
    chars_left = 1 - concat_ranges(1 - lengths, lengths)

    hashes = np.ones(len(chars_left), np.uint32)
    buckets = []
    for length in range(1, NGRAM_LENGTHS.stop):
        hashes = (
            hashes ^ (hashes >> 15) ^ code_points[length - 1 :][: len(chars_left)]
        ) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            buckets.append(hashes >> (32 - bucket_bits))
    within_word = chars_left[:, None] >= np.array(NGRAM_LENGTHS)
    ngram_counts = sum(np.maximum(lengths - length + 1, 0) for length in NGRAM_LENGTHS)
    return np.stack(buckets, axis=1)[within_word].view(np.int32), ngram_counts
