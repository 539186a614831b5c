"""Secret scanning with a random forest classifier to filter out false positives.

High-recall regexes extract candidates: assigned values, long tokens and private key blocks. Most
are checksums, ids, names or placeholders. A random forest trained on labelled findings separates
these from real secrets using length, character class transitions and dictionary coverage, along
with tokens from the path and the surrounding context.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.arrays import with_computed_columns
from faregate.llm.corpus import sample_bottom_k, valid_utf8_text
from faregate.scratch import checkpoint

CONTEXT_CHARS = 48
# Allowed lengths of dictionary words.
WORD_LENGTHS = range(4, 17)
FINDING_COLUMNS = ("path", "before", "value", "after")

_CANDIDATE = re.compile(
    r"""(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)"""
    r"""|[=:] ?["']?([^\s"',;=:/(][^\s"',;@(]{5,}+)"""
    r"""|(?<![\w+/-])([\w+/-]{16,}+)(?! ?[=:] ?["'\w])""",
    re.ASCII,
)
_PLAIN_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_TRAINING_TASKS = 4


@dataclass(frozen=True)
class SecretModel:
    """A trained secret classifier. If ``forest`` is None, every candidate scores ``prior``."""

    dictionary: frozenset[str]
    forest: PipelineModel | None
    prior: float


def build_corpus_dictionary(docs: DataFrame, size: int = 20_000) -> frozenset[str]:
    """Return the ``size`` most frequent words in the corpus, breaking ties alphabetically."""
    words = F.regexp_extract_all("text", F.lit(f"[A-Za-z]{{{WORD_LENGTHS[0]},}}"), 0)
    word_counts = checkpoint(
        docs.select(F.explode(words).alias("word"))
        .filter(F.length("word") <= WORD_LENGTHS[-1])
        .groupBy(F.lower("word").alias("word"))
        .count()
    )
    # Filter out rare words first; otherwise every task would return its own full top-k list.
    histogram = word_counts.groupBy(F.floor(F.log2("count"))).agg(
        F.min("count"), F.count("*")
    )
    min_count = num_words = 0
    for _, min_count, bin_size in sorted(histogram.collect(), reverse=True):
        if (num_words := num_words + bin_size) >= size:
            break
    top_words = (
        word_counts.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(size)
    )
    return frozenset(row.word for row in top_words.collect())


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Return one row per candidate: ``doc_id, path, start, end, before, value, after``.

    ``path`` names the column holding the document's source. Offsets are in code points, and ``end``
    is exclusive. Null and empty texts produce no candidates, null ids and paths are preserved,
    and duplicate rows produce duplicate candidates.
    """
    texts = docs.select("doc_id", F.col(path).cast("string").alias("path"), "text")

    def extract_candidates(batch: pa.Array) -> list[list]:
        return [[list(_iter_candidates(text or "")) for text in batch.to_pylist()]]

    fields = "start: int, end: int, before: string, value: string, after: string"
    candidates = with_computed_columns(
        texts, valid_utf8_text(), extract_candidates, f"found array<struct<{fields}>>"
    )
    return candidates.select("doc_id", "path", F.inline("found"))


def train_secret_filter(
    findings: DataFrame,
    dictionary: frozenset[str],
    max_findings: int = 100_000,
    num_trees: int = 40,
    context_vocab_size: int = 200,
) -> SecretModel:
    """Fit the random forest on a hash-based sample of at most ``max_findings`` labelled findings.

    ``findings`` has ``path, before, value, after`` and the boolean label ``is_secret``. Rows are
    deduplicated, those missing a label or value are dropped, and other nulls are treated as empty
    strings. Training requires both classes: with only one, every candidate gets that label, and
    with no training data, every candidate is classified as a secret.
    """
    labelled_df = checkpoint(
        findings.select(
            *FINDING_COLUMNS, F.col("is_secret").cast("double").alias("label")
        )
        .filter("label IS NOT NULL AND value != ''")
        .distinct()
    )
    sampled_df = sample_bottom_k(
        labelled_df, F.xxhash64(*labelled_df.columns), max_findings
    )
    # Bagging depends on row position, so fixed partitioning gives the same model on any cluster.
    train_df = checkpoint(sampled_df.repartition(_TRAINING_TASKS))
    prior = train_df.agg(F.coalesce(F.avg("label"), F.lit(1.0))).first()[0]
    if prior in (0, 1):
        return SecretModel(dictionary, None, prior)

    features_df = checkpoint(extract_finding_features(train_df, dictionary))
    word_counts = (
        features_df.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    top_words = (
        word_counts.orderBy(F.desc("count"), "word").limit(context_vocab_size).collect()
    )
    stages = [
        CountVectorizerModel.from_vocabulary(
            [row.word for row in top_words], "words", "context"
        ),
        VectorAssembler(inputCols=["shape", "context"], outputCol="features"),
        RandomForestClassifier(
            numTrees=num_trees, maxDepth=20, featureSubsetStrategy="onethird", seed=0
        ),
    ]
    return SecretModel(dictionary, Pipeline(stages=stages).fit(features_df), prior)


def score_findings(findings: DataFrame, model: SecretModel) -> DataFrame:
    """Add the model's ``score``, from 0 to 1, to the output of :func:`find_candidates`."""
    if model.forest is None:
        return findings.withColumn("score", F.lit(model.prior))
    # Pack the input columns into a struct to avoid name collisions with the pipeline's columns.
    packed_df = findings.drop("score").select(
        F.struct("*").alias("row"), *FINDING_COLUMNS
    )
    predictions = model.forest.transform(
        extract_finding_features(packed_df, model.dictionary)
    )
    return predictions.select(
        "row.*", vector_to_array(F.col("probability"))[1].alias("score")
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: str = "source", min_score: float = 0.5
) -> DataFrame:
    """Scan each document's full text and return its candidates with ``score`` and ``is_secret``.

    ``min_score`` is inclusive. Extra columns are ignored, and empty input produces empty output.
    """
    scored_df = score_findings(find_candidates(docs, path), model)
    return scored_df.withColumn("is_secret", F.col("score") >= min_score)


def extract_finding_features(
    findings: DataFrame, dictionary: frozenset[str]
) -> DataFrame:
    """Add the ``shape`` (numeric features of the value) and ``words`` (context tokens) columns."""

    def extract_features(batch: pa.Array) -> list[list]:
        rows = batch.to_pylist()
        return [
            [_extract_shape_features(row["value"], dictionary) for row in rows],
            [_words(**row) for row in rows],
        ]

    finding = F.struct(
        *(F.coalesce(name, F.lit("")).alias(name) for name in FINDING_COLUMNS)
    )
    features_df = with_computed_columns(
        findings, finding, extract_features, "shape array<double>, words array<string>"
    )
    # Without size metadata, VectorAssembler would run the whole scan just to infer the vector size.
    metadata = {
        "ml_attr": {"num_attrs": len(_extract_shape_features("sample", dictionary))}
    }
    return features_df.withColumn(
        "shape", array_to_vector(F.col("shape"))
    ).withMetadata("shape", metadata)


def dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the maximum fraction of ``value`` covered by non-overlapping dictionary words."""
    lowered, covered = value.lower(), [0]
    for end in range(1, len(lowered) + 1):
        match_lengths = (
            n for n in WORD_LENGTHS if n <= end and lowered[end - n : end] in dictionary
        )
        covered.append(
            max([covered[-1], *(covered[end - n] + n for n in match_lengths)])
        )
    return covered[-1] / len(lowered)


def _iter_candidates(text: str) -> Iterator[tuple[int, int, str, str, str]]:
    for match in _CANDIDATE.finditer(text):
        start, end = match.span(match.lastindex)
        if start > match.start() or not _PLAIN_WORD.fullmatch(match[0]):
            before = text[max(0, start - CONTEXT_CHARS) : start]
            yield start, end, before, text[start:end], text[end : end + CONTEXT_CHARS]


def _extract_shape_features(value: str, dictionary: frozenset[str]) -> list[float]:
    """Return length, entropy, dictionary coverage, and character class and transition ratios."""
    predicates = (str.islower, str.isupper, str.isdigit, bool)
    classes = [
        next(n for n, predicate in enumerate(predicates) if predicate(char))
        for char in value
    ]
    transitions = Counter(pairwise(classes))
    code_point_deltas = Counter(ord(b) - ord(a) for a, b in pairwise(value))
    counts = [
        *(classes.count(n) for n in range(len(predicates))),
        *(
            transitions[a, b]
            for a in range(len(predicates))
            for b in range(len(predicates))
        ),
        code_point_deltas[0],
        code_point_deltas[1],
        sum(char in "0123456789abcdefABCDEF" for char in value),
    ]
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    coverage = dictionary_coverage(value, dictionary)
    return [len(value), entropy, coverage, *(count / len(value) for count in counts)]


def _words(path: str, before: str, value: str, after: str) -> list[str]:
    """Return tagged tokens for the value's prefix, the path and the nearest context words."""
    path_words, words_before, words_after = (
        _NAME_PART.findall(text) for text in (path, before, after)
    )
    groups = {
        "path": path_words,
        "key": words_before[-1:],
        "near": words_before[-3:] + words_after[:2],
    }
    tokens = {
        f"{tag}:{word.lower()}" for tag, words in groups.items() for word in words
    }
    return [f"opens:{value[:4]}", *sorted(tokens)]
