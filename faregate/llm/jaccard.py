"""Exact Jaccard similarity join of documents on their word shingles.

All matches between distinct sets are found by the metric-space join in ``metric_join``. However,
unrelated documents are at distance 1 from each other and from every pivot, so pivots cannot
separate them. The join therefore uses prefix filtering to start from many regions that together
cover every match: two matching sets share one of their rarest shingles, and the sets containing
such a shingle are assigned to the region of the most central one.

Only A to Z are lowercased, and words are split on ASCII whitespace. A text with fewer words than
the shingle width forms one shingle. Shingles are compared by 64-bit hash, and the similarity
threshold is inclusive. Null texts, texts with no words and rows with a null id never match. Rows
that share an id, such as duplicate rows, are treated as one document with the union of their
matches. Texts are never truncated, and empty input produces empty output.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.llm.arrays import lengths_to_offsets, concat_ranges, with_computed_columns
from faregate.llm.metric_join import MetricJoin
from faregate.llm.shingles import build_shingle_sets
from faregate.operators.components import connected_components
from faregate.operators.skew import skew_join
from faregate.scratch import checkpoint
from faregate.session import unique_column_name

BROADCAST_IDS = 1_000_000

_LEAST_EXTRA_PROBES = 8
# Truncate probe hashes to shrink the shuffle. A collision only adds a candidate to the join.
_PROBED_BITS = (1 << 48) - 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width, Jaccard threshold and the number of small sets compared per task."""

    width: int = 5
    threshold: float = 0.8
    task_sets: int = 2048

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be in (0, 1]."
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self, size: str) -> Column:
        """Return the minimum number of shingles a set of the given size shares with any match."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return F.expr(f"({size} * {numerator}L + {denominator - 1}) DIV {denominator}")

    def probes(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return how many of each set's lowest hashes to probe, and how many a match must share."""
        numerator, denominator = self.ratio.as_integer_ratio()

        def max_missing(size: np.ndarray) -> np.ndarray:
            return size * (denominator - numerator) // denominator

        def extra_probes(size: np.ndarray) -> np.ndarray:
            # Allow for shingles that a text shares with others by chance.
            return np.maximum(max_missing(size) // 2, size // 10) + _LEAST_EXTRA_PROBES

        min_overlap = sizes - max_missing(sizes)
        return np.minimum(max_missing(sizes) + extra_probes(sizes), sizes), np.minimum(
            extra_probes(min_overlap), min_overlap
        )


def find_jaccard_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and the smallest id in its cluster."""
    fingerprints = _fingerprint_shingle_sets(docs, similarity)
    components = connected_components(
        _build_similarity_edges(docs, fingerprints, similarity, every_link=False)
    )
    return skew_join(
        fingerprints, components.toDF("doc_id", "first"), ["doc_id"], "left"
    ).select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")
    )


def find_jaccard_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all matching pairs with ``doc_a < doc_b``, without expanding exact duplicates.

    Documents with identical sets are paired with the smallest id, which represents the group.
    """
    edges = _build_similarity_edges(
        docs, _fingerprint_shingle_sets(docs, similarity), similarity, every_link=True
    )
    return edges.selectExpr(
        "least(a, b) AS doc_a", "greatest(a, b) AS doc_b"
    ).distinct()


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row with the smallest id per cluster and all rows with a null id, unmodified."""
    fingerprints = _fingerprint_shingle_sets(docs, similarity)
    components = connected_components(
        _build_similarity_edges(docs, fingerprints, similarity, every_link=False)
    )
    ids_to_drop = checkpoint(
        components.filter("node != component").selectExpr("node AS doc_id")
    )
    duplicate_ids = checkpoint(
        _find_duplicate_ids(fingerprints).join(ids_to_drop, "doc_id", "left_anti")
    )
    unique_docs = _among(docs, ids_to_drop.union(duplicate_ids), "left_anti")
    if duplicate_ids.isEmpty():
        return unique_docs
    rank_col = unique_column_name(docs, "_number")
    dedup_window = Window.partitionBy("doc_id").orderBy(
        F.col("text").isNull(), F.xxhash64("text")
    )
    ranked = _among(docs, duplicate_ids, "left_semi").withColumn(
        rank_col, F.row_number().over(dedup_window)
    )
    return unique_docs.union(ranked.filter(F.col(rank_col) == 1).drop(rank_col))


def _among(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents on id. Broadcast small id tables to avoid shuffling texts."""
    ids = checkpoint(ids.toDF(unique_column_name(docs, "_id")))
    lookup = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return docs.join(lookup, F.col("doc_id") == F.col(ids.columns[0]), how)


def _find_duplicate_ids(fingerprints: DataFrame) -> DataFrame:
    id_counts = fingerprints.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    return id_counts.filter("count > 1").select("doc_id")


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def _fingerprint_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the size and a 128-bit digest of each row's shingle set."""

    def compute_fingerprints(texts: pa.Array) -> list:
        hashes, sizes = build_shingle_sets(texts, similarity.width)
        shingle_sets = (
            hashes[start:stop]
            for start, stop in pairwise(lengths_to_offsets(sizes).tolist())
        )
        return [
            sizes,
            [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets],
        ]

    schema = "n_shingles bigint, digest binary"
    return checkpoint(
        with_computed_columns(
            _select_texts(docs), F.col("text"), compute_fingerprints, schema
        ).drop("text")
    )


def _build_similarity_edges(
    docs: DataFrame,
    fingerprints: DataFrame,
    similarity: SimilarityConfig,
    every_link: bool,
) -> DataFrame:
    """Link exact duplicates to their representative, and similar representatives to each other."""
    texts = _select_texts(docs).filter("doc_id IS NOT NULL")
    fingerprints = fingerprints.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = checkpoint(
        fingerprints.groupBy("digest").agg(F.min("doc_id").alias("first"))
    )
    duplicate_edges = skew_join(fingerprints, representatives, ["digest"]).select(
        "doc_id", "first"
    )

    def compute_shingles(chunk: pa.Array) -> list[pa.Array]:
        hashes, sizes = build_shingle_sets(chunk, similarity.width)
        return [pa.ListArray.from_arrays(lengths_to_offsets(sizes), hashes)]

    isolated_ids = _find_isolated_docs(texts, fingerprints, similarity)
    candidate_ids = representatives.selectExpr("first AS doc_id").join(
        isolated_ids, "doc_id", "left_anti"
    )
    candidates = _among(texts, candidate_ids, "left_semi")
    shingle_sets = checkpoint(
        with_computed_columns(
            candidates, F.col("text"), compute_shingles, "shingles array<bigint>"
        ).select(F.monotonically_increasing_id().alias("set_no"), "doc_id", "shingles")
    )
    metric_join = MetricJoin(
        shingle_sets, similarity.ratio, every_link, similarity.task_sets
    )
    return (
        metric_join.links(_assign_initial_regions(shingle_sets, similarity))
        .union(duplicate_edges)
        .filter("a != b")
    )


def _find_isolated_docs(
    texts: DataFrame, fingerprints: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids of documents guaranteed to have no match, using only their lowest hashes.

    A match lacks at most ``max_missing`` of a set's shingles. The ``max_missing + extra_probes``
    lowest hashes of either set therefore include the ``extra_probes`` lowest shared hashes. Most
    sets have too many unique hashes in that prefix, so their other shingles are never shuffled.
    """

    def compute_probe_hashes(chunk: pa.Array) -> list[pa.Array]:
        hashes, sizes = build_shingle_sets(chunk, similarity.width)
        probe_counts, _ = similarity.probes(sizes)
        lowest_hashes = hashes[
            concat_ranges(lengths_to_offsets(sizes)[:-1], probe_counts)
        ]
        return [
            pa.ListArray.from_arrays(
                lengths_to_offsets(probe_counts), lowest_hashes & _PROBED_BITS
            )
        ]

    def compute_max_unique(sizes: pa.Array) -> list[np.ndarray]:
        probe_counts, min_shared = similarity.probes(sizes.to_numpy())
        return [probe_counts - min_shared]

    unique_counts = (
        with_computed_columns(
            texts, F.col("text"), compute_probe_hashes, "lowest array<bigint>"
        )
        .select("doc_id", F.explode("lowest").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("owned"))
    )
    doc_stats = fingerprints.groupBy("doc_id").agg(
        F.expr("max(n_shingles) n"), F.expr("count(*) rows")
    )
    single_row_docs = unique_counts.join(doc_stats.filter("rows = 1"), "doc_id")
    with_limits = with_computed_columns(
        single_row_docs, F.col("n"), compute_max_unique, "may_own bigint"
    )
    return with_limits.filter("owned > may_own").select("doc_id")


def _assign_initial_regions(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign sets to regions so that every matching pair shares at least one region.

    Prefix filter: after dropping its ``overlap - 1`` most frequent shingles, a set still contains
    the rarest shingle it shares with a match. Boilerplate therefore only groups sets that contain
    little else. Positional filter: a set is excluded from a shingle's region if, without its rarer
    shingles, it could not match even the smallest set with that shingle in its prefix.
    """
    set_shingles = shingle_sets.select("set_no", F.explode("shingles").alias("shingle"))
    frequencies = checkpoint(
        set_shingles.groupBy("shingle").count().filter("count > 1")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    prefix_length = F.size("shared") - similarity.least_overlap("size") + 1
    prefixes = checkpoint(
        skew_join(set_shingles, frequencies, ["shingle"])
        .groupBy("set_no")
        .agg(rarest_first.alias("shared"))
        .join(
            shingle_sets.select("set_no", "doc_id", F.size("shingles").alias("size")),
            "set_no",
        )
        .filter(prefix_length > 0)
        .select(
            "set_no",
            "doc_id",
            "size",
            (1 - F.size("shared") / F.col("size")).alias("oddness"),
            F.size("shared").alias("n_shared"),
            F.slice("shared", 1, prefix_length.cast("int")).alias("rare"),
        )
    )
    member_cols = ("set_no", "doc_id", "size", "oddness")
    prefixes = prefixes.select(
        *member_cols, "n_shared", F.posexplode("rare").alias("rarer", "shingle")
    )
    regions = prefixes.groupBy("shingle").agg(
        F.min(F.struct("oddness", "set_no"))["set_no"].alias("region"),
        F.min("size").alias("smallest"),
        F.count("*").alias("holders"),
    )
    p, q = similarity.ratio.as_integer_ratio()
    positional_filter = f"(n_shared - rarer) * {p + q}L >= (size + smallest) * {p}L"
    candidates = skew_join(prefixes, regions.filter("holders > 1"), ["shingle"])
    return (
        candidates.filter(positional_filter).select("region", *member_cols).distinct()
    )
