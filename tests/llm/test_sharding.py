from collections import Counter

from pyspark.sql import functions as F

from faregate.llm.corpus import read_corpus
from faregate.llm.queries import document_shards
from faregate.llm.sharding import assign_shards, write_shards
from tests.llm.building import make_df, make_documents_df


def compute_expected_shards(rows, max_bytes, prefix=""):
    """Map each ID to its shard by recursively splitting ``(id, bits, size)`` rows on hash prefix."""
    if len(rows) < 2 or sum(size for _, _, size in rows) <= max_bytes:
        return {doc_id: f"s{prefix}" for doc_id, _, _ in rows}
    left_shards, right_shards = (
        compute_expected_shards(
            [row for row in rows if row[1].startswith(child_prefix)],
            max_bytes,
            child_prefix,
        )
        for child_prefix in (prefix + "0", prefix + "1")
    )
    return left_shards | right_shards


def collect_shard_assignments(docs_df, max_bytes):
    return dict(assign_shards(docs_df, max_bytes).select("doc_id", "shard").collect())


def test_only_oversized_buckets_are_split_across_multiple_levels(spark, as_if_large):
    docs_df = make_documents_df(
        spark, ["é" * (500 if n % 400 == 0 else n % 40) for n in range(3000)]
    )
    hashed_rows = docs_df.select(
        "doc_id", F.xxhash64("doc_id", "text"), F.octet_length("text")
    ).collect()
    rows = [(doc_id, f"{key % 2**64:064b}", size) for doc_id, key, size in hashed_rows]
    for max_bytes in (500, 20_000, 10**6):
        assert collect_shard_assignments(docs_df, max_bytes) == compute_expected_shards(
            rows, max_bytes
        )


def test_adding_documents_only_moves_existing_ones_to_child_shards(spark):
    docs_df = make_documents_df(spark, ["x" * (n % 50) for n in range(1100)])
    before = collect_shard_assignments(docs_df.filter("doc_id < 1000"), 900)
    after = collect_shard_assignments(docs_df, 900)
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 500 < sum(after[doc_id] == shard for doc_id, shard in before.items()) < 1000


def test_duplicate_rows_are_split_into_shards_within_size_limit(spark):
    rows = (
        [(1, "x" * 30)] * 100
        + [(None, "y" * 70)] * 5
        + [(n, "z" * 10) for n in range(2, 50)]
    )
    sharded_df = assign_shards(make_df(spark, rows, "doc_id int, text string"), 100)
    sizes = [
        size
        for _, size in sharded_df.groupBy("shard")
        .agg(F.sum(F.length("text")))
        .collect()
    ]
    assert max(sizes) <= 100
    assert sum(sizes) == sum(len(text) for _, text in rows)


def test_edge_case_rows_round_trip_with_one_file_per_shard(
    spark, odd_dir, tmp_path, as_if_large
):
    docs_df = read_corpus(spark, odd_dir)
    written_df = write_shards(docs_df, str(tmp_path / "shards"), 700)
    shard_columns = ("shard", "shard_depth")
    assert Counter(written_df.drop(*shard_columns).collect()) == Counter(
        docs_df.drop(*shard_columns).collect()
    )
    shard_stats = (
        written_df.groupBy("shard")
        .agg(F.sum(F.octet_length("text")), F.count("*"))
        .collect()
    )
    assert all(
        (size or 0) <= 700 or row_count == 1 for _, size, row_count in shard_stats
    )
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == len(shard_stats)


def test_query_returns_every_document(spark, data_dir, empty_dir):
    assert (
        document_shards(spark, data_dir).count() == read_corpus(spark, data_dir).count()
    )
    assert document_shards(spark, empty_dir).count() == 0
