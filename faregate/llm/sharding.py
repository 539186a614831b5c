"""Document sharding by extendible hashing (Fagin et al., 1979).

A shard holds the documents that share a hash prefix. Starting from the empty prefix, a bucket is
split on the next bit only if it exceeds the byte limit. As the corpus grows, documents therefore
keep their shard assignment as long as that shard stays within the limit.

The directory is a table organised into eight-bit pages: each slot points to either a bucket or a
page for the next eight bits. A deep bucket thus adds a page instead of doubling the directory.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.operators.ordering import with_row_index
from faregate.operators.skew import skew_join
from faregate.scratch import checkpoint, checkpoint_to_parquet
from faregate.session import shuffle_partitions, unique_column_name
from faregate.sources.dataset import write_parquet

PAGE_BITS = 8
HASH_BITS = 64


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Add each document's ``shard`` and ``shard_depth``, the shard's prefix length in bits.

    A shard holds at most ``max_bytes`` of UTF-8 text, unless it consists of a single oversized
    document. Shard names are ``s`` followed by the hash prefix, e.g. ``s0110``.

    The hash covers the id and text, either of which may be null. Null and empty texts count as zero
    bytes. Duplicate rows share a hash, so if they overflow a bucket they are distributed across
    overflow shards such as ``s0110-2``. Empty input produces empty output.
    """
    if max_bytes < 1:
        raise ValueError("A shard must hold at least one byte.")
    key_col, slot_col, entry_col, bucket_col = (
        unique_column_name(docs, n) for n in ("_key", "_slot", "_entry", "_bucket")
    )
    hashed_df = docs.withColumns(
        {key_col: F.xxhash64("doc_id", "text"), bucket_col: F.lit(None)}
    )
    sizes = hashed_df.select(
        key_col, F.coalesce(F.octet_length("text"), F.lit(0))
    ).toDF("key", "bytes")
    for bits, slots in build_directory(sizes, max_bytes).items():
        joined_df = skew_join(
            hashed_df.withColumn(slot_col, _hash_prefix(key_col, bits)),
            slots.toDF(slot_col, entry_col),
            [slot_col],
            "left",
        )
        hashed_df = joined_df.withColumn(
            bucket_col, F.coalesce(bucket_col, entry_col)
        ).drop(slot_col, entry_col)

    bucket = F.col(bucket_col)
    sharded_df = hashed_df.withColumns(
        {"shard": bucket["name"], "shard_depth": bucket["depth"]}
    )
    # Round-robin on the row index to spread a bucket's rows evenly across its overflow shards.
    overflow_df = with_row_index(
        sharded_df.filter(bucket["shards"] > 1), [key_col], slot_col
    )
    reassigned_df = overflow_df.withColumn(
        "shard", F.concat_ws("-", "shard", F.col(slot_col) % bucket["shards"])
    )
    return (
        sharded_df.filter(bucket["shards"] == 1)
        .union(reassigned_df.drop(slot_col))
        .drop(key_col, bucket_col)
    )


def write_shards(docs: DataFrame, output_dir: str, max_bytes: int) -> DataFrame:
    """Write one Parquet file per shard to a new directory and return the data read back from it.

    Each partition covers an equal hash range, so tasks write roughly the same number of bytes.
    """
    num_partitions = shuffle_partitions(docs.sparkSession)
    prefix = F.conv(
        F.concat(F.lit("0"), F.regexp_extract("shard", "s([01]*)", 1)), 2, 10
    )
    overflow_idx = F.coalesce(
        F.regexp_extract("shard", "-(.*)", 1).try_cast("bigint"), F.lit(0)
    )
    partition_id = (
        F.floor(prefix.cast("double") / F.pow(2.0, "shard_depth") * num_partitions)
        + overflow_idx
    )
    partitioned_df = assign_shards(docs, max_bytes).repartitionById(
        num_partitions, (partition_id % num_partitions).cast("int")
    )
    return write_parquet(partitioned_df, output_dir, "shard")


def build_directory(sizes: DataFrame, max_bytes: int) -> dict[int, DataFrame]:
    """Map each prefix length in use to a DataFrame of ``slot`` and ``bucket``.

    ``sizes`` has the columns ``key`` and ``bytes``. Each pass resolves eight hash bits, and the
    next pass processes only the rows in slots that are still oversized.
    """
    directory = {}
    for bits in range(PAGE_BITS, HASH_BITS + 1, PAGE_BITS):
        sizes = checkpoint(sizes).withColumn("slot", _hash_prefix("key", bits))
        slot_stats = sizes.groupBy("slot").agg(
            F.sum("bytes").alias("bytes"),
            F.count("*").alias("rows"),
            F.when(F.min("key") == F.max("key"), 1).otherwise(2).alias("keys"),
        )
        pages = slot_stats.withColumn("page", F.shiftrightunsigned("slot", PAGE_BITS))
        depths = range(bits - PAGE_BITS, bits + 1)
        shallowest_bucket = F.coalesce(
            *(_bucket_at_depth(depth, bits, max_bytes) for depth in depths)
        )
        slots = checkpoint_to_parquet(
            pages.repartition("page").select("slot", shallowest_bucket.alias("bucket"))
        )

        oversized_df, resolved_df = (
            slots.filter(f"bucket IS {state}") for state in ("NULL", "NOT NULL")
        )
        all_resolved = oversized_df.isEmpty()
        if all_resolved or not resolved_df.isEmpty():
            directory[bits] = resolved_df
        if all_resolved:
            break
        sizes = skew_join(sizes, oversized_df.select("slot"), ["slot"], "left_semi")
    return directory


def _hash_prefix(key_col: str, bits: int) -> Column:
    return F.shiftrightunsigned(key_col, HASH_BITS - bits)


def _bucket_at_depth(depth: int, bits: int, max_bytes: int) -> Column:
    """Return the bucket struct for a slot's first ``depth`` bits, or null if it must be split."""
    prefix = F.shiftrightunsigned("slot", bits - depth)
    bucket_window = Window.partitionBy("page", prefix)
    num_bytes, num_rows, num_keys = (
        F.sum(name).over(bucket_window) for name in ("bytes", "rows", "keys")
    )
    rows_per_shard = F.greatest(
        F.floor(F.try_divide(F.lit(max_bytes), num_bytes / num_rows)), F.lit(1)
    )
    bucket = F.struct(
        F.concat(F.lit("s"), F.lpad(F.bin(prefix), depth, "0")).alias("name"),
        F.lit(depth).alias("depth"),
        F.when(num_bytes > max_bytes, F.ceil(num_rows / rows_per_shard))
        .otherwise(1)
        .alias("shards"),
    )
    return F.when((num_bytes <= max_bytes) | (num_keys == 1), bucket)
