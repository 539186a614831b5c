"""Join and partitioning utilities for handling data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.session import shuffle_partitions, unique_column_name

# With this many narrow rows, each sort or aggregation in a task uses tens of MB of memory.
ROWS_PER_TASK = 400_000

# Number of keys the frequent-items sketch tracks per task, capped at Spark's maximum.
_SKETCH_ITEMS_PER_TASK = 50
_MAX_SKETCH_ITEMS = 1_000_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, or round-robin without them, to parallelise expensive per-row work.

    Adaptive query execution (AQE) sizes tasks by their input and would run a small table in one.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def estimate_partition_count(df: DataFrame) -> int:
    """Count the rows of ``df`` and return a partition count that bounds the rows per task.

    AQE sizes partitions by compressed bytes, which can put millions of narrow rows in one task.
    """
    return max(
        shuffle_partitions(df.sparkSession), math.ceil(df.count() / ROWS_PER_TASK)
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    balanced: bool = False,
) -> DataFrame:
    """Join like ``df.join(lookup_df, on, how)``, spreading hot keys across tasks.

    ``lookup_df`` is broadcast if it is small enough. Otherwise a frequent-items sketch finds the
    keys in ``df`` that exceed one partition's share of rows. Those keys are salted across as many
    partitions as they need, and only their lookup rows are replicated. Spark's built-in skew
    handling does not apply when a join input comes directly from an aggregation or the result
    feeds one.

    The salt is derived from the input partition id. This splits even exact duplicates and, unlike
    a random salt, is deterministic across task retries.

    The sketch costs a pass over ``df``. Set ``balanced`` to skip it when no key can be hot.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Copied lookup rows would show in a {how} join.")
    keys = list(on)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)

    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    hot_keys = {} if balanced or fits_broadcast(df) else _hot_keys(df, key_hash)
    if not hot_keys:
        return df.join(lookup_df, keys, how)

    map_entries = ", ".join(
        f"{key}L, {num_partitions}" for key, num_partitions in hot_keys.items()
    )
    num_salts = F.coalesce(
        F.try_element_at(F.expr(f"map({map_entries})"), key_hash), F.lit(1)
    )
    salt_col = unique_column_name(df, "_salt")
    salted_df = df.withColumn(salt_col, F.pmod(F.spark_partition_id(), num_salts))
    replicated_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def _hot_keys(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map the hash of each hot key to the number of partitions its rows need.

    There are fewer hot keys than partitions, so a top-k of the partition count covers them all.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    max_items_tracked = min(_SKETCH_ITEMS_PER_TASK * num_partitions, _MAX_SKETCH_ITEMS)
    frequent_keys, total_rows = (
        df.select(key_hash.alias("key"))
        .selectExpr(
            f"approx_top_k(key, {num_partitions}, {max_items_tracked})", "count(*)"
        )
        .first()
    )
    rows_per_partition = total_rows / num_partitions
    return {
        key: math.ceil(n / rows_per_partition)
        for key, n in frequent_keys
        if n > rows_per_partition
    }
