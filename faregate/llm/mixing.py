"""Mix sources to target weights with capped water-filling, using only DataFrame operations.

A word budget is allocated across sources by weight. Any source that would exceed the epoch limit
is capped, and its excess is redistributed to the others until no source exceeds its cap.
Each document is then repeated once per full epoch of its source. For the fractional epoch,
documents are ordered by a seeded hash and sampled until the target is met.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.llm.corpus import word_count
from faregate.operators.ordering import (
    assign_range_slices,
    with_preceding_aggregates,
    with_row_index,
)
from faregate.operators.skew import skew_join
from faregate.scratch import checkpoint, checkpoint_to_parquet
from faregate.session import unique_column_name


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = checkpoint(docs.select("source").distinct())
    indexed_sources = with_row_index(sources, [F.asc_nulls_last("source")], "number")
    weight = F.get(
        F.lit([float(x) for x in weight_cycle]),
        (F.col("number") % len(weight_cycle)).cast("int"),
    )
    return indexed_sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Add each document's repeat count for a mix of ``share`` times the corpus word count.

    ``weights`` has columns ``source`` and ``weight``. Adds ``size`` (in words), the source-level
    ``source_size`` and ``target``, and ``repeats``. Each source is within half a document of its
    target. If the budget exceeds the combined caps, every weighted source stops at its cap.

    A null source is treated as a regular source. Sources with no words or no positive weight are
    not sampled. Null and empty texts have size 0. Rows with the same id and size, such as
    duplicates, are all counted and get the same repeat count. The result depends on the seed but
    not on partitioning. Empty input produces empty output.
    """
    plan_col = unique_column_name(docs, "_mix")
    planned = _with_mix_plan(docs, plan_col, weights, share, max_epochs, seed)
    output_fields = ("size", "source_size", "target", "repeats")
    return planned.withColumns(
        {field: F.col(plan_col)[field] for field in output_fields}
    ).drop(plan_col)


def mix_sources(
    docs: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Return the mixed dataset, repeating each row unchanged as specified by :func:`plan_mix`."""
    plan_col = unique_column_name(docs, "_mix")
    copies = F.explode(F.array_repeat(F.lit(0), F.col(plan_col)["repeats"]))
    planned = _with_mix_plan(docs, plan_col, weights, share, max_epochs, seed)
    return planned.withColumn(plan_col, copies).drop(plan_col)


def _with_mix_plan(
    docs: DataFrame,
    plan_col: str,
    weights: DataFrame,
    share: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Add the :func:`plan_mix` columns as a single struct column named ``plan_col``."""
    if share < 0 or max_epochs <= 0:
        raise ValueError(
            "The share must not be negative, and the epochs must be positive."
        )

    def sampling_hash(size_col: Column | str) -> Column:
        return F.xxhash64(F.lit(seed), "doc_id", size_col)

    doc_sizes = checkpoint(
        docs.select("doc_id", _source_key().alias("key"), word_count().alias("size"))
    ).select("key", "size", sampling_hash("size").alias("draw"))
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    sources = checkpoint(
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
        .withColumn("weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0)))
    )
    source_plans = _with_sampling_cutoff(
        _water_fill(sources, share, max_epochs), doc_sizes
    )

    key_col = unique_column_name(docs, "_key")
    size_col = unique_column_name(docs, "_size")
    plan = F.col(plan_col)
    lookup = checkpoint_to_parquet(
        source_plans.select(F.col("key").alias(key_col), F.struct("*").alias(plan_col))
    )
    joined = skew_join(
        docs.withColumns({key_col: _source_key(), size_col: word_count()}),
        lookup,
        [key_col],
    )
    repeats = plan["epochs"] + F.when(
        sampling_hash(size_col) <= plan["last_draw"], 1
    ).otherwise(0)
    doc_plan = plan.withField("size", F.col(size_col)).withField("repeats", repeats)
    return joined.withColumn(plan_col, doc_plan).drop(key_col, size_col)


def _source_key() -> Column:
    """Return a non-null join key for ``source``."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count and number of full ``epochs``.

    The water level is the word count per unit of weight. Each iteration finds the sources at their
    cap, then raises the level to redistribute the remaining budget. Only aggregates are collected.
    """
    cap = F.col("source_size") * float(max_epochs)
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("weight") * level >= cap)
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        level = max(level, (share * total_words - capped_words) / uncapped_weight)
        prev_num_capped = num_capped

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    targets = sources.withColumn("target", F.least(cap, F.col("weight") * level))
    return targets.withColumn("epochs", epochs)


def _with_sampling_cutoff(targets: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add the largest hash sampled in each source's fractional epoch, or null if none is sampled.

    The cumulative word count is computed in range slices to spread large sources across tasks.
    """
    sliced = assign_range_slices(doc_sizes, ["key", "draw"])
    running_totals = with_preceding_aggregates(
        sliced, ["key"], ["draw"], {"before": (F.sum, F.col("size"))}
    )
    remainders = checkpoint_to_parquet(
        targets.selectExpr("key", "target - epochs * source_size AS wanted")
    )
    cutoffs = (
        skew_join(running_totals, remainders, ["key"])
        .filter("coalesce(before, 0) + size / 2 < wanted")
        .groupBy("key")
        .agg(F.max("draw").alias("last_draw"))
    )
    return targets.join(cutoffs, "key", "left")
