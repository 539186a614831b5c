"""Corpus reader and column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.sources.dataset import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of a dataset's ``documents``, ``embeddings`` or ``labels`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def valid_utf8_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD, so that Python can decode it."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def word_count() -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace. Null text has a count of 0."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` deterministically hashes to ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_bottom_k(df: DataFrame, hash_col: Column, k: int) -> DataFrame:
    """Return the ``k`` rows with the lowest values of a uniform 64-bit hash, sorted by hash.

    High hash values are filtered out first, since otherwise every task would emit ``k`` rows.
    """
    fraction = min(1, (2 * k + 100) / max(df.count(), 1))
    return (
        df.filter(hash_col <= (2 * fraction - 1) * 2.0**63).orderBy(hash_col).limit(k)
    )
