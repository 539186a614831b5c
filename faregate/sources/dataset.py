"""Read and write helpers for a dataset: a folder with one Parquet file or folder per table."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from faregate.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a dataset."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a dataset with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a dataset."""
    return [read_table(spark, data_dir, name) for name in names]


def filter_with_file_pruning(df: DataFrame, condition: Column) -> DataFrame:
    """Filter with file pruning where Parquet predicate pushdown is unavailable.

    This applies to ``timestamp_ntz`` columns, for example. A first pass reads only the condition's
    columns to find files with matching rows. The other columns are read only from those files.
    """
    filtered_df = df.filter(condition)
    try:
        df.metadataColumn("_metadata")
    except AnalysisException:
        return filtered_df
    file_hash_expr = "xxhash64(_metadata.file_path)"
    hashes = [
        f"{row[0]}L"
        for row in filtered_df.selectExpr(file_hash_expr).distinct().collect()
    ]
    return filtered_df.filter(
        f"{file_hash_expr} IN ({', '.join(hashes)})" if hashes else "false"
    )


def write_parquet(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back, preserving column order."""
    df.write.partitionBy(*partition_by).parquet(folder)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    quoted_columns = (f"`{name.replace('`', '``')}`" for name in df.columns)
    return stored_df.select(*quoted_columns) if partition_by else stored_df
