"""Replay historical data through a streaming job for backfills and testing."""

from collections.abc import Callable, Iterable, Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from faregate.functions.dates import timestamp_ntz_literal
from faregate.operators.columns import union_by_name
from faregate.scratch import scratch_folder
from faregate.sources import files

DELIVERIES = 3

_FILE_KEY = "xxhash64(_metadata.file_path)"
# A glob pattern that never matches a file name.
_NO_FILE = "/"


def watch_table(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def compute_arrival_boundaries(
    df: DataFrame, arrival_col: str, num_deliveries: int = DELIVERIES
) -> list[datetime]:
    """Return the timestamp quantiles that split a table into roughly equal deliveries."""
    quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
    if not quantiles:
        return []
    return df.agg(F.percentile_approx(arrival_col, quantiles, 100)).first()[0] or []


def replay_table(
    df: DataFrame,
    arrival_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_deliveries: int = DELIVERIES,
    stored_at: str | None = None,
) -> None:
    """Replay a table in ``arrival_col`` order, calling ``start_query`` after each delivery.

    The query is restarted for each delivery, so it resumes from its checkpoint.
    If ``df`` is an unmodified read of a Parquet file or folder, pass that path as ``stored_at`` to
    stream from it directly instead of from a copy. The data must not change during the replay.
    """
    spark = df.sparkSession
    boundaries = compute_arrival_boundaries(df, arrival_col, num_deliveries)
    delivery_expr = sum(
        (
            (F.col(arrival_col) > timestamp_ntz_literal(ts)).cast("int")
            for ts in boundaries
        ),
        F.lit(0),
    )
    if stored_at:
        for stream_df in _streams_in_place(
            df, stored_at, delivery_expr, num_deliveries
        ):
            start_query(stream_df).awaitTermination()
        return
    staging_dir = scratch_folder(spark, "waiting")
    input_dir = scratch_folder(spark, "inbox")
    df.withColumn("delivery", delivery_expr).write.partitionBy("delivery").parquet(
        staging_dir
    )
    partition_dirs = files.list_subfolders(spark, staging_dir)
    deliveries = (
        {f"delivery={index}"}.intersection(partition_dirs)
        for index in range(num_deliveries)
    )
    replay_deliveries(
        spark,
        staging_dir,
        input_dir,
        deliveries,
        lambda: start_query(watch_table(spark, input_dir, df.schema)),
    )


def _streams_in_place(
    df: DataFrame, path: str, delivery_expr: Column, num_deliveries: int
) -> Iterator[DataFrame]:
    """Yield one stream per delivery, exposing the stored table's rows delivered so far.

    A file source reads each file only once, but a file can contain rows from several deliveries.
    Each delivery therefore gets its own source, which matches no files until the delivery is due
    and then skips files that contain none of its rows.
    """
    spark = df.sparkSession
    # File streams require a folder or a glob. Appending empty braces turns a file path into a glob.
    source_path = path + "{}" if files.is_file(spark, path) else path
    file_deliveries = (
        df.groupBy(F.expr(_FILE_KEY)).agg(F.collect_set(delivery_expr)).collect()
    )

    def read_delivery(index: int, is_due: bool) -> DataFrame:
        skipped_keys = [
            f"{file_key}L"
            for file_key, indices in file_deliveries
            if index not in indices
        ]
        glob_filter = (
            "*" if is_due and len(skipped_keys) < len(file_deliveries) else _NO_FILE
        )
        reader = spark.readStream.schema(df.schema).option(
            "pathGlobFilter", glob_filter
        )
        delivery_df = reader.parquet(source_path).filter(delivery_expr == index)
        return (
            delivery_df.filter(f"{_FILE_KEY} NOT IN ({', '.join(skipped_keys)})")
            if skipped_keys
            else delivery_df
        )

    for latest_index in range(num_deliveries):
        yield union_by_name(
            read_delivery(index, index <= latest_index)
            for index in range(num_deliveries)
        )


def replay_deliveries(
    spark: SparkSession,
    staging_dir: str,
    input_dir: str,
    deliveries: Iterable[Iterable[str]],
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Move each delivery from ``staging_dir`` to ``input_dir`` and run the query to completion."""
    files.make_folder(spark, input_dir)
    for relative_paths in deliveries:
        for path in relative_paths:
            files.move(spark, f"{staging_dir}/{path}", f"{input_dir}/{path}")
        start_query().awaitTermination()
