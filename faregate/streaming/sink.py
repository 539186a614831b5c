"""Idempotent streaming writes to stored tables.

None of the jobs sets a watermark, because rows arrive months late and must still be counted. State
is therefore kept in RocksDB rather than on the heap. It is held either for aggregations, where
partial aggregation reduces hot keys before the shuffle, or per individual action.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from faregate.operators.skew import repartition_for_compute
from faregate.session import is_local, session_settings, shuffle_partitions
from faregate.sources.tables import StoredTable, id_block

# Partition column of the sink tables. A batch rewrites only the partitions it touches.
PARTITION_COLUMN = "part"

BatchWriter = Callable[[DataFrame, int], None]

# A cluster may not have all its cores yet when a job first starts.
_MIN_CORES = 16
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each state store preallocates megabytes of disk on every start, regardless of size.
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class Sink:
    """A streaming job's output table and checkpoint location, which must be managed together.

    With a trigger ``interval`` such as ``"1 minute"`` the job keeps running. Without one it
    processes the available data and stops, and the next run resumes from the checkpoint.

    A table keyed by an id is partitioned into ranges of ``ids_per_part`` consecutive ids (default
    set by the job), wrapping around after ``max_parts`` partitions (default set by the table).
    Neither may change once the table contains data.

    A job has one state store per shuffle partition, up to ``max_stores`` (default set by the job).
    The checkpoint fixes this number on the first run.
    """

    spark: SparkSession
    table_name: str
    checkpoint_folder: str
    interval: str | None = None
    ids_per_part: int | None = None
    max_parts: int | None = None
    max_stores: int | None = None

    def for_small_state(self) -> Self:
        """Default to one state store per core, for jobs with far less state than input."""
        num_cores = max(self.spark.sparkContext.defaultParallelism, _MIN_CORES)
        return replace(self, max_stores=self.max_stores or num_cores)

    def part_of(
        self,
        id_col: str,
        default_ids_per_part: int = 64,
        suffixes: Sequence[str] = ("",),
    ) -> Column:
        """Return the given tables' partition expression, co-locating ids issued close in time."""
        num_partitions = self.max_parts or max(
            self.table(suffix).blocks() for suffix in suffixes
        )
        return id_block(
            id_col, self.ids_per_part or default_ids_per_part, num_partitions
        )

    def table(self, suffix: str = "") -> StoredTable:
        """Return the output table, or the auxiliary table with the given suffix."""
        return StoredTable(self.spark, self.table_name + suffix, PARTITION_COLUMN)

    def result(self) -> DataFrame:
        """Read the output table without its internal columns."""
        df = self.table().read()
        return df.select(
            *(c for c in df.columns if c != PARTITION_COLUMN and not c.startswith("_"))
        )

    def start(self, stream_df: DataFrame, write: BatchWriter) -> StreamingQuery:
        """Start the query in update mode, passing each micro-batch and its id to ``write``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write)
            .trigger(**trigger)
        )
        settings = _STATE_SETTINGS | _state_partitions(self.spark, self.max_stores)
        with session_settings(self.spark, settings):
            return writer.start(checkpointLocation=self.checkpoint_folder)

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        partition_expr: Column,
        keep: Column | None = None,
    ) -> StreamingQuery:
        """Upsert a streaming aggregation, retaining only rows that satisfy ``keep`` if given."""
        partitioned_df = updates_df.withColumn(PARTITION_COLUMN, partition_expr)
        table = self.table().create(partitioned_df.schema)
        return self.start(
            partitioned_df,
            cached(lambda batch_df, _: table.upsert(batch_df, keys, keep)),
        )


def _state_partitions(spark: SparkSession, max_stores: int | None) -> dict[str, str]:
    """Return settings that cap state stores at ``max_stores`` and, in local mode, the core count.

    Each state store adds a commit to every batch.
    """
    limits = [max_stores] if max_stores else []
    if is_local(spark):
        limits.append(spark.sparkContext.defaultParallelism)
    if not limits:
        return {}
    return {
        "spark.sql.shuffle.partitions": str(min(shuffle_partitions(spark), *limits))
    }


def cached(write: BatchWriter) -> BatchWriter:
    """Wrap a writer to persist each batch, so that repeated reads do not recompute it."""

    def write_cached(batch_df: DataFrame, batch_id: int) -> None:
        try:
            write(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return write_cached


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether :func:`merge_batch` committed this batch. Only the latest can be replayed."""
    return table.progress() == str(batch_id)


def merge_batch(
    table: StoredTable,
    batch_df: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch with the existing rows of the affected partitions, exactly once."""
    partitions = table.partitions_of(batch_df)
    if not is_batch_committed(table, batch_id):
        merged_df = merge_fn(
            table.read(partitions).unionByName(batch_df, allowMissingColumns=True)
        )
        table.swap_partitions(
            partitions,
            repartition_for_compute(merged_df, PARTITION_COLUMN),
            progress=str(batch_id),
        )
