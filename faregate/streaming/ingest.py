"""Streaming jobs that ingest export files, deduplicate rows and track corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faregate.analytics.edits import is_delete, is_set, usable_edits
from faregate.functions.bands import band_labels
from faregate.functions.dates import year_month_key
from faregate.operators.cleaning import clean_fields
from faregate.operators.columns import null_safe_join_conditions
from faregate.operators.skew import skew_join
from faregate.schema import REPORT_KEY
from faregate.sources import files
from faregate.sources.exports import read_exports
from faregate.sources.tables import StoredTable
from faregate.streaming.sink import PARTITION_COLUMN, Sink, cached


def ingest_exports(
    folder: str, sink: Sink, files_per_batch: int = 1000
) -> StreamingQuery:
    """Clean each new export file in ``folder`` and append it to a table partitioned by year.

    Each micro-batch has its own subpartition within a year, which is overwritten on replay.
    """

    def read_batch(paths: list[str], batch_id: int) -> DataFrame:
        cleaned_df = clean_fields(read_exports(sink.spark, folder, paths))
        return cleaned_df.withColumn(PARTITION_COLUMN, F.lit(batch_id))

    schema = read_batch([], 0).schema
    table = StoredTable(sink.spark, sink.table_name).create(
        schema, subdivide_by=[PARTITION_COLUMN]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append_once(
            read_batch([row.path for row in batch_df.collect()], batch_id)
        )

    return sink.start(
        files.watch_paths(sink.spark, folder, files_per_batch), write_batch
    )


def remove_repeats(ridership: DataFrame, sink: Sink) -> StreamingQuery:
    """Deduplicate the stream on all columns except ``loaded_at`` and append the new rows.

    Duplicates can arrive arbitrarily late, so the state store would need a full copy of the table.
    Instead, each row is compared with the target table's rows that have the same month and hash,
    and the lookup is skipped for new months. This also makes batch replays idempotent.
    """
    stream_df = ridership.drop("loaded_at").withColumn(
        PARTITION_COLUMN, year_month_key("service_date")
    )
    table = sink.table().create(stream_df.schema)

    row_hash = F.xxhash64(*stream_df.columns).alias("row_hash")

    @cached
    def write_batch(batch_df: DataFrame, _: int) -> None:
        existing_months = table.existing(table.partitions_of(batch_df))
        in_existing_month = F.col(PARTITION_COLUMN).isin(existing_months)
        target_df = table.read(existing_months).select("*", row_hash)
        hashes_df = batch_df.filter(in_existing_month).select(row_hash).distinct()
        # The table is already deduplicated, so the hash join key is not skewed.
        candidates_df = skew_join(
            target_df, hashes_df, ["row_hash"], "left_semi", balanced=True
        )
        incoming_df = batch_df.filter(in_existing_month).distinct()
        new_df = incoming_df.join(
            candidates_df,
            null_safe_join_conditions(incoming_df, candidates_df, batch_df.columns),
            "left_anti",
        )
        new_months_df = batch_df.filter(~in_existing_month).distinct()
        table.append(
            new_df.unionByName(new_months_df).hint("rebalance", PARTITION_COLUMN)
        )

    return sink.start(stream_df, write_batch)


def track_edits(edits: DataFrame, sink: Sink) -> StreamingQuery:
    """Upsert the highest-ID ``set`` per report key and band, unless a later ``delete`` removes it.

    A delete applies to all 20 bands. It stays in the streaming state as a tombstone, so it
    supersedes older sets that arrive out of order.
    """
    key_cols = [*REPORT_KEY, "band"]
    latest_df = (
        usable_edits(edits)
        .withColumn(
            "band",
            F.explode(F.when(is_set(), F.array("band")).otherwise(band_labels())),
        )
        .groupBy(*key_cols)
        .agg(
            F.max("edit_id").alias("edit_id"),
            F.max_by("passengers", "edit_id").alias("passengers"),
            F.max_by(is_delete(), "edit_id").alias("_deleted"),
        )
    )
    return sink.upsert(
        latest_df, key_cols, year_month_key("service_date"), keep=~F.col("_deleted")
    )
