"""Ingestion of a delivery and its edits into the ridership table and the map's summary table.

The two tables commit separately, so the summary is marked stale before ridership changes, and the
marker is cleared in the same commit as the new aggregates. Only stations affected by the delivery
are recomputed, unless a marker left by an interrupted run shows that others may be stale too.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.analytics.timebands import timeband_summary
from faregate.functions.bands import band_sums, band_total
from faregate.jobs.maintenance import apply_edits, merge_delivery
from faregate.operators.cleaning import clean_fields
from faregate.operators.skew import fits_broadcast, skew_join
from faregate.scratch import checkpoint, checkpoint_to_parquet
from faregate.sources.tables import StoredTable, id_block

STATIONS_PER_BLOCK = 64

_BLOCK = "station_block"
_GROUP = ("station_no", "station_name", "direction")
_SUMMARY_SCHEMA = (
    "station_no bigint, station_name string, direction string, band string, passengers bigint, "
    f"{_BLOCK} int"
)
_CURRENT, _BEHIND = "current", "behind"


def get_or_create_summary_table(table: StoredTable, name: str) -> StoredTable:
    """Return the stored time-band summary of a ridership table, building it on first use."""
    summary = StoredTable(table.spark, name, _BLOCK).create(_SUMMARY_SCHEMA)
    if summary.progress() is None:
        _rebuild_summary(summary, table)
    return summary


def take_delivery(
    staging: DataFrame, edits: DataFrame, table: StoredTable, summary: StoredTable
) -> None:
    """Merge a raw delivery, apply its edits, and refresh the summary.

    Rejected rows are written to ``<table>_rejected``. Idempotent, even after an interrupted run.
    Raises ``RuntimeError`` if the grand totals of the table and summary do not reconcile.
    """
    was_current = summary.progress() == _CURRENT
    summary.swap_partitions([], summary.read(), progress=_BEHIND)
    pending_merge = merge_delivery(
        table, staging, f"{table.name}_rejected", commit=False
    )
    apply_edits(table, edits, after=pending_merge)
    if was_current:
        station_keys = clean_fields(staging.select("station_no")).union(
            edits.select("station_no")
        )
        affected_stations = checkpoint_to_parquet(station_keys.distinct())
        band_counts = _aggregate_station_bands(table, affected_stations)
        _refresh_summary(summary, band_counts, affected_stations)
    else:
        _rebuild_summary(summary, table)
        band_counts = table.read_evenly()

    table_total = band_counts.agg(F.sum(band_total())).first()[0] or 0
    summary_total = summary.read().agg(F.sum("passengers")).first()[0] or 0
    if table_total != summary_total:
        summary.swap_partitions([], summary.read(), progress=_BEHIND)
        raise RuntimeError(
            f"{table.name} has {table_total} passengers, its summary {summary_total}."
        )


def _aggregate_station_bands(table: StoredTable, stations: DataFrame) -> DataFrame:
    """Sum the bands of the whole table in one scan, for both the summary and the grand total.

    Returns one row per group for ``stations``. All other rows roll up into one row with null keys.
    """
    rows = table.read_evenly()
    station_flags = stations.withColumn("named", F.lit(True))
    if not fits_broadcast(station_flags):
        # The join requires a shuffle, so pre-aggregate to avoid shuffling every stored row.
        rows = checkpoint(rows.groupBy(*_GROUP).agg(*band_sums()))
    flagged_rows = skew_join(rows, station_flags, ["station_no"], "left")
    group_keys = (F.when(F.col("named"), F.col(name)).alias(name) for name in _GROUP)
    return checkpoint(flagged_rows.groupBy(*group_keys).agg(*band_sums()))


def _refresh_summary(
    summary: StoredTable, band_counts: DataFrame, stations: DataFrame
) -> None:
    blocks = summary.partitions_of(_rebalance_by_block(stations, summary))
    unchanged_rows = skew_join(
        summary.read(blocks), stations, ["station_no"], "left_anti"
    ).drop(_BLOCK)
    updated_counts = band_counts.filter(F.col("station_no").isNotNull())
    rows = _rebalance_by_block(
        unchanged_rows.unionByName(timeband_summary(updated_counts)), summary
    )
    summary.swap_partitions(blocks, rows, progress=_CURRENT)


def _rebuild_summary(summary: StoredTable, table: StoredTable) -> None:
    rebuilt_rows = checkpoint(
        _rebalance_by_block(timeband_summary(table.read_evenly()), summary)
    )
    blocks = summary.partitions_of(rebuilt_rows.unionByName(summary.read()))
    summary.swap_partitions(blocks, rebuilt_rows, progress=_CURRENT)


def _rebalance_by_block(rows: DataFrame, summary: StoredTable) -> DataFrame:
    block = id_block("station_no", STATIONS_PER_BLOCK, summary.blocks())
    return rows.withColumn(_BLOCK, block).hint("rebalance", _BLOCK)
