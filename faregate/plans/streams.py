"""Queries that replay a table through a streaming job, with restarts, and return its result."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from faregate.plans.loading import restore_export_files
from faregate.plans.sql_parts import (
    CLEAN_EXPORTS,
    BAND_COUNTS,
    HAS_STATION_DAY,
    DAY_TOTALS,
    HAS_VALID_REPORT_KEY,
    FIELDS,
    HAS_REPORT_KEY,
    PASSENGERS,
    ROW_TOTAL,
    VALID_STATION_COORDINATES,
)
from faregate.plans.visitors import PRESSES_REPLAYED
from faregate.schema import BAND_LABELS, EXPORT_FIELDS
from faregate.scratch import scratch_folder
from faregate.sources import files
from faregate.sources.dataset import read_table, table_path
from faregate.sources.tables import scratch_table_name
from faregate.streaming import ingest, lateness, sessions, totals
from faregate.streaming.replay import DELIVERIES, replay_deliveries, replay_table
from faregate.streaming.sink import Sink

_ARRIVAL = {
    "ridership": "loaded_at",
    "ridership_edits": "received_at",
    "map_actions": "received_at",
}


def _scratch_sink(spark: SparkSession) -> Sink:
    return Sink(
        spark, scratch_table_name(spark, "result"), scratch_folder(spark, "checkpoint")
    )


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[[DataFrame, Sink], StreamingQuery],
) -> DataFrame:
    sink = _scratch_sink(spark)
    source_df = read_table(spark, data_dir, table)
    path = table_path(data_dir, table)
    replay_table(
        source_df,
        _ARRIVAL[table],
        lambda stream_df: job(stream_df, sink),
        stored_at=path,
    )
    return sink.result()


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a folder for ridership files, and append their cleaned rows as they arrive."""
    source_dir = restore_export_files(spark, data_dir)
    landing_dir = scratch_folder(spark, "inbox")
    paths = [
        f"{year}/{name}"
        for year in files.list_subfolders(spark, source_dir)
        for name in files.list_subfolders(spark, f"{source_dir}/{year}")
    ]
    sink = _scratch_sink(spark)
    deliveries = (paths[offset::DELIVERIES] for offset in range(DELIVERIES))
    replay_deliveries(
        spark,
        source_dir,
        landing_dir,
        deliveries,
        partial(ingest.ingest_exports, landing_dir, sink),
    )
    return sink.result().select("file_name", "file_year", *EXPORT_FIELDS)


STREAM_EXPORT_INGEST_SQL = f"SELECT file_name, file_year, {FIELDS} FROM {CLEAN_EXPORTS}"


def stream_timeband_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate passengers by station, direction and time band."""
    return _run_replay(spark, data_dir, "ridership", totals.timeband_summary)


STREAM_TIMEBAND_SUMMARY_SQL = f"""
SELECT station_no, direction, band, sum(n)::BIGINT AS passengers, count(n) AS readings
FROM {BAND_COUNTS} GROUP BY ALL"""


def stream_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ridership stream, including duplicates that arrive weeks later."""
    return _run_replay(spark, data_dir, "ridership", ingest.remove_repeats)


STREAM_REPEAT_REMOVAL_SQL = "SELECT DISTINCT * EXCLUDE (loaded_at) FROM ridership"


def stream_sliding_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate passengers per station over sliding seven-day windows, including late rows."""
    return _run_replay(spark, data_dir, "ridership", totals.sliding_week)


STREAM_SLIDING_WEEK_SQL = f"""
SELECT station_no, service_date - back::INT AS window_start, count(*) AS row_count,
       {PASSENGERS} AS passengers
FROM (SELECT *, unnest(range(7)) AS back FROM ridership WHERE {HAS_STATION_DAY}) GROUP BY ALL"""


def stream_edit_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order edits to maintain the active correction for each passenger count."""
    return _run_replay(spark, data_dir, "ridership_edits", ingest.track_edits)


STREAM_EDIT_UPSERT_SQL = f"""
SELECT service_date, station_no, direction, band, edit_id, passengers
FROM ridership_edits e
WHERE op = 'set' AND band IN {BAND_LABELS} AND {HAS_REPORT_KEY} AND NOT EXISTS (
    SELECT 1 FROM ridership_edits later
    WHERE later.service_date = e.service_date AND later.station_no = e.station_no
      AND later.direction = e.direction AND later.edit_id > e.edit_id
      AND (later.op = 'delete' OR later.op = 'set' AND later.band = e.band))"""


def stream_marker_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a map layer with the latest daily passenger total for each station point."""
    job = partial(
        totals.marker_totals, coordinates=read_table(spark, data_dir, "coordinates")
    )
    return _run_replay(spark, data_dir, "ridership", job)


STREAM_MARKER_TOTALS_SQL = f"""
SELECT point_id, station_no, lat, lng, max(service_date) AS latest_date,
       arg_max(passengers, service_date) AS passengers
FROM {VALID_STATION_COORDINATES} JOIN {DAY_TOTALS} USING (station_no) GROUP BY ALL"""


def stream_direction_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair boarding and alighting reports by station and service date as they arrive."""
    return _run_replay(spark, data_dir, "ridership", totals.direction_pairing)


_ONE_DIRECTION = f"""(
    SELECT station_no, service_date, direction, sum({ROW_TOTAL})::BIGINT AS n,
           min(loaded_at) AS arrived
    FROM ridership WHERE {HAS_VALID_REPORT_KEY} GROUP BY ALL)"""

STREAM_DIRECTION_PAIRING_SQL = f"""
SELECT station_no, service_date, max(n) FILTER (direction = '승차') AS boardings,
       max(n) FILTER (direction = '하차') AS alightings,
       if(count(*) = 2, max(arrived), NULL) AS paired_at
FROM {_ONE_DIRECTION} GROUP BY ALL"""


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows that arrive after a row with a later service date for the same station."""
    return _run_replay(spark, data_dir, "ridership", lateness.report_late_rows)


STREAM_LATE_ROWS_SQL = f"""
SELECT *, (newest_date - service_date)::INT AS days_behind
FROM (SELECT station_no, service_date, direction, loaded_at,
             max(service_date) OVER (PARTITION BY station_no ORDER BY epoch_us(loaded_at)
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 AS newest_date
      FROM ridership WHERE {HAS_STATION_DAY})
WHERE newest_date > service_date"""


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a station's daily total at least doubles week over week, updating on new rows."""
    return _run_replay(spark, data_dir, "ridership", totals.surge_alerts)


STREAM_SURGE_ALERTS_SQL = f"""
SELECT d.*, w.passengers AS week_before
FROM {DAY_TOTALS} d
JOIN {DAY_TOTALS} w ON w.station_no = d.station_no AND w.service_date = d.service_date - 7
WHERE w.passengers > 0 AND d.passengers >= 2 * w.passengers"""


def stream_map_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each visitor's selected category and open place from the stream of map actions."""
    return _run_replay(spark, data_dir, "map_actions", sessions.track_map_state)


STREAM_MAP_STATE_SQL = f"""
WITH RECURSIVE {PRESSES_REPLAYED}
SELECT session_id, coalesce(any_value(selected), '') AS selected,
       last(if(kind = 'marker', place_id, NULL) ORDER BY acted_at, action_id) FILTER (
           kind = 'marker' AND place_id IS NOT NULL OR kind = 'category' AND category <> ''
       ) AS open_place_id,
       count(DISTINCT action_id) AS action_count, max(acted_at) AS last_acted_at
FROM map_actions
LEFT JOIN (SELECT session_id, arg_max(selected, turn) AS selected FROM replayed GROUP BY ALL)
  USING (session_id)
GROUP BY session_id"""
