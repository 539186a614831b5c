"""Queries on visitor interactions with the map."""

from pyspark.sql import DataFrame, SparkSession

from faregate.analytics import visitors
from faregate.plans.markers import ADDRESS
from faregate.plans.sql_parts import VALID_PLACES, VALID_POINT
from faregate.sources.dataset import read_tables

_ACTIONS = "(SELECT DISTINCT * FROM map_actions)"
_IN_VIEW = """lat BETWEEN south AND nullif(north, 'NaN')
    AND lng BETWEEN west AND nullif(east, 'NaN')"""


def marker_click_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the place details shown for each marker click."""
    return visitors.get_click_details(
        *read_tables(spark, data_dir, "map_actions", "places")
    )


MARKER_CLICK_DETAILS_SQL = f"""
SELECT action_id, place_id, place_name, {ADDRESS} AS address, phone, place_url
FROM {_ACTIONS} JOIN places USING (place_id) WHERE kind = 'marker'"""


def viewport_marker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the station points inside the viewport after each map move."""
    return visitors.count_viewport_stations(
        *read_tables(spark, data_dir, "map_actions", "coordinates")
    )


VIEWPORT_MARKER_COUNTS_SQL = f"""
SELECT action_id, count(point_id) AS points, count(DISTINCT station_no) AS stations
FROM {_ACTIONS} LEFT JOIN (SELECT * FROM coordinates WHERE {VALID_POINT}) ON {_IN_VIEW}
WHERE kind = 'move' GROUP BY ALL"""


def category_search_in_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching places in the visitor's current viewport for each category selection."""
    return visitors.get_category_search_results(
        *read_tables(spark, data_dir, "map_actions", "places")
    )


PRESSES_REPLAYED = f"""
presses AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY acted_at, action_id) AS turn
    FROM {_ACTIONS} WHERE kind = 'category' AND category <> ''),
replayed AS (
    SELECT session_id, action_id, turn, category AS selected FROM presses WHERE turn = 1
    UNION ALL
    SELECT p.session_id, p.action_id, p.turn, if(p.category = r.selected, '', p.category)
    FROM replayed r JOIN presses p ON p.session_id = r.session_id AND p.turn = r.turn + 1)"""

CATEGORY_SEARCH_IN_VIEW_SQL = f"""
WITH RECURSIVE {PRESSES_REPLAYED},
latest AS (
    SELECT action_id, last_value(if(kind = 'move', action_id, NULL) IGNORE NULLS) OVER (
        PARTITION BY session_id ORDER BY acted_at, action_id) AS move_id
    FROM {_ACTIONS})
SELECT r.action_id, p.place_id, r.session_id, p.category
FROM replayed r
JOIN latest ON latest.action_id = r.action_id
JOIN {_ACTIONS} m ON m.action_id = latest.move_id
JOIN {VALID_PLACES} p ON p.category = r.selected AND {_IN_VIEW}
WHERE r.selected <> ''"""
