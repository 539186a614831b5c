"""Queries that provide data for the map."""

from pyspark.sql import DataFrame, SparkSession

from faregate.analytics import markers
from faregate.analytics.timebands import timeband_summary
from faregate.analytics.visitors import is_marker_click
from faregate.functions import text
from faregate.plans.sql_parts import (
    BAND_COUNTS,
    FINITE_POINT,
    STATION_POINTS,
    STATION_TOTALS,
)
from faregate.plans.timebands import TIMEBAND_SUMMARY_SQL
from faregate.scratch import scratch_folder
from faregate.sources.dataset import read_table, read_tables
from faregate.sources.records import publish_records, to_json_records

# Bounding box as (south, west, north, east).
CITY_CENTRE = (37.5, 126.9, 37.6, 127.1)

_IN_CITY_CENTRE = "lat BETWEEN 37.5 AND 37.6 AND lng BETWEEN 126.9 AND 127.1"
_ICON_ORDER = (
    "coalesce(list_position(['MT1', 'PM9', 'OL7', 'CE7', 'CS2'], category), 0)::INT"
)
ADDRESS = "if(road_address_name <> '', road_address_name, address_name)"


def station_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the time-band summary to station coordinates and publish the rows as JSON records."""
    return publish_records(
        _load_station_locations(spark, data_dir), scratch_folder(spark, "locations")
    )


STATION_LOCATIONS_SQL = f"""
SELECT s.station_name, lat, lng
FROM ({TIMEBAND_SUMMARY_SQL}) s JOIN coordinates USING (station_no)"""


def station_marker_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert station locations to markers with stable IDs and publish them as JSON records."""
    feed = markers.to_markers(_load_station_locations(spark, data_dir))
    return publish_records(feed, scratch_folder(spark, "markers"))


STATION_MARKER_FEED_SQL = f"""
SELECT 'subway-' || (row_number() OVER (ORDER BY station_name NULLS FIRST, lat NULLS FIRST,
                                                 lng NULLS FIRST) - 1) AS id,
       lat, lng, station_name AS title, station_name
FROM (SELECT station_name, {FINITE_POINT} FROM ({STATION_LOCATIONS_SQL}))"""


def _load_station_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    ridership, coordinates = read_tables(spark, data_dir, "ridership", "coordinates")
    return markers.get_station_locations(timeband_summary(ridership), coordinates)


def viewport_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct station markers in the city centre with their passenger totals."""
    tables = read_tables(spark, data_dir, "coordinates", "ridership")
    return markers.viewport_markers(*tables, CITY_CENTRE)


VIEWPORT_MARKERS_SQL = f"""
SELECT DISTINCT station_no, lat, lng, passengers
FROM coordinates JOIN {STATION_TOTALS} USING (station_no) WHERE {_IN_CITY_CENTRE}"""


def category_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return place markers and their icons, both filtered to cafes and with no category filter."""
    places = read_table(spark, data_dir, "places")
    return markers.get_category_markers(places, "CE7").union(
        markers.get_category_markers(places, "")
    )


CATEGORY_MARKERS_SQL = f"""
SELECT selected, place_id, 'marker-' || place_id AS marker_key, category,
       {_ICON_ORDER} AS icon_order, lat, lng
FROM (SELECT *, unnest(['CE7', '']) AS selected FROM places) WHERE selected IN ('', category)"""


def map_tile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum passengers by map tile and time band at several zoom levels for a heat map."""
    return markers.compute_tile_totals(
        *read_tables(spark, data_dir, "ridership", "coordinates")
    )


MAP_TILE_TOTALS_SQL = f"""
SELECT zoom, floor(lat * 2 ** zoom)::BIGINT AS cell_y, floor(lng * 2 ** zoom)::BIGINT AS cell_x,
       band, count(DISTINCT station_no) AS stations, coalesce(sum(n), 0)::BIGINT AS passengers
FROM (SELECT *, unnest([0, 2, 4, 6, 8]) AS zoom FROM {STATION_POINTS})
JOIN {BAND_COUNTS} USING (station_no)
GROUP BY ALL"""


def marker_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thin station markers to avoid overlap at low zoom, giving priority to busier stations."""
    return markers.thin_markers(
        *read_tables(spark, data_dir, "coordinates", "ridership")
    )


def marker_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each uploaded point to a marker, preserving all source columns."""
    return markers.to_markers(read_table(spark, data_dir, "coordinates"))


MARKER_PROJECTION_SQL = f"""
SELECT 'subway-' || (row_number() OVER (ORDER BY station_name NULLS FIRST, lat NULLS FIRST,
                                                 lng NULLS FIRST, point_id) - 1) AS id,
       lat, lng, station_name AS title, point_id, station_no, station_name, route_no
FROM (SELECT * REPLACE ({FINITE_POINT}) FROM coordinates)"""


def marker_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pop-up fields for each place with at least one marker click."""
    places, actions = read_tables(spark, data_dir, "places", "map_actions")
    return markers.lookup_markers(
        markers.get_place_details(places), actions.filter(is_marker_click()), "place_id"
    )


MARKER_LOOKUP_SQL = f"""
SELECT place_id, place_name, {ADDRESS} AS address, phone, place_url FROM places
WHERE place_id IN (SELECT place_id FROM map_actions WHERE kind = 'marker')"""


def filter_category(spark: SparkSession, data_dir: str, code: str = "SW8") -> DataFrame:
    """Filter places by category code, defaulting to subway entrances."""
    return markers.filter_category(read_table(spark, data_dir, "places"), code)


FILTER_CATEGORY_SQL = "SELECT * FROM places WHERE category = 'SW8'"


def filter_viewport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter places to the city centre bounding box."""
    return markers.filter_viewport(read_table(spark, data_dir, "places"), *CITY_CENTRE)


FILTER_VIEWPORT_SQL = f"SELECT * FROM places WHERE {_IN_CITY_CENTRE}"


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each place as a JSON object keyed by column name, including null fields."""
    return to_json_records(read_table(spark, data_dir, "places"))


def prefixed_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prefixed marker ID and rendering key for each station point."""
    points = read_table(spark, data_dir, "coordinates")
    marker_id = text.prefixed_id(markers.STATION_PREFIX, points.point_id)
    marker_key = text.prefixed_id(markers.MARKER_PREFIX, marker_id)
    return points.select(
        "point_id", marker_id.alias("id"), marker_key.alias("marker_key")
    )


PREFIXED_ID_SQL = """
SELECT point_id, 'subway-' || point_id AS id, 'marker-subway-' || point_id AS marker_key
FROM coordinates"""


def recode_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each place's category to its icon index, defaulting to 0."""
    places = read_table(spark, data_dir, "places")
    return places.select(
        "place_id", markers.icon_order(places.category).alias("icon_order")
    )


RECODE_WITH_DEFAULT_SQL = f"SELECT place_id, {_ICON_ORDER} AS icon_order FROM places"


def first_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's road address, falling back to ``address_name`` if null or empty."""
    details = markers.get_place_details(read_table(spark, data_dir, "places"))
    return details.select("place_id", "address")


FIRST_NON_EMPTY_SQL = f"SELECT place_id, {ADDRESS} AS address FROM places"
