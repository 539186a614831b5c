"""Queries for station entity resolution and coordinate quality."""

from pyspark.sql import DataFrame, SparkSession

from faregate.analytics import stations
from faregate.plans.sql_parts import (
    HAS_STATION_DAY,
    STATION_POINTS,
    VALID_STATION_COORDINATES,
    STATION_TOTALS,
    VALID_POINT,
    distance_sql,
)
from faregate.sources.dataset import read_table, read_tables

_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"
_GROUPS_OF_LINKS = """
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
members AS (SELECT a AS station_no, min(b) AS lowest FROM reach GROUP BY a)"""


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 station dimension with a validity period for each name."""
    return stations.build_name_history(read_table(spark, data_dir, "ridership"))


STATION_NAME_HISTORY_SQL = f"""
WITH daily AS (
    SELECT station_no, service_date, first(station_name ORDER BY uses DESC, station_name) AS called
    FROM (SELECT station_no, service_date, station_name, count(*) AS uses FROM ridership
          WHERE {HAS_STATION_DAY} AND station_name IS NOT NULL GROUP BY ALL)
    GROUP BY ALL),
changes AS (
    SELECT * FROM daily
    QUALIFY lag(called) OVER (PARTITION BY station_no ORDER BY service_date)
        IS DISTINCT FROM called)
SELECT station_no, (row_number() OVER by_date)::INT AS version, called AS station_name,
       service_date AS valid_from, lead(service_date) OVER by_date - 1 AS valid_to
FROM changes WINDOW by_date AS (PARTITION BY station_no ORDER BY service_date)"""


def coordinate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stations the map's coordinate join would drop, mislocate or duplicate."""
    return stations.check_coordinate_coverage(
        *read_tables(spark, data_dir, "ridership", "coordinates")
    )


COORDINATE_COVERAGE_SQL = f"""
SELECT *, CASE WHEN ridership_rows = 0 THEN 'no_ridership' WHEN point_rows = 0 THEN 'no_point'
               WHEN valid_points = 0 THEN 'no_valid_point'
               WHEN valid_points > 1 THEN 'several_points'
               WHEN point_rows > 1 THEN 'extra_rows' ELSE 'ok' END AS status
FROM (SELECT station_no, count(file_year) AS ridership_rows, count(point_id) AS point_rows,
             count(DISTINCT (lat, lng)) FILTER {VALID_POINT} AS valid_points
      FROM (SELECT station_no, file_year FROM ridership UNION ALL BY NAME SELECT * FROM coordinates)
      WHERE station_no IS NOT NULL GROUP BY ALL)"""


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix swapped lat/lng values and fill other invalid points from the station's latest valid one."""
    return stations.repair_points(read_table(spark, data_dir, "coordinates"))


COORDINATE_REPAIR_SQL = f"""
SELECT point_id, station_no, lat, lng, ['none', 'swapped', 'borrowed', 'lost'][choice] AS repair
FROM (SELECT point_id, station_no, lat, lng, 1 AS choice FROM coordinates
      UNION ALL SELECT point_id, station_no, lng, lat, 2 FROM coordinates
      UNION ALL SELECT point_id, station_no, s.lat, s.lng, 3
                FROM coordinates JOIN {STATION_POINTS} s USING (station_no)
      UNION ALL SELECT point_id, station_no, NULL, NULL, 4 FROM coordinates)
WHERE {VALID_POINT} OR choice = 4
QUALIFY choice = min(choice) OVER (PARTITION BY point_id)"""


def coordinate_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing station numbers for points by fuzzy matching on station name."""
    return stations.match_points_by_name(
        *read_tables(spark, data_dir, "coordinates", "ridership")
    )


_MATCHING_NAME = rf"""nullif(regexp_replace(regexp_replace(regexp_replace(
    lower(nfc_normalize(station_name)), '{_WHITE_SPACE}', '', 'g'), '\([^)]*\)', '', 'g'),
    '역$', ''), '')"""

# DuckDB's built-in edit distance counts bytes, so check single-character edits explicitly.
COORDINATE_NAME_MATCH_SQL = f"""
WITH points AS (SELECT point_id, {_MATCHING_NAME} AS a FROM coordinates WHERE station_no IS NULL),
known AS (SELECT DISTINCT station_no, {_MATCHING_NAME} AS b FROM ridership
          WHERE station_no IS NOT NULL),
closest AS (
    SELECT point_id, station_no, (a <> b)::INT AS edits FROM points, known
    WHERE len(list_filter(range(length(a) + 1), lambda i: left(a, i) = left(b, i) AND (
        substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2))
        OR substr(a, i + 1) = substr(b, i + 2)))) > 0
    QUALIFY edits = min(edits) OVER (PARTITION BY point_id))
SELECT point_id, min(station_no) AS station_no, min(edits) AS edits,
       count(DISTINCT station_no) AS candidates
FROM points LEFT JOIN closest USING (point_id) GROUP BY point_id"""


def station_identity_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each physical station a canonical number across name and number changes."""
    return stations.resolve_station_identities(read_table(spark, data_dir, "ridership"))


STATION_IDENTITY_CHAINS_SQL = f"""
WITH RECURSIVE used AS (
    SELECT DISTINCT station_no, nullif(regexp_replace(
        nfc_normalize(station_name), '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g'), '') AS called
    FROM ridership WHERE station_no IS NOT NULL),
links AS (
    SELECT x.station_no AS a, coalesce(y.station_no, x.station_no) AS b
    FROM used x LEFT JOIN used y USING (called)),
{_GROUPS_OF_LINKS}
SELECT station_no, lowest AS lasting_no, numbers, names
FROM members
JOIN (SELECT lowest, count(DISTINCT station_no) AS numbers, count(DISTINCT called) AS names
      FROM members JOIN used USING (station_no) GROUP BY ALL) USING (lowest)"""


def station_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group nearby stations into complexes so that each interchange has a single marker."""
    return stations.group_station_complexes(
        *read_tables(spark, data_dir, "coordinates", "ridership")
    )


STATION_COMPLEXES_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT x.station_no AS a, y.station_no AS b
    FROM {VALID_STATION_COORDINATES} x, {VALID_STATION_COORDINATES} y WHERE {distance_sql("x", "y")} <= 300),
{_GROUPS_OF_LINKS}
SELECT station_no, lowest AS complex_no, count(*) OVER complex AS stations,
       coalesce(sum(passengers) OVER complex, 0)::BIGINT AS passengers
FROM members LEFT JOIN {STATION_TOTALS} USING (station_no)
WINDOW complex AS (PARTITION BY lowest)"""
