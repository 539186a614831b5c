"""Spatial queries on stations and nearby places."""

from pyspark.sql import DataFrame, SparkSession

from faregate.analytics import neighbourhood
from faregate.plans.sql_parts import (
    DAY_TOTALS,
    STATION_POINTS,
    VALID_STATION_COORDINATES,
    VALID_PLACES,
    distance_sql,
)
from faregate.sources.dataset import read_table, read_tables

_DISTANCES = f"""(
    SELECT place_id, category, station_no, {distance_sql("p", "s")} AS distance_m
    FROM {VALID_PLACES} p, {VALID_STATION_COORDINATES} s)"""


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station to every place."""
    return neighbourhood.nearest_station(
        *read_tables(spark, data_dir, "places", "coordinates")
    )


NEAREST_STATION_SQL = f"""
SELECT place_id, station_no, distance_m
FROM places
LEFT JOIN (SELECT place_id, arg_min(station_no, (distance_m, station_no)) AS station_no,
                  min(distance_m) AS distance_m
           FROM {_DISTANCES} GROUP BY place_id) USING (place_id)"""


def station_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the places of each category within walking distance of every station."""
    return neighbourhood.station_catchment(
        *read_tables(spark, data_dir, "places", "coordinates")
    )


STATION_CATCHMENT_SQL = f"""
SELECT station_no, category, count(DISTINCT place_id) AS place_count, min(distance_m) AS nearest_m
FROM {_DISTANCES} WHERE distance_m <= 500 GROUP BY ALL"""


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily ridership between pairs of nearby stations."""
    tables = read_tables(spark, data_dir, "ridership", "coordinates")
    return neighbourhood.neighbour_correlation(*tables)


NEIGHBOUR_CORRELATION_SQL = f"""
WITH pairs AS MATERIALIZED (
    SELECT a.station_no AS station_a, b.station_no AS station_b,
           {distance_sql("a", "b")} AS distance_m
    FROM {STATION_POINTS} a, {STATION_POINTS} b
    WHERE a.station_no < b.station_no AND distance_m <= 2000)
SELECT station_a, station_b, distance_m, count(*) AS days,
       if(count(DISTINCT x.passengers) > 1 AND count(DISTINCT y.passengers) > 1,
          corr(x.passengers, y.passengers), NULL) AS correlation
FROM pairs
JOIN {DAY_TOTALS} x ON x.station_no = station_a
JOIN {DAY_TOTALS} y ON y.station_no = station_b AND y.service_date = x.service_date
GROUP BY ALL HAVING count(*) >= 28"""


def place_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster places with DBSCAN to map each dense group, such as a shopping street, as one area."""
    return neighbourhood.cluster_places(read_table(spark, data_dir, "places"))


PLACE_DENSITY_CLUSTERS_SQL = f"""
WITH RECURSIVE neighbours AS (
    SELECT p.place_id AS a, q.place_id AS b
    FROM {VALID_PLACES} p JOIN {VALID_PLACES} q ON q.lat BETWEEN p.lat - 0.001 AND p.lat + 0.001
    WHERE {distance_sql("p", "q")} <= 100),
core AS (SELECT a FROM neighbours GROUP BY a HAVING count(*) >= 5),
reach AS (
    SELECT a AS origin, a FROM core
    UNION
    SELECT origin, b FROM reach JOIN core USING (a) JOIN neighbours USING (a))
SELECT place_id,
       CASE WHEN place_id IN (SELECT a FROM core) THEN 'core'
            WHEN cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
       cluster_id
FROM {VALID_PLACES}
LEFT JOIN (SELECT a AS place_id, min(origin) AS cluster_id FROM reach GROUP BY a)
  USING (place_id)"""
