"""Spatial analysis of stations and nearby places. Distances are great-circle metres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.analytics.totals import (
    compute_daily_totals,
    get_latest_station_points,
    get_distinct_station_points,
)
from faregate.functions.geo import is_valid_point
from faregate.operators.boxes import find_nearest_candidates
from faregate.operators.catchment import count_points_within_radii
from faregate.operators.density import cluster_by_density
from faregate.operators.proximity import join_within_distance
from faregate.operators.skew import skew_join
from faregate.scratch import checkpoint

WALKING_DISTANCE_M = 500


def nearest_station(places: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Find each place's nearest station at any distance, breaking ties by lowest station number.

    Places without valid coordinates are kept, with a null station and distance.
    """
    stations = (
        get_distinct_station_points(coordinates)
        .groupBy("lat", "lng")
        .agg(F.min("station_no").alias("station_no"))
    )
    place_points = places.filter(is_valid_point()).select("lat", "lng").distinct()
    nearest = (
        find_nearest_candidates(place_points, stations)
        .groupBy("lat", "lng")
        .agg(F.min(F.struct("distance_m", "near_station_no")).alias("best"))
    )
    return skew_join(places, nearest, ["lat", "lng"], "left").selectExpr(
        "place_id", "best.near_station_no AS station_no", "best.distance_m"
    )


def station_catchment(
    places: DataFrame, coordinates: DataFrame, radius_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Count places per station and category within ``radius_m`` of any of the station's points."""
    centres = get_distinct_station_points(coordinates).withColumnRenamed(
        "station_no", "id"
    )
    points = places.filter(is_valid_point()).withColumnRenamed("category", "kind")
    return count_points_within_radii(centres, points, [radius_m]).selectExpr(
        "id AS station_no", "kind AS category", "counts[0] AS place_count", "nearest_m"
    )


def neighbour_correlation(
    ridership: DataFrame,
    coordinates: DataFrame,
    radius_m: float = 2000,
    min_days: int = 28,
) -> DataFrame:
    """Compute the Pearson correlation of nearby stations' daily totals over their common dates.

    The correlation is null if either station's totals are constant. Each station's time series is
    collected into one array, bounded by the number of dates, to avoid a row per pair and day.
    """
    daily_entry = F.struct("service_date", F.col("passengers").cast("double"))
    series = (
        compute_daily_totals(ridership)
        .groupBy("station_no")
        .agg(F.collect_list(daily_entry).alias("series"))
    )
    eligible_series = series.filter(F.size("series") >= min_days)
    points = checkpoint(
        get_latest_station_points(coordinates).join(eligible_series, "station_no")
    )

    pairs_sql = """map_values(map_zip_with(
        map_from_entries(series), map_from_entries(near_series), (day, x, y) -> struct(x, y)))"""
    # Subtract the first common day's value, so that a constant series has exactly zero variance.
    sums_sql = """aggregate(
        transform(common, d -> named_struct('x', d.x - common[0].x, 'y', d.y - common[0].y)),
        named_struct('days', 0L, 'x', 0D, 'y', 0D, 'xx', 0D, 'yy', 0D, 'xy', 0D),
        (s, d) -> struct(s.days + 1, s.x + d.x, s.y + d.y,
                         s.xx + d.x * d.x, s.yy + d.y * d.y, s.xy + d.x * d.y))"""
    denominator_sql = "sqrt((xx - x * x / days) * (yy - y * y / days))"
    return (
        join_within_distance(points, points, radius_m)
        .filter("station_no < near_station_no")
        .withColumn(
            "common", F.expr(f"filter({pairs_sql}, d -> d.x + d.y IS NOT NULL)")
        )
        .selectExpr(
            "station_no",
            "near_station_no",
            "distance_m",
            f"inline_outer(array({sums_sql}))",
        )
        .filter(F.col("days") >= min_days)
        .selectExpr(
            "station_no AS station_a",
            "near_station_no AS station_b",
            "distance_m",
            "days",
            f"try_divide(xy - x * y / days, {denominator_sql}) AS correlation",
        )
    )


def cluster_places(
    places: DataFrame, radius_m: float = 100, min_neighbours: int = 5
) -> DataFrame:
    """Find dense clusters of places, such as shopping streets, so each can be drawn as one area."""
    points = places.filter(is_valid_point()).selectExpr("place_id AS id", "lat", "lng")
    return cluster_by_density(points, radius_m, min_neighbours).withColumnRenamed(
        "id", "place_id"
    )
