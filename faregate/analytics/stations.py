"""Station entity resolution: name history, renumbering, interchanges and missing coordinates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.analytics.totals import (
    filter_not_null,
    get_latest_station_points,
    get_distinct_station_points,
    compute_station_totals,
)
from faregate.functions.geo import is_valid_point
from faregate.functions.names import normalize_name, matching_name
from faregate.functions.text import empty_to_null
from faregate.operators.components import connected_components
from faregate.operators.density import build_connectivity_edges
from faregate.operators.skew import skew_join
from faregate.schema import STATION_DAY
from faregate.scratch import checkpoint


def build_name_history(ridership: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station names, with one row per validity period.

    Each day uses the station's most frequent name. Unreported days do not end a period.
    """
    name = F.col("station_name")
    date_window = Window.partitionBy("station_no").orderBy("service_date")
    return (
        filter_not_null(ridership, *STATION_DAY, "station_name")
        .groupBy(*STATION_DAY, "station_name")
        .count()
        .groupBy(*STATION_DAY)
        .agg(
            F.min(F.struct(-F.col("count"), name))["station_name"].alias("station_name")
        )
        .withColumn("is_new", ~name.eqNullSafe(F.lag(name).over(date_window)))
        .filter("is_new")
        .select(
            "station_no",
            F.row_number().over(date_window).alias("version"),
            name,
            F.col("service_date").alias("valid_from"),
            F.date_sub(F.lead("service_date").over(date_window), 1).alias("valid_to"),
        )
    )


def check_coordinate_coverage(
    ridership: DataFrame, coordinates: DataFrame
) -> DataFrame:
    """Report whether joining to coordinates would drop, mislocate or duplicate each station."""
    ridership_by_station = filter_not_null(ridership, "station_no").groupBy(
        "station_no"
    )
    points_by_station = filter_not_null(coordinates, "station_no").groupBy("station_no")
    valid_point_count = F.count_distinct(F.when(is_valid_point(), F.col("lat")), "lng")
    status = (
        F.when(F.col("ridership_rows") == 0, "no_ridership")
        .when(F.col("point_rows") == 0, "no_point")
        .when(F.col("valid_points") == 0, "no_valid_point")
        .when(F.col("valid_points") > 1, "several_points")
        .when(F.col("point_rows") > 1, "extra_rows")
        .otherwise("ok")
    )
    point_counts = points_by_station.agg(
        F.count("*").alias("point_rows"), valid_point_count.alias("valid_points")
    )
    return (
        ridership_by_station.agg(F.count("*").alias("ridership_rows"))
        .join(point_counts, "station_no", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def repair_points(coordinates: DataFrame) -> DataFrame:
    """Repair invalid coordinates and record the method in the ``repair`` column.

    Latitude and longitude are ``swapped`` if that makes the point valid. Other invalid points fall
    back to the station's latest valid point (``borrowed``), or to null if it has none (``lost``).
    """
    repair_method = (
        F.when(is_valid_point(), "none")
        .when(is_valid_point(lat="lng", lng="lat"), "swapped")
        .when(F.col("station_lat").isNotNull(), "borrowed")
        .otherwise("lost")
    )
    latest_points = get_latest_station_points(coordinates).toDF(
        "station_no", "station_lat", "station_lng"
    )
    return (
        skew_join(coordinates, latest_points, ["station_no"], "left")
        .withColumn("repair", repair_method)
        .selectExpr(
            "point_id",
            "station_no",
            "decode(repair, 'none', lat, 'swapped', lng, station_lat) AS lat",
            "decode(repair, 'none', lng, 'swapped', lat, station_lng) AS lng",
            "repair",
        )
    )


def match_points_by_name(coordinates: DataFrame, ridership: DataFrame) -> DataFrame:
    """Fuzzy-match points without a station number to stations by name, within edit distance 1.

    ``candidates`` counts the station numbers at the minimum edit distance, and ``station_no`` is
    the lowest of them.
    """
    points = checkpoint(
        coordinates.filter("station_no IS NULL").select(
            "point_id", matching_name("station_name").alias("sought")
        )
    )
    stations = checkpoint(
        _get_distinct_station_names(ridership)
        .select("station_no", matching_name("station_name").alias("known"))
        .filter("known != ''")
    )
    point_names = points.filter("sought != ''").select("sought").distinct()
    station_names = stations.select("known").distinct()
    exact_matches = point_names.join(station_names, F.col("sought") == F.col("known"))
    unmatched = point_names.join(
        station_names, F.col("sought") == F.col("known"), "left_anti"
    )
    fuzzy_matches = (
        _with_wildcard_keys(unmatched, "sought")
        .join(_with_wildcard_keys(station_names, "known"), "gap")
        .select("sought", "known")
        .filter(F.levenshtein("sought", "known", threshold=1) == 1)
        .distinct()
    )
    matches = (
        skew_join(stations, exact_matches.union(fuzzy_matches), ["known"])
        .groupBy("sought")
        .agg(
            F.min("station_no").alias("station_no"),
            F.min((F.col("sought") != F.col("known")).cast("int")).alias("edits"),
            F.count_distinct("station_no").alias("candidates"),
        )
    )
    return (
        skew_join(points, matches, ["sought"], "left")
        .drop("sought")
        .fillna({"candidates": 0})
    )


def resolve_station_identities(ridership: DataFrame) -> DataFrame:
    """Assign a canonical ``lasting_no`` to station numbers transitively linked by shared names."""
    names = checkpoint(
        _get_distinct_station_names(ridership).select(
            "station_no", empty_to_null(normalize_name("station_name")).alias("name")
        )
    )
    # Link each station number to the lowest one with the same name to avoid all-pairs edges.
    min_station_by_name = (
        filter_not_null(names, "name")
        .groupBy("name")
        .agg(F.min("station_no").alias("owner"))
    )
    edges = skew_join(names, min_station_by_name, ["name"], "left").select(
        "station_no", F.coalesce("owner", "station_no")
    )
    components = connected_components(edges).toDF("station_no", "lasting_no")
    name_counts = min_station_by_name.groupBy(F.col("owner").alias("station_no")).agg(
        F.count("*").alias("names")
    )
    return _with_group_totals(
        components, name_counts, "lasting_no", size="numbers", total="names"
    )


def group_station_complexes(
    coordinates: DataFrame, ridership: DataFrame, radius_m: float = 300
) -> DataFrame:
    """Group stations transitively linked within ``radius_m`` and sum passengers per complex."""
    points = get_distinct_station_points(coordinates).withColumnRenamed(
        "station_no", "id"
    )
    components = connected_components(build_connectivity_edges(points, radius_m)).toDF(
        "station_no", "complex_no"
    )
    station_totals = compute_station_totals(ridership)
    return _with_group_totals(
        components, station_totals, "complex_no", size="stations", total="passengers"
    )


def _get_distinct_station_names(ridership: DataFrame) -> DataFrame:
    return (
        filter_not_null(ridership, "station_no")
        .select("station_no", "station_name")
        .distinct()
    )


def _with_wildcard_keys(names: DataFrame, column: str) -> DataFrame:
    """Generate a blocking key for each single-character wildcard substitution or insertion.

    Two names share a key if and only if they are within edit distance 1, so joining on it yields
    only true matches, even when many names share a prefix.
    """
    return (
        names.selectExpr(column, f"explode(sequence(0, length({column}))) AS cut")
        .selectExpr("*", "explode(array(0, 1)) AS skipped")
        .selectExpr(
            column,
            f"xxhash64(cut, left({column}, cut), substr({column}, cut + skipped + 1)) AS gap",
        )
    )


def _with_group_totals(
    groups: DataFrame, station_metrics: DataFrame, group_col: str, size: str, total: str
) -> DataFrame:
    """Add each group's station count as ``size`` and its sum of ``total`` to its stations."""
    totals = (
        groups.join(station_metrics, "station_no", "left")
        .groupBy(group_col)
        .agg(F.count("*").alias(size), F.coalesce(F.sum(total), F.lit(0)).alias(total))
    )
    return skew_join(groups, totals, [group_col]).select(
        "station_no", group_col, size, total
    )
