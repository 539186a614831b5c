"""Map datasets: station locations, markers, place categories and heat-map cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.analytics.timebands import long_form
from faregate.analytics.totals import (
    filter_not_null,
    get_latest_station_points,
    compute_station_totals,
)
from faregate.functions.bands import band_sums
from faregate.functions.geo import finite_coordinates
from faregate.functions.text import first_non_empty, prefixed_id, recode_with_default
from faregate.operators.ordering import index_duplicate_rows
from faregate.operators.skew import repartition_for_compute, skew_join
from faregate.operators.thinning import thin_points

# Sprite sheet row for each place category. Other categories default to the first row.
ICON_ORDER = {"BK9": 0, "MT1": 1, "PM9": 2, "OL7": 3, "CE7": 4, "CS2": 5}

STATION_PREFIX = "subway-"
MARKER_PREFIX = "marker-"


def join_coordinates(summary: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Inner-join summary rows to their station's points, adding unvalidated ``lat`` and ``lng``.

    Duplicate points produce duplicate rows, and stations without a point are dropped.
    """
    points = repartition_for_compute(
        filter_not_null(coordinates, "station_no").select("station_no", "lat", "lng")
    )
    return skew_join(points, summary, ["station_no"]).select(
        *summary.columns, "lat", "lng"
    )


def get_station_locations(summary: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Return the map's station data: name and coordinates for each summary row with a point."""
    return join_coordinates(
        summary.select("station_no", "station_name"), coordinates
    ).drop("station_no")


def to_markers(locations: DataFrame, prefix: str = STATION_PREFIX) -> DataFrame:
    """Convert locations to markers, adding ``id`` and ``title`` columns if they are missing.

    Ids start at 0 and are ordered by title, coordinates and the remaining columns, so they do not
    depend on input order. NaN and infinite coordinates become null, as JSON supports neither.
    """
    markers = locations.withColumns(finite_coordinates())
    if "title" not in markers.columns:
        markers = markers.withColumn("title", F.col("station_name"))
    other_cols = [
        name for name in markers.columns if name not in ("id", "lat", "lng", "title")
    ]
    if "id" not in markers.columns:
        markers = index_duplicate_rows(
            markers, ["title", "lat", "lng", *other_cols], "id"
        )
        markers = markers.withColumn("id", prefixed_id(prefix, F.col("id")))
    return markers.select("id", "lat", "lng", "title", *other_cols)


def lookup_markers(
    markers: DataFrame, ids: DataFrame | Sequence, key: str = "id"
) -> DataFrame:
    """Return markers whose ``key`` is in ``ids``: a short list or a DataFrame with that column."""
    if isinstance(ids, DataFrame):
        return markers.join(ids.select(key).distinct(), key, "left_semi")
    return markers.filter(F.col(key).isin(list(ids)))


def get_place_details(places: DataFrame) -> DataFrame:
    """Return the fields of a place's pop-up. The road address is preferred unless it is empty."""
    address = first_non_empty("road_address_name", "address_name").alias("address")
    return places.select("place_id", "place_name", address, "phone", "place_url")


def filter_category(places: DataFrame, code: str) -> DataFrame:
    """Filter places by exact category code. An empty code returns all places."""
    return places.filter(F.col("category") == code) if code else places


def filter_viewport(
    points: DataFrame, south: float, west: float, north: float, east: float
) -> DataFrame:
    """Filter points to a bounding box. Bounds are inclusive."""
    return points.filter(
        F.col("lat").between(south, north) & F.col("lng").between(west, east)
    )


def icon_order(category: Column) -> Column:
    """Return the icon index for a category."""
    return recode_with_default(category, ICON_ORDER, 0)


def get_category_markers(places: DataFrame, selected_category: str) -> DataFrame:
    """Return the markers for the selected category, or all markers for an empty string."""
    return filter_category(places, selected_category).select(
        F.lit(selected_category).alias("selected"),
        "place_id",
        prefixed_id(MARKER_PREFIX, F.col("place_id")).alias("marker_key"),
        "category",
        icon_order(F.col("category")).alias("icon_order"),
        "lat",
        "lng",
    )


def viewport_markers(
    coordinates: DataFrame, ridership: DataFrame, bounds: Sequence[float]
) -> DataFrame:
    """Return distinct station points in ``(south, west, north, east)``, with passenger totals."""
    points = (
        filter_viewport(coordinates, *bounds)
        .select("station_no", "lat", "lng")
        .distinct()
    )
    return skew_join(points, compute_station_totals(ridership), ["station_no"])


def compute_tile_totals(
    ridership: DataFrame,
    coordinates: DataFrame,
    zoom_levels: Sequence[int] = (0, 2, 4, 6, 8),
) -> DataFrame:
    """Sum passengers per band, zoom level and grid cell. A cell spans ``2 ** -zoom`` degrees."""
    cell_keys = ["zoom", "cell_y", "cell_x"]
    cell_totals = (
        ridership.groupBy("station_no")
        .agg(*band_sums(nulls_as_zero=True))
        .join(get_latest_station_points(coordinates), "station_no")
        .withColumn("zoom", F.explode(F.lit(list(zoom_levels))))
        .withColumn("cell_y", F.floor(F.col("lat") * F.pow(2, "zoom")))
        .withColumn("cell_x", F.floor(F.col("lng") * F.pow(2, "zoom")))
        .groupBy(*cell_keys)
        .agg(F.count("*").alias("stations"), *band_sums())
    )
    return long_form(cell_totals, [*cell_keys, "stations"]).select(
        *cell_keys, "band", "stations", "passengers"
    )


def thin_markers(
    coordinates: DataFrame, ridership: DataFrame, spacing_m: float = 1500
) -> DataFrame:
    """Flag the station markers to show at a minimum spacing, prioritizing busier stations."""
    stations = get_latest_station_points(coordinates).join(
        compute_station_totals(ridership), "station_no", "left"
    )
    points = stations.selectExpr(
        "station_no AS id", "coalesce(passengers, 0) AS weight", "lat", "lng"
    )
    return thin_points(points, spacing_m).selectExpr(
        "id AS station_no", "weight AS passengers", "id = shown_as AS shown", "shown_as"
    )
