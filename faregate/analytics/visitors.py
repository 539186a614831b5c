"""Queries over visitor map actions: moves, category searches and marker clicks.

Actions may be delivered more than once, so they are deduplicated. Many actions share the initial
viewport, so each distinct viewport is queried once and the results are joined back.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.analytics.markers import get_place_details
from faregate.analytics.totals import filter_not_null
from faregate.functions.geo import is_valid_point
from faregate.operators.boxes import find_points_in_viewports, aggregate_in_viewports
from faregate.operators.ordering import assign_range_slices, with_preceding_aggregates
from faregate.operators.skew import skew_join
from faregate.schema import BOUNDS
from faregate.scratch import checkpoint

ACTION_ORDER = ("acted_at", "action_id")


def is_map_move() -> Column:
    """Return whether an action is a map move."""
    return F.col("kind") == "move"


def is_category_press() -> Column:
    """Return whether an action is a category button press."""
    return (F.col("kind") == "category") & (F.col("category") != "")


def is_marker_click() -> Column:
    """Return whether an action is a marker click."""
    return (F.col("kind") == "marker") & F.col("place_id").isNotNull()


def get_click_details(actions: DataFrame, places: DataFrame) -> DataFrame:
    """Look up the pop-up fields for every click on a known place."""
    clicks = (
        actions.filter(is_marker_click()).select("action_id", "place_id").distinct()
    )
    details = get_place_details(places)
    return skew_join(clicks, details, ["place_id"]).select(
        "action_id", *details.columns
    )


def count_viewport_stations(actions: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Count the valid ``points`` and distinct ``stations`` in the viewport of each map move.

    Each station is reduced to the bounding box of its locations, and fully contained boxes are
    aggregated in bulk. Individual locations are checked only for stations that partially overlap
    a viewport.
    """
    locations = checkpoint(
        coordinates.filter(is_valid_point())
        .groupBy("station_no", "lat", "lng")
        .agg(F.count("*").alias("points"))
    )
    null_station_key = F.when(
        F.col("station_no").isNull(), F.struct("lat", "lng")
    ).alias("spot")
    bounding_boxes = locations.groupBy("station_no", null_station_key).agg(
        *(F.min(axis).alias(axis) for axis in ("lat", "lng")),
        *(F.max(axis).alias(f"far_{axis}") for axis in ("lat", "lng")),
        F.sum("points").alias("points"),
        F.least(F.count("station_no"), F.lit(1)).alias("stations"),
    )

    moves = actions.filter(is_map_move()).select("action_id", *BOUNDS)
    sum_exprs = [F.sum(name).alias(name) for name in ("points", "stations")]
    overlaps = checkpoint(
        aggregate_in_viewports(
            moves.select(*BOUNDS).distinct(), bounding_boxes, ["points", "stations"]
        )
        .groupBy(*BOUNDS, F.expr("if(inside, NULL, station_no) AS station_no"))
        .agg(*sum_exprs)
    )
    partial_overlaps = overlaps.filter("station_no IS NOT NULL").select(
        *BOUNDS, "station_no"
    )
    partial_counts = (
        aggregate_in_viewports(
            partial_overlaps,
            locations.join(partial_overlaps, "station_no", "left_semi"),
            ["points"],
            ["station_no"],
        )
        .groupBy(*partial_overlaps.columns)
        .agg(sum_exprs[0], F.lit(1).alias("stations"))
    )
    counts = (
        overlaps.filter("station_no IS NULL")
        .union(partial_counts)
        .groupBy(*BOUNDS)
        .agg(*sum_exprs)
    )
    return skew_join(moves.distinct(), counts, BOUNDS, "left").drop(*BOUNDS).fillna(0)


def get_category_selections(actions: DataFrame) -> DataFrame:
    """Return the presses that select a category, each with the bounds of the preceding move.

    Category buttons toggle, so only odd-numbered presses in a consecutive run on one button are
    selections. Sessions are processed in range slices because a kiosk session can be unbounded.
    """
    session_key = ["session_id"]
    events = actions.filter(is_map_move() | is_category_press()).select(
        *session_key, *ACTION_ORDER, "kind", "category", *BOUNDS
    )
    sliced_events = assign_range_slices(
        events.distinct(), [*session_key, *ACTION_ORDER]
    )
    history_aggs = {
        "presses_before": (F.sum, F.when(is_category_press(), 1)),
        "last_press": (
            F.max,
            F.when(is_category_press(), F.struct(*ACTION_ORDER, "category")),
        ),
        "last_move": (F.max, F.when(is_map_move(), F.struct(*ACTION_ORDER, *BOUNDS))),
    }
    presses = checkpoint(
        with_preceding_aggregates(
            sliced_events, session_key, ACTION_ORDER, history_aggs
        )
        .filter(is_category_press())
        .fillna({"presses_before": 0})
        .withColumn(
            "starts_run", ~F.col("category").eqNullSafe(F.col("last_press.category"))
        )
    )
    run_start_agg = {
        "run_start": (F.max, F.when(F.col("starts_run"), F.col("presses_before")))
    }
    return (
        with_preceding_aggregates(presses, session_key, ACTION_ORDER, run_start_agg)
        .filter("starts_run OR (presses_before - run_start) % 2 = 0")
        .select(
            "action_id",
            *session_key,
            "category",
            *(f"last_move.{bound}" for bound in BOUNDS),
        )
    )


def get_category_search_results(actions: DataFrame, places: DataFrame) -> DataFrame:
    """Return the matching places in the visitor's viewport for each category selection."""
    selections = checkpoint(filter_not_null(get_category_selections(actions), *BOUNDS))
    join_keys = ["category", *BOUNDS]
    candidates = filter_not_null(places, "category").filter(is_valid_point())
    matched_places = find_points_in_viewports(
        selections.select(*join_keys).distinct(),
        candidates.select("place_id", "category", "lat", "lng"),
        on=["category"],
    )
    results = skew_join(selections, matched_places, join_keys)
    return results.select("action_id", "place_id", "session_id", "category")
