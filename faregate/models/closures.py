"""Estimate passenger diversion from closed stations to their neighbours.

A station's baseline ridership is estimated from its open days before and after a closure, so
closures can be of any length. Days on which a neighbour was closed are excluded from the baseline
when other days are available, because they include the effect being measured.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.analytics.totals import get_latest_station_points
from faregate.functions.dates import is_weekend
from faregate.models.flows import get_route_sections
from faregate.operators.proximity import join_within_distance
from faregate.operators.skew import (
    repartition_for_compute,
    skew_join,
    estimate_partition_count,
)
from faregate.schema import STATION_DAY
from faregate.scratch import checkpoint, checkpoint_to_parquet

# The baseline window spans this many days of the same type (weekday or weekend) on either side.
COMPARED_DAYS = 10
# Number of contributing stations at which the network-wide daily factor gets a weight of 0.5.
HALF_BELIEVED_STATIONS = 2

_PAIR = ("closed_no", "neighbour_no", "distance_m")
_NEIGHBOUR_DAY = ["neighbour_no", "service_date"]


def estimate_closure_diversion(
    totals: DataFrame,
    coordinates: DataFrame,
    route_stops: DataFrame | None = None,
    radius_m: float = 2000,
    closure_threshold: float = 0.1,
) -> DataFrame:
    """Estimate the passengers diverted to each neighbour of a closed station from daily ``totals``.

    Neighbours are stations within ``radius_m`` metres, plus adjacent stops if routes are provided.
    A station is closed on a day if it reports less than ``closure_threshold`` times its busy-day
    ridership. Days with no report are treated as unknown. A neighbour's excess ridership is
    allocated to same-day closures in proportion to their losses.

    ``diverted_share`` is non-negative and sums to at most 1 per closed station.
    An estimate is ``significant`` if it exceeds twice its ``standard_error``.
    """
    totals = checkpoint_to_parquet(totals)
    num_partitions = estimate_partition_count(totals)
    days = checkpoint(
        _with_closed_flag(
            totals.repartition(num_partitions, "station_no"), closure_threshold
        )
    )
    closed_days = days.filter("closed").selectExpr(
        "station_no AS closed_no", "service_date"
    )
    closed_stations = closed_days.select("closed_no").distinct()
    neighbours = _find_neighbours(closed_stations, coordinates, route_stops, radius_m)
    exposures = checkpoint(
        skew_join(repartition_for_compute(closed_days), neighbours, ["closed_no"])
    )
    days = checkpoint(_with_expected_passengers(days, exposures, num_partitions))

    losses = days.filter("closed").selectExpr(
        "station_no AS closed_no",
        "service_date",
        "greatest(expected - passengers, 0) AS lost",
    )
    exposure_losses = checkpoint(
        skew_join(exposures, losses, ["closed_no", "service_date"])
    )
    open_days = days.filter("NOT closed").withColumnRenamed("station_no", _PAIR[1])
    # Cap each day's excess at the ridership lost nearby to limit the effect of outliers.
    daily_diversion = checkpoint(
        exposure_losses.groupBy(*_NEIGHBOUR_DAY)
        .agg(F.sum("lost").alias("lost_nearby"))
        .repartition(num_partitions, *_NEIGHBOUR_DAY)
        .join(
            open_days.repartition(num_partitions, *_NEIGHBOUR_DAY).hint("merge"),
            _NEIGHBOUR_DAY,
        )
        .selectExpr(
            *_NEIGHBOUR_DAY,
            "greatest(least(try_divide(passengers - expected, lost_nearby), 1), -1) AS share",
            "try_divide(noise * expected, lost_nearby) AS error",
        )
    )
    estimates = (
        skew_join(exposure_losses, daily_diversion, _NEIGHBOUR_DAY)
        .groupBy(*_PAIR)
        .agg(
            F.count("*").alias("closure_days"),
            F.avg("lost").alias("lost_per_day"),
            F.expr("greatest(try_divide(sum(lost * share), sum(lost)), 0) AS estimate"),
            # Independent daily errors average out, but the error in their shared baseline does not.
            F.expr(f"""try_divide(
                    sqrt(sum(pow(lost * error, 2)) + pow(sum(lost * error), 2) / {COMPARED_DAYS}),
                    sum(lost)) AS standard_error"""),
        )
    )
    total_share = F.sum("estimate").over(Window.partitionBy("closed_no"))
    capped_estimates = estimates.withColumn(
        "share", F.col("estimate") / F.greatest(total_share, F.lit(1))
    )
    return capped_estimates.selectExpr(
        *_PAIR,
        "closure_days",
        "lost_per_day",
        "share * lost_per_day AS diverted_per_day",
        "share AS diverted_share",
        "standard_error",
        "coalesce(estimate > 2 * standard_error, false) AS significant",
    )


def _with_closed_flag(totals: DataFrame, closure_threshold: float) -> DataFrame:
    """Add ``closed``, based on the 80th percentile of non-zero totals per station and day type."""

    def compute_p80(*keys: str) -> Column:
        # Interpolating reciprocals favours the lower of two totals, so it is robust to outliers.
        reciprocal = F.try_divide(F.lit(1), "passengers")
        return 1 / F.percentile(reciprocal, 0.2).over(Window.partitionBy(*keys))

    p80_passengers = F.coalesce(
        compute_p80("station_no", "weekend"), compute_p80("station_no"), F.lit(0)
    )
    return totals.withColumns(
        {
            "passengers": F.greatest("passengers", F.lit(0)),
            "weekend": is_weekend("service_date"),
        }
    ).withColumn("closed", F.col("passengers") < closure_threshold * p80_passengers)


def _find_neighbours(
    closed_stations: DataFrame,
    coordinates: DataFrame,
    route_stops: DataFrame | None,
    radius_m: float,
) -> DataFrame:
    """Pair closed stations with neighbours. Adjacent stops beyond the radius have null distance."""
    points = get_latest_station_points(coordinates)
    closed_points = points.withColumnRenamed("station_no", "closed_no").join(
        closed_stations, "closed_no"
    )
    pairs = join_within_distance(closed_points, points, radius_m).filter(
        "closed_no != near_station_no"
    )
    pairs = pairs.select("closed_no", "near_station_no", "distance_m").toDF(*_PAIR)
    if route_stops is None:
        return pairs
    adjacent_stops = get_route_sections(route_stops).selectExpr(
        "from_no", "to_no", "double(NULL)"
    )
    return (
        pairs.union(adjacent_stops)
        .groupBy(*_PAIR[:2])
        .agg(F.max(_PAIR[2]).alias(_PAIR[2]))
    )


def _with_expected_passengers(
    days: DataFrame, exposures: DataFrame, num_partitions: int
) -> DataFrame:
    """Add the ``expected`` passenger count assuming no closures, and its relative ``noise``.

    The network-wide daily factor (``mood``) is the median, across unaffected stations, of each
    station's ridership relative to its own median. It adjusts for seasonality, holidays and
    weather, and shrinks towards 1 when few stations contribute.
    """
    exposed_days = exposures.selectExpr(
        "neighbour_no AS station_no", "service_date", "true AS exposed"
    )
    exposed_days = exposed_days.distinct().repartition(num_partitions, *STATION_DAY)
    day_type_window = Window.partitionBy("station_no", "weekend")
    days = checkpoint(
        days.repartition(num_partitions, *STATION_DAY)
        .join(exposed_days.hint("merge"), list(STATION_DAY), "left")
        .repartition(num_partitions, "station_no")
        .withColumn(
            "quiet", F.expr("if(NOT closed AND exposed IS NULL, passengers, NULL)")
        )
        .withColumn(
            "ratio", F.try_divide("quiet", F.median("quiet").over(day_type_window))
        )
    )
    weight_sql = (
        f"pow(count(ratio), 2) / (pow(count(ratio), 2) + {HALF_BELIEVED_STATIONS**2})"
    )
    daily_factors = days.groupBy("service_date").agg(
        F.expr(f"pow(coalesce(percentile_approx(ratio, 0.5), 1), {weight_sql}) AS mood")
    )
    adjusted_unaffected = F.expr("quiet / mood")
    adjusted_open = F.expr("if(closed, NULL, passengers / mood)")
    station_window = Window.partitionBy("station_no")
    baseline_input = F.when(
        F.count(adjusted_unaffected).over(day_type_window) > 0, adjusted_unaffected
    ).otherwise(adjusted_open)
    baseline = F.coalesce("like_level", F.median(adjusted_open).over(station_window))
    relative_error = F.expr(
        "abs(try_divide(if(closed, NULL, passengers), expected) - 1)"
    )
    return (
        days.join(F.broadcast(daily_factors), "service_date")
        .repartition(num_partitions, "station_no")
        .sortWithinPartitions("station_no", "weekend", "service_date")
        .withColumn("learned_from", baseline_input)
        .transform(_with_rolling_median, "like_level", F.col("learned_from"))
        .withColumn("expected", baseline * F.col("mood"))
        .withColumn("noise", 1.4826 * F.median(relative_error).over(station_window))
        .select(
            "station_no", "service_date", "passengers", "closed", "expected", "noise"
        )
    )


def _with_rolling_median(days: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a rolling median of non-null values per station and day type, skipping over any gaps."""
    day_type_window = Window.partitionBy("station_no", "weekend")
    rolling_window = day_type_window.orderBy("seen").rangeBetween(
        1 - COMPARED_DAYS, COMPARED_DAYS
    )
    numbered_days = days.withColumn(
        "seen", F.count(value).over(day_type_window.orderBy("service_date"))
    )
    return numbered_days.withColumn(name, F.percentile(value, 0.5).over(rolling_window))
