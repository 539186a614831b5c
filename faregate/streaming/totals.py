"""Streaming passenger aggregations over ridership data. Late rows are never dropped."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faregate.analytics.totals import filter_not_null, filter_known_directions
from faregate.functions.bands import band_sums, band_total, per_band
from faregate.functions.dates import year_month_key
from faregate.functions.geo import is_valid_point
from faregate.operators.columns import unpivot_bands
from faregate.operators.skew import skew_join
from faregate.schema import ALIGHTING, BOARDING, STATION_DAY
from faregate.scratch import checkpoint
from faregate.streaming.sink import PARTITION_COLUMN, Sink, merge_batch

WEEK = 7


def timeband_summary(ridership: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain ``passengers`` and the number of ``readings`` per station, direction and band."""
    keys = ["station_no", "direction"]
    wide_df = ridership.groupBy(*keys).agg(
        *band_sums(), *per_band("count({band})", "readings_")
    )
    summary_df = unpivot_bands(
        wide_df, keys, passengers="{band}", readings="readings_{band}"
    )
    partition_expr = sink.part_of("station_no")
    return sink.for_small_state().upsert(
        summary_df.drop("band_no"), [*keys, "band"], partition_expr
    )


def sliding_week(ridership: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain row and passenger counts per station over seven-day windows sliding by one day."""
    keys = ["station_no", "window_start"]
    window_starts = F.array(
        *(F.date_sub("service_date", offset) for offset in range(WEEK))
    )
    window_totals = (
        _with_passengers(ridership)
        .withColumn("window_start", F.explode(window_starts))
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"), F.sum("passengers").alias("passengers"))
    )
    return sink.upsert(window_totals, keys, year_month_key("window_start"))


def direction_pairing(ridership: DataFrame, sink: Sink) -> StreamingQuery:
    """Pair boardings and alightings per station day. ``paired_at`` is null until both arrive."""

    def when_direction(direction: str, column: str) -> Column:
        return F.when(F.col("direction") == direction, F.col(column))

    boarding_loaded_at = F.min(when_direction(BOARDING, "loaded_at"))
    alighting_loaded_at = F.min(when_direction(ALIGHTING, "loaded_at"))
    both_arrived = boarding_loaded_at.isNotNull() & alighting_loaded_at.isNotNull()
    daily_totals = (
        _with_passengers(filter_known_directions(ridership))
        .groupBy(*STATION_DAY)
        .agg(
            F.sum(when_direction(BOARDING, "passengers")).alias("boardings"),
            F.sum(when_direction(ALIGHTING, "passengers")).alias("alightings"),
            F.when(
                both_arrived, F.greatest(boarding_loaded_at, alighting_loaded_at)
            ).alias("paired_at"),
        )
    )
    return sink.upsert(daily_totals, STATION_DAY, year_month_key("service_date"))


def surge_alerts(ridership: DataFrame, sink: Sink, factor: int = 2) -> StreamingQuery:
    """Flag station days with at least ``factor`` times the passengers of a week earlier.

    Each row contributes to its own day's total and to the baseline for the day a week later. Late
    rows for either day can therefore raise, update or retract an alert without a stream self-join.
    """
    stack_expr = (
        "stack(2, service_date, passengers, NULL, service_date + 7, NULL, passengers)"
    )
    daily_totals = (
        _with_passengers(ridership)
        .selectExpr(
            "station_no", f"{stack_expr} AS (service_date, passengers, week_before)"
        )
        .groupBy(*STATION_DAY)
        .agg(
            F.sum("passengers").alias("passengers"),
            F.sum("week_before").alias("week_before"),
        )
    )
    is_surge = (F.col("week_before") > 0) & (
        F.col("passengers") >= factor * F.col("week_before")
    )
    return sink.upsert(
        daily_totals, STATION_DAY, year_month_key("service_date"), keep=is_surge
    )


def marker_totals(
    ridership: DataFrame, sink: Sink, coordinates: DataFrame
) -> StreamingQuery:
    """Maintain the latest reported day's passenger total for every valid station point.

    Older days are never needed again, so the output table doubles as the state: a batch's latest
    day replaces the stored one, is added to it, or is ignored.
    """
    point_cols = ["point_id", "station_no", "lat", "lng", PARTITION_COLUMN]
    valid_coordinates = coordinates.filter(is_valid_point())
    points = valid_coordinates.withColumn(
        PARTITION_COLUMN, sink.part_of("station_no")
    ).select(*point_cols)
    passenger_sum = F.sum("passengers").alias("passengers")
    table = sink.table().create(
        "point_id bigint, station_no bigint, lat double, lng double, latest_date date, "
        f"passengers bigint, {PARTITION_COLUMN} int"
    )

    def filter_latest_date(df: DataFrame, key: str) -> DataFrame:
        recency_window = Window.partitionBy(key).orderBy(F.desc("latest_date"))
        return (
            df.withColumn("age", F.rank().over(recency_window))
            .filter("age = 1")
            .drop("age")
        )

    def merge_totals(df: DataFrame) -> DataFrame:
        return (
            filter_latest_date(df, "point_id")
            .groupBy(*point_cols, "latest_date")
            .agg(passenger_sum)
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_totals = batch_df.groupBy("station_no", "latest_date").agg(passenger_sum)
        latest_totals = checkpoint(filter_latest_date(daily_totals, "station_no"))
        merge_batch(
            table,
            skew_join(points, latest_totals, ["station_no"]),
            batch_id,
            merge_totals,
        )

    stream_df = _with_passengers(ridership).selectExpr(
        "station_no", "service_date AS latest_date", "passengers"
    )
    return sink.start(stream_df, write_batch)


def _with_passengers(ridership: DataFrame) -> DataFrame:
    return filter_not_null(ridership, *STATION_DAY).withColumn(
        "passengers", band_total()
    )
