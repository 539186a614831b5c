"""Ridership by calendar period: rollups, yearly comparisons and rolling averages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.analytics.totals import compute_daily_totals, filter_not_null
from faregate.functions.bands import band_total
from faregate.functions.dates import explode_calendar_periods
from faregate.operators.ordering import assign_range_slices, with_preceding_aggregates
from faregate.schema import ALIGHTING, BOARDING, DIRECTIONS, STATION_DAY


def compute_calendar_rollup(ridership: DataFrame) -> DataFrame:
    """Sum passengers by direction and count reporting stations per day, month, year and overall."""
    direction = F.col("direction")
    measures = {
        "boardings": direction == BOARDING,
        "alightings": direction == ALIGHTING,
        "unassigned": direction.isNull() | ~direction.isin(*DIRECTIONS),
    }
    measure_exprs = (
        F.when(condition, F.col("passengers")).otherwise(0)
        for condition in measures.values()
    )
    station_days = (
        filter_not_null(ridership, "service_date")
        .withColumn("passengers", band_total())
        .groupBy(*STATION_DAY)
        .agg(
            *(
                F.sum(expr).alias(name)
                for name, expr in zip(measures, measure_exprs, strict=True)
            )
        )
    )
    periods = explode_calendar_periods(
        F.col("service_date"), ("day", "month", "year", "all")
    )
    return (
        station_days.select(periods, "station_no", *measures)
        .groupBy("grain", "period_start")
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            F.count_distinct("station_no").alias("stations"),
        )
    )


def compare_year_over_year(ridership: DataFrame) -> DataFrame:
    """Compare each station's mean daily total per month with the same month of the prior year."""
    month_window = Window.partitionBy("station_no", F.month("month_start"))
    prior_year_window = month_window.orderBy(F.year("month_start")).rangeBetween(-1, -1)
    return (
        compute_daily_totals(ridership)
        .groupBy("station_no", F.trunc("service_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("days"),
            (F.sum("passengers") / F.count("*")).alias("mean_daily"),
        )
        .withColumn("previous_mean", F.max("mean_daily").over(prior_year_window))
        .withColumn("ratio", F.try_divide("mean_daily", "previous_mean"))
    )


def compute_rolling_daily_means(
    ridership: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute trailing means of each station's daily totals.

    Windows are measured in calendar days, so missing dates do not extend them.
    """
    date_window = Window.partitionBy("station_no").orderBy(F.unix_date("service_date"))
    columns = {}
    for days in window_days:
        trailing_window = date_window.rangeBetween(1 - days, 0)
        columns[f"days_{days}"] = F.count("*").over(trailing_window)
        columns[f"mean_{days}"] = F.avg("passengers").over(trailing_window)
    return compute_daily_totals(ridership).withColumns(columns)


def ridership_concentration(ridership: DataFrame) -> DataFrame:
    """Rank stations by passengers per year, with their cumulative share of the yearly total."""
    totals = (
        filter_not_null(ridership, *STATION_DAY)
        .groupBy(F.year("service_date").alias("service_year"), "station_no")
        .agg(F.sum(band_total()).alias("passengers"))
        .filter("passengers > 0")
    )
    sort_order = [F.desc("passengers"), "station_no"]
    sliced = assign_range_slices(totals, ["service_year", *sort_order])
    preceding_aggs = {
        "stations_ahead": (F.sum, F.lit(1)),
        "carried_ahead": (F.sum, F.col("passengers")),
    }
    yearly_totals = sliced.groupBy("service_year").agg(
        F.sum("passengers").alias("year_total")
    )
    return (
        with_preceding_aggregates(sliced, ["service_year"], sort_order, preceding_aggs)
        .join(F.broadcast(yearly_totals), "service_year")
        .selectExpr(
            "service_year",
            "station_no",
            "passengers",
            "coalesce(stations_ahead, 0) + 1 AS ranking",
            "(coalesce(carried_ahead, 0) + passengers) / year_total AS cumulative_share",
        )
    )
