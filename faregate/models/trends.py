"""Demand over time: linear trends, level shifts and a network-wide demand index."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.analytics.totals import compute_daily_totals
from faregate.functions.dates import is_weekend
from faregate.functions.vectors import array_literal
from faregate.scratch import checkpoint
from faregate.session import create_local_df


def fit_station_trends(ridership: DataFrame, min_days: int = 28) -> DataFrame:
    """Fit ``total = base_level + daily_growth * days + weekend_effect`` for every station.

    Days are counted from the station's first date. The least-squares fit is two parallel lines,
    through the weekday mean and the weekend mean, so it can be computed from simple aggregates.
    """

    def value_for_day_type(weekend: bool, value: Column) -> Column:
        return F.max(F.when(F.col("weekend") == weekend, value))

    def intercept(mean_col: str) -> Column:
        return F.expr(f"{mean_col}.total - daily_growth * ({mean_col}.day - first_day)")

    epoch_day = F.unix_date("service_date")
    mean_point = F.struct("day", "total")
    base_level = intercept("weekdays")
    return (
        compute_daily_totals(ridership)
        .groupBy("station_no", is_weekend("service_date").alias("weekend"))
        .agg(
            F.count("*").alias("days"),
            F.min(epoch_day).alias("first_day"),
            F.avg(epoch_day).alias("day"),
            F.avg("passengers").alias("total"),
            F.regr_sxy("passengers", epoch_day).alias("sxy"),
            F.regr_sxx("passengers", epoch_day).alias("sxx"),
        )
        .filter("days >= 2")
        .groupBy("station_no")
        .agg(
            F.sum("days").alias("days"),
            F.min("first_day").alias("first_day"),
            (F.sum("sxy") / F.sum("sxx")).alias("daily_growth"),
            value_for_day_type(False, mean_point).alias("weekdays"),
            value_for_day_type(True, mean_point).alias("weekends"),
        )
        .filter(f"days >= {min_days} AND weekdays IS NOT NULL AND weekends IS NOT NULL")
        .select(
            "station_no",
            "days",
            base_level.alias("base_level"),
            "daily_growth",
            (intercept("weekends") - base_level).alias("weekend_effect"),
        )
    )


def detect_level_shifts(ridership: DataFrame, min_segment_days: int = 10) -> DataFrame:
    """Find the change point that best splits each station's weekday totals into two levels.

    Minimizing the within-segment sum of squares is equivalent to maximizing the between-segment
    sum of squares, which running sums give for every split at once. Ties go to the earliest split.
    """
    station_window = Window.partitionBy("station_no")
    preceding_window = station_window.orderBy("service_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    split_score = F.expr(
        "pow(double(sum_before) * days_after - double(sum_after) * days_before, 2)"
        " / (days_before * days_after)"
    )
    candidate_split = F.struct(
        -split_score,
        F.col("service_date").alias("shift_date"),
        F.expr("sum_before / days_before AS mean_before"),
        F.expr("sum_after / days_after AS mean_after"),
    )
    return (
        compute_daily_totals(ridership.filter(~is_weekend("service_date")))
        .withColumns(
            {
                "days_before": F.count("*").over(preceding_window),
                "sum_before": F.sum("passengers").over(preceding_window),
                "days": F.count("*").over(station_window),
                "total": F.sum("passengers").over(station_window),
            }
        )
        .selectExpr(
            "*", "days - days_before AS days_after", "total - sum_before AS sum_after"
        )
        .filter(F.least("days_before", "days_after") >= min_segment_days)
        .groupBy("station_no")
        .agg(F.min(candidate_split).alias("best"))
        .select("station_no", "best.shift_date", "best.mean_before", "best.mean_after")
    )


def compute_network_demand_index(
    ridership: DataFrame, iterations: int = 15
) -> DataFrame:
    """Compute a daily demand index, with mean 1, that is robust to stations joining or leaving.

    Each positive daily total is modelled as a station level times a date index, and the two are
    fitted alternately. Only the index, one value per date, is sent to the executors. Each
    iteration is one pass over the stations, and station levels stay local to their task.
    """
    spark = ridership.sparkSession
    totals = checkpoint(compute_daily_totals(ridership).filter("passengers > 0"))
    daily_stats = sorted(
        totals.groupBy("service_date").agg(F.count("*"), F.sum("passengers")).collect()
    )
    positions = [(date, position) for position, (date, _, _) in enumerate(daily_stats)]
    calendar = create_local_df(spark, positions, "service_date date, position int")
    # Stations that report on the same dates can be fitted as one cohort, with their levels summed.
    cohorts = checkpoint(
        totals.join(F.broadcast(calendar), "service_date")
        .groupBy("station_no")
        .agg(
            F.sort_array(F.collect_list("position")).alias("days"),
            F.sum("passengers").alias("total"),
        )
        .groupBy("days")
        .agg(F.sum("total").alias("total"))
    )
    demand = np.array([passengers for _, _, passengers in daily_stats], dtype=float)
    index = np.ones(len(daily_stats))
    for _ in range(iterations):
        level_sums = (
            cohorts.withColumn("index", array_literal(index))
            .selectExpr(
                "days",
                "total / aggregate(days, 0D, (s, day) -> s + index[day]) AS level",
            )
            .selectExpr("explode(days) AS position", "level")
            .groupBy("position")
            .sum("level")
        )
        index = demand / [level for _, level in sorted(level_sums.collect())]
    normalized = index * len(index) / index.sum()
    rows = [
        (date, num_stations, value)
        for (date, num_stations, _), value in zip(daily_stats, normalized, strict=True)
    ]
    return create_local_df(
        spark, rows, "service_date date, stations bigint, demand_index double"
    )
