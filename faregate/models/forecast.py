"""Daily ridership forecasts per station.

The forecast is the station's median for that day of the week, scaled by the ratio of its recent
totals to their day-of-week medians. Medians are robust to closures and outliers, and the scaling
tracks growth and level shifts.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.analytics.totals import compute_daily_totals
from faregate.functions.dates import is_weekend
from faregate.scratch import checkpoint

logger = logging.getLogger(__name__)

RECENT_DAYS = 14


@dataclass(frozen=True)
class BacktestResult:
    """Forecasts with actuals, and the total absolute errors of the model and the baseline."""

    forecasts: DataFrame
    model_error: float
    baseline_error: float


def forecast(history: DataFrame, targets: DataFrame, min_history: int = 1) -> DataFrame:
    """Add ``predicted`` to each station-day in ``targets``, using the daily totals in ``history``.

    ``baseline`` is the simple mean for the day of the week. Stations with fewer than
    ``min_history`` days of history are excluded.
    """
    weekday = F.weekday("service_date")
    recency_window = Window.partitionBy("station_no").orderBy(F.desc("service_date"))
    model = (
        history.withColumn("weekday", weekday)
        .withColumn("is_recent", F.row_number().over(recency_window) <= RECENT_DAYS)
        .transform(_with_weekday_baselines)
        .groupBy("station_no")
        .agg(
            F.count("*").alias("days"),
            F.expr(
                "map_from_entries(collect_set(struct(weekday, struct(usual, mean)))) AS week"
            ),
            F.expr(
                "struct(median(passengers) AS usual, avg(passengers) AS mean) AS any_day"
            ),
            F.expr(
                "median(try_divide(passengers, usual)) FILTER (WHERE is_recent) AS level"
            ),
        )
        .filter(F.col("days") >= min_history)
    )
    return (
        targets.join(model, "station_no")
        .withColumn("day", F.coalesce(F.try_element_at("week", weekday), "any_day"))
        .selectExpr(
            *targets.columns,
            "greatest(day.usual * coalesce(level, 1), 0D) AS predicted",
            "greatest(day.mean, 0D) AS baseline",
        )
    )


def forecast_ahead(ridership: DataFrame, horizon: int = 14) -> DataFrame:
    """Forecast the next ``horizon`` days for stations that reported in the last ``horizon`` days."""
    totals = _with_days_before_end(compute_daily_totals(ridership))
    last_date = F.date_add("service_date", "days_left")
    targets = (
        totals.filter(F.col("days_left") < horizon)
        .select("station_no", last_date.alias("last_date"))
        .distinct()
        .selectExpr(
            "station_no",
            f"explode(sequence(last_date + 1, last_date + {horizon})) AS service_date",
        )
    )
    return forecast(totals, targets).drop("baseline")


def backtest(
    ridership: DataFrame, horizon: int = 14, min_history: int = 28
) -> BacktestResult:
    """Hold out the last ``horizon`` calendar days and forecast them from the earlier data.

    The model is evaluated on stations with at least ``min_history`` days before the holdout.
    """
    totals = _with_days_before_end(compute_daily_totals(ridership))
    holdout = totals.filter(F.col("days_left") < horizon)
    targets = holdout.selectExpr("station_no", "service_date", "passengers AS actual")
    history = totals.filter(F.col("days_left") >= horizon)
    forecasts = checkpoint(forecast(history, targets, min_history))
    model_error, baseline_error = forecasts.selectExpr(
        *(
            f"coalesce(sum(abs({name} - actual)), 0)"
            for name in ("predicted", "baseline")
        )
    ).first()
    logger.info(
        "Summed absolute error: model %.0f, baseline %.0f", model_error, baseline_error
    )
    return BacktestResult(forecasts.drop("baseline"), model_error, baseline_error)


def _with_weekday_baselines(history: DataFrame) -> DataFrame:
    """Add the shrunk median (``usual``) and the ``mean`` total per station and ``weekday``.

    The median of a small, noisy sample is unreliable, so it is shrunk towards the pooled weekday
    or weekend median. The smaller the gap relative to two standard errors, the more it shrinks.
    """
    day_type_window = Window.partitionBy("station_no", "weekend")
    weekday_window = Window.partitionBy("station_no", "weekend", "weekday")
    return (
        history.withColumn("weekend", is_weekend("service_date"))
        .select(
            "*",
            F.median("passengers").over(day_type_window).alias("pooled"),
            F.median("passengers").over(weekday_window).alias("own"),
            F.avg("passengers").over(weekday_window).alias("mean"),
            F.variance("passengers").over(weekday_window).alias("variance"),
            F.count("*").over(weekday_window).alias("samples"),
        )
        .withColumn("gap", F.col("own") - F.col("pooled"))
        .withColumn(
            "belief",
            F.expr("try_divide(gap * gap, gap * gap + 4 * variance / samples)"),
        )
        .selectExpr(
            *history.columns, "pooled + gap * coalesce(belief, 0) AS usual", "mean"
        )
    )


def _with_days_before_end(totals: DataFrame) -> DataFrame:
    """Add ``days_left``, the number of days from each date to the latest date in the data."""
    totals = checkpoint(totals)
    last_date = totals.agg(F.max("service_date")).first()[0]
    return totals.withColumn("days_left", F.datediff(F.lit(last_date), "service_date"))
