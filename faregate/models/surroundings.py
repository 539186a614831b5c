"""Prediction of a station's daily ridership from nearby places.

The model is a ridge regression of log passengers on the log place counts within several radii.
Stations are hashed into folds, and each fold is predicted by a model trained on the others, so
all predictions are out-of-fold. A single aggregation computes the normal equations for all
folds.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.analytics.neighbourhood import WALKING_DISTANCE_M
from faregate.analytics.totals import compute_daily_totals, get_latest_station_points
from faregate.functions.geo import is_valid_point
from faregate.functions.vectors import array_literal, dot
from faregate.operators.catchment import count_points_within_radii
from faregate.scratch import checkpoint

RING_RADII_M = (WALKING_DISTANCE_M // 4, WALKING_DISTANCE_M // 2, WALKING_DISTANCE_M)
NUM_FOLDS = 10


def predict_ridership_from_surroundings(
    ridership: DataFrame,
    coordinates: DataFrame,
    places: DataFrame,
    penalty: float = 1.0,
) -> DataFrame:
    """Predict the mean daily total of every station with coordinates, even without ridership data."""
    points = checkpoint(get_latest_station_points(coordinates))
    valid_places = places.filter(is_valid_point()).withColumn("kind", F.lit("place"))
    place_counts = count_points_within_radii(
        points.withColumnRenamed("station_no", "id"), valid_places, RING_RADII_M
    )
    daily_means = (
        compute_daily_totals(ridership)
        .groupBy("station_no")
        .agg(F.avg("passengers").alias("mean_daily"))
    )
    count_cols = [F.expr(f"coalesce(counts[{i}], 0)") for i in range(len(RING_RADII_M))]
    stations = checkpoint(
        points.join(
            place_counts.withColumnRenamed("id", "station_no"), "station_no", "left"
        )
        .join(daily_means, "station_no", "left")
        .select(
            "station_no",
            count_cols[-1].alias("nearby_places"),
            "mean_daily",
            F.array(F.lit(1.0), *map(F.log1p, count_cols)).alias("x"),
            F.pmod(F.xxhash64("station_no"), NUM_FOLDS).alias("fold"),
        )
    )
    coefficients = array_literal(
        _fit_cross_validation_models(stations, 1 + len(count_cols), penalty)
    )
    predicted = F.exp(dot("x", coefficients[F.col("fold")]))
    return stations.withColumn("predicted", predicted).drop("x", "fold")


def _fit_cross_validation_models(
    stations: DataFrame, num_features: int, penalty: float
) -> np.ndarray:
    """Return one row of coefficients per fold, fitted to the stations of all other folds."""
    terms = [*(f"x[{j}]" for j in range(num_features)), "ln(mean_daily)"]
    product_sums = (
        F.expr(f"sum(x[{i}] * {term})") for i in range(num_features) for term in terms
    )
    normal_equations = np.zeros((NUM_FOLDS, num_features, num_features + 1))
    for fold, *sums in (
        stations.filter("mean_daily > 0").groupBy("fold").agg(*product_sums).collect()
    ):
        normal_equations[fold] = np.reshape(sums, (num_features, num_features + 1))
    # The intercept is effectively unregularized. Its tiny penalty keeps an empty fit solvable.
    ridge = np.diag([1e-9, *[penalty] * (num_features - 1)])
    training_sums = (
        np.delete(normal_equations, fold, axis=0).sum(axis=0)
        for fold in range(NUM_FOLDS)
    )
    return np.array(
        [np.linalg.solve(sums[:, :-1] + ridge, sums[:, -1]) for sums in training_sums]
    )
