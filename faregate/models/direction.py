"""Classify rows as boarding or alighting using only their hourly counts.

Passengers alight some time after they board, so a station's two hourly profiles are offset in time.
A linear discriminant on the profile shape detects this offset. It is fitted as a ridge regression
on the labels -1 and 1. The normal equations are sums over rows, so training takes a single pass
over the table, with each task contributing one small matrix.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.functions.bands import band_total
from faregate.schema import ALIGHTING, BANDS, BOARDING, DIRECTIONS, REPORT_KEY
from faregate.scratch import checkpoint

logger = logging.getLogger(__name__)

# Labelled rows are held out for testing if their day of the month is a multiple of this.
TEST_DAY_STEP = 5

_FEATURES = 1 + 3 * len(BANDS)


@dataclass(frozen=True)
class DirectionRecoveryResult:
    """Test and unlabelled rows with a ``predicted`` column, and the test set accuracy."""

    rows: DataFrame
    accuracy: float | None


def _NUM_FEATURES(ridership: DataFrame) -> DirectionRecoveryResult:
    """Train on labelled rows and predict the direction of held-out and unlabelled rows."""
    is_labelled = F.col("direction").isin(*DIRECTIONS).eqNullSafe(True)
    is_test_day = (F.dayofmonth("service_date") % TEST_DAY_STEP).eqNullSafe(0)
    weights = fit_discriminant(ridership.filter(is_labelled & ~is_test_day))
    predictions = predict_direction(
        ridership.filter(~is_labelled | is_test_day), weights
    )
    result_df = checkpoint(
        predictions.select(*REPORT_KEY, band_total().alias("passengers"), "predicted")
    )
    accuracy = (
        result_df.filter(is_labelled)
        .selectExpr("avg(int(predicted = direction))")
        .first()[0]
    )
    logger.info("Accuracy on the test rows: %s", accuracy)
    return DirectionRecoveryResult(result_df, accuracy)


def fit_discriminant(train_df: DataFrame, l2_penalty: float = 0.01) -> np.ndarray:
    """Fit feature weights that score boarding rows above 0 and alighting rows below 0."""
    label = F.when(F.col("direction") == BOARDING, 1.0).otherwise(-1.0).alias("label")
    equation_sums = (
        train_df.select(label, *BANDS)
        .mapInArrow(_accumulate_normal_equations, "entry bigint, amount double")
        .groupBy("entry")
        .sum("amount")
    )
    equations = np.zeros((_FEATURES, _FEATURES + 1))
    for flat_index, value in equation_sums.collect():
        equations.flat[flat_index] = value
    return np.linalg.solve(
        equations[:, :-1] + l2_penalty * np.eye(_FEATURES), equations[:, -1]
    )


def predict_direction(df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add the ``predicted`` direction, using only the weights and each row's 20 band counts."""

    @F.arrow_udf("boolean")
    def is_boarding(*counts: pa.Array) -> pa.Array:
        return pa.array(np.einsum("f,fr->r", weights, _extract_features(counts)) >= 0)

    return df.withColumn(
        "predicted", F.when(is_boarding(*BANDS), BOARDING).otherwise(ALIGHTING)
    )


def _accumulate_normal_equations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    equations = np.zeros((_FEATURES, _FEATURES + 1))
    for batch in batches:
        label, *counts = batch.columns
        features = _extract_features(counts)
        equations += features @ np.vstack([features, label.to_numpy()]).T
    yield pa.record_batch(
        [np.arange(equations.size), equations.ravel()], ["entry", "amount"]
    )


def _extract_features(counts: Sequence[pa.Array]) -> np.ndarray:
    """Return an intercept plus each band's square-root share, log share and missing indicator."""
    raw_counts = np.array(
        [band.to_numpy(zero_copy_only=False) for band in counts], dtype=float
    )
    clipped_counts = np.fmax(raw_counts, 0)
    total = np.maximum(clipped_counts.sum(axis=0), 1)
    share_features = np.sqrt(clipped_counts / total), np.log(
        (clipped_counts + 1) / total
    )
    return np.vstack([np.ones_like(total), *share_features, np.isnan(raw_counts)])
