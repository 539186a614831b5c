"""Anomaly scoring of each station day's hourly profile, independent of total volume.

A concert can inflate two evening bands and a stuck counter can flatten a morning while the daily
total looks normal. Profiles are compared by Hellinger distance, which uses square roots of shares
so that counting noise has the same variance in low-volume and high-volume bands.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.analytics.totals import filter_not_null
from faregate.functions.bands import band_array, band_label
from faregate.functions.dates import is_weekend
from faregate.schema import BANDS, DIRECTIONS, REPORT_KEY, STATION_DAY
from faregate.scratch import checkpoint

# Prevents tiny deviations from scoring high at stations with near-identical daily profiles.
MIN_TYPICAL_DISTANCE = 0.01
# Prior weight of the network's typical distance, in equivalent days of station history.
NETWORK_DAYS = 3


def unusual_day_shapes(ridership: DataFrame) -> DataFrame:
    """Score each station day by its most anomalous hourly profile.

    Profiles are grouped by direction (boarding, alighting, or null for any other value) and day
    type (weekday or weekend). The baseline is the mean of the station's other profiles in the same
    group, with the network-wide profile included as one extra observation.

    ``distance`` ranges from 0 to 1. ``score`` divides it by the station's median distance, shrunk
    towards the network's, so a typical score is about 1. ``band`` is the band with the largest
    deviation, with its observed ``share`` of the day and its baseline ``normal_share``. Null and
    negative counts are treated as 0.
    """
    valid_direction = F.when(F.col("direction").isin(*DIRECTIONS), F.col("direction"))
    group_key = F.concat_ws("/", valid_direction, is_weekend("service_date"))
    reports = filter_not_null(ridership, *STATION_DAY).withColumns(
        {"direction": valid_direction, "kind": group_key}
    )
    counts = band_array("sum(greatest({band}, 0))").alias("counts")
    network_profiles = (
        reports.groupBy("kind").agg(counts).transform(_with_sqrt_shares, "network")
    )

    # After aggregation, each station has one row per date and ``kind``.
    peer_window = Window.partitionBy("station_no", "kind")
    profile_sum = F.array(
        *(F.sum(F.col("curve")[band]).over(peer_window) for band in range(len(BANDS)))
    )
    distances = checkpoint(
        reports.groupBy(*REPORT_KEY, "kind")
        .agg(counts)
        .transform(_with_sqrt_shares, "curve")
        .withColumns({"summed": profile_sum, "days": F.count("*").over(peer_window)})
        .join(F.broadcast(network_profiles), "kind")
        .withColumn(
            "normal",
            _array_by_band_index("(summed[{0}] - curve[{0}] + network[{0}]) / days"),
        )
        .withColumn("gaps", _array_by_band_index("pow(curve[{0}] - normal[{0}], 2)"))
        .withColumn("band", F.expr("int(array_position(gaps, array_max(gaps))) - 1"))
        .selectExpr(
            *REPORT_KEY,
            "kind",
            "days",
            f"sqrt(({_band_sum_sql('gaps')}) / 2) AS distance",
            "band",
            "pow(curve[band], 2) AS share",
            "pow(normal[band], 2) AS normal_share",
        )
        .withColumn(
            "own",
            F.greatest(
                F.median("distance").over(peer_window), F.lit(MIN_TYPICAL_DISTANCE)
            ),
        )
    )

    network_priors = distances.groupBy("kind").agg(F.avg(F.log("own")).alias("typical"))
    station_weight = (F.col("days") - 1) / (F.col("days") - 1 + NETWORK_DAYS)
    expected_distance = F.exp(
        station_weight * F.log("own") + (1 - station_weight) * F.col("typical")
    )
    rank_window = Window.partitionBy(*STATION_DAY).orderBy(F.desc("score"), "direction")
    return (
        distances.join(F.broadcast(network_priors), "kind")
        .withColumns(
            {"score": F.col("distance") / expected_distance, "band": band_label("band")}
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
        .select(
            *STATION_DAY,
            "direction",
            "score",
            "distance",
            "band",
            "share",
            "normal_share",
        )
    )


def _with_sqrt_shares(rows: DataFrame, name: str) -> DataFrame:
    """Replace ``counts`` with a column ``name`` holding the square root of each band's share."""
    with_total = rows.selectExpr(
        "*", f"greatest({_band_sum_sql('counts')}, 1) AS total"
    )
    return with_total.withColumn(
        name, _array_by_band_index("sqrt(counts[{0}] / total)")
    ).drop("counts", "total")


def _array_by_band_index(template: str) -> Column:
    return F.expr(f"array({', '.join(map(template.format, range(len(BANDS))))})")


def _band_sum_sql(array_col: str) -> str:
    return " + ".join(f"{array_col}[{band}]" for band in range(len(BANDS)))
