"""Ridership data quality checks: duplicates, mismatched totals, gaps, outages and anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.analytics.totals import compute_daily_totals, filter_not_null
from faregate.functions.bands import band_array, band_label, band_mask, band_total
from faregate.operators.skew import skew_join
from faregate.schema import BANDS, REPORT_KEY, STATION_DAY
from faregate.scratch import checkpoint


def deduplicate_loads(ridership: DataFrame) -> DataFrame:
    """Deduplicate on all columns but ``loaded_at``, keeping the earliest, and count ``copies``."""
    dedup_cols = [name for name in ridership.columns if name != "loaded_at"]
    return ridership.groupBy(*dedup_cols).agg(
        F.min("loaded_at").alias("loaded_at"), F.count("*").alias("copies")
    )


def check_totals(ridership: DataFrame) -> DataFrame:
    """Reconcile each row's stated total with the sum of its bands and report the difference."""
    return ridership.select(
        "file_year",
        *REPORT_KEY,
        F.col("total").alias("stated_total"),
        band_total().alias("band_total"),
    ).withColumn("difference", F.col("stated_total") - F.col("band_total"))


def reporting_gaps(ridership: DataFrame) -> DataFrame:
    """Find the ranges of missing dates between each station's reported dates."""
    date_window = Window.partitionBy("station_no").orderBy("service_date")
    return (
        filter_not_null(ridership, *STATION_DAY)
        .select(*STATION_DAY)
        .distinct()
        .withColumn("next_date", F.lead("service_date").over(date_window))
        .select(
            "station_no",
            F.date_add("service_date", 1).alias("gap_start"),
            F.date_sub("next_date", 1).alias("gap_end"),
            (F.datediff("next_date", "service_date") - 1).alias("missing_days"),
        )
        .filter("missing_days > 0")
    )


def detect_counter_outages(ridership: DataFrame, min_slots: int = 3) -> DataFrame:
    """Find runs of consecutive bands in which all of a station's counts are 0. Runs can span days.

    An all-null band or an unreported day ends a run. Each station day is aggregated into two
    bitmasks, so only its zero-count bands are exploded into rows.
    """
    non_null_mask = F.bit_or(band_mask("{band} IS NOT NULL"))
    non_zero_mask = F.bit_or(band_mask("{band} != 0"))
    by_station_day = filter_not_null(ridership, *STATION_DAY).groupBy(*STATION_DAY)
    zero_bands = _explode_band_mask(
        by_station_day.agg(non_null_mask.bitwiseXOR(non_zero_mask).alias("mask"))
    )

    slot = F.unix_date("service_date").cast("bigint") * len(BANDS) + F.col("band_no")
    run_id = slot - F.row_number().over(Window.partitionBy("station_no").orderBy(slot))
    return (
        zero_bands.withColumn("run", run_id)
        .groupBy("station_no", "run")
        .agg(
            F.min("service_date").alias("start_date"),
            band_label(F.min_by("band_no", slot)).alias("start_band"),
            F.max("service_date").alias("end_date"),
            band_label(F.max_by("band_no", slot)).alias("end_band"),
            F.count("*").cast("int").alias("slots"),
        )
        .filter(F.col("slots") >= min_slots)
        .drop("run")
    )


def impute_missing_bands(ridership: DataFrame) -> DataFrame:
    """Impute each missing count with the median for its station, direction, band and weekday.

    Negative counts are excluded. The exact median is computed from a histogram, so the task for
    a high-volume station processes only its distinct values rather than all of its rows.
    """
    group_keys = ["station_no", "direction", "weekday"]
    readings = filter_not_null(ridership, *REPORT_KEY).withColumn(
        "weekday", F.weekday("service_date")
    )
    incomplete_days = checkpoint(
        readings.withColumn("mask", band_mask("{band} IS NULL"))
        .filter("mask != 0")
        .groupBy(*group_keys, "service_date")
        .agg(F.bit_or("mask").alias("mask"))
    )
    missing_masks = incomplete_days.groupBy(*group_keys).agg(
        F.bit_or("mask").alias("wanted")
    )
    histogram = (
        skew_join(readings, missing_masks, group_keys)
        .select(
            *group_keys, "wanted", F.posexplode(band_array()).alias("band_no", "value")
        )
        .filter("getbit(wanted, band_no) = 1 AND value >= 0")
        .groupBy(*group_keys, "band_no", "value")
        .agg(F.count("*").alias("times"))
    )
    band_window = Window.partitionBy(*group_keys, "band_no")
    # Filter on cumulative frequency to keep the one or two middle values.
    medians = (
        histogram.withColumn(
            "through", F.sum("times").over(band_window.orderBy("value"))
        )
        .withColumn("donors", F.sum("times").over(band_window))
        .filter("2 * through >= donors AND 2 * (through - times) <= donors")
        .groupBy(*group_keys, "band_no")
        .agg(F.max("donors").alias("donors"), F.avg("value").alias("estimate"))
    )
    return (
        _explode_band_mask(incomplete_days)
        .join(medians, [*group_keys, "band_no"], "left")
        .fillna({"donors": 0})
        .select(
            *STATION_DAY,
            "direction",
            band_label("band_no").alias("band"),
            "donors",
            "estimate",
        )
    )


def detect_daily_anomalies(
    ridership: DataFrame, mad_threshold: float = 6, min_days: int = 6
) -> DataFrame:
    """Return the daily totals that are outliers for their station and weekday.

    An outlier differs from the median by more than ``mad_threshold`` times the median absolute
    deviation (MAD), which is returned as ``spread``.
    """
    weekday_window = Window.partitionBy("station_no", "weekday")
    deviation = F.abs(F.col("passengers") - F.col("usual"))
    return (
        compute_daily_totals(ridership)
        .withColumn("weekday", F.weekday("service_date"))
        .withColumn("usual", F.median("passengers").over(weekday_window))
        .withColumn("days", F.count("*").over(weekday_window))
        .filter(F.col("days") >= min_days)
        .withColumn("spread", F.median(deviation).over(weekday_window))
        .filter((F.col("spread") > 0) & (deviation > mad_threshold * F.col("spread")))
        .drop("weekday", "days")
    )


def _explode_band_mask(df: DataFrame) -> DataFrame:
    """Explode the ``mask`` column into one row per set bit, with the bit index in ``band_no``."""
    band_index = F.explode(F.sequence(F.lit(0), F.lit(len(BANDS) - 1)))
    exploded = df.filter("mask != 0").withColumn("band_no", band_index)
    return exploded.filter("getbit(mask, band_no) = 1").drop("mask")
