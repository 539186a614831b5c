"""Approximate aggregations using bounded-size sketches and sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.analytics.totals import filter_not_null, compute_control_totals
from faregate.analytics.visitors import is_marker_click
from faregate.functions.bands import per_band
from faregate.functions.dates import explode_calendar_periods
from faregate.operators.columns import null_safe_join_conditions, unpivot_bands
from faregate.operators.ordering import COPIES_PER_RUN
from faregate.operators.skew import repartition_for_compute
from faregate.schema import BANDS, STATION_DAY

# 2 ** 14 registers take at most 16 kB per day and give a standard error of 0.8%.
SKETCH_PRECISION = 14
# A KLL sketch of this size takes about 200 kB and has a rank error below 0.05%.
QUANTILE_SKETCH_SIZE = 8192


def build_daily_station_sketches(ridership: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` per date of the stations that had passengers."""
    active = filter_not_null(ridership, *STATION_DAY).filter(F.greatest(*BANDS) > 0)
    sketch = F.hll_sketch_agg("station_no", SKETCH_PRECISION)
    return active.groupBy("service_date").agg(sketch.alias("sketch"))


def estimate_active_stations(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct active stations per day, month and year by merging daily sketches."""
    periods = explode_calendar_periods(F.col("service_date"), ("day", "month", "year"))
    return (
        daily_sketches.select(periods, "sketch")
        .groupBy("grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("stations"))
    )


def estimate_band_quantiles(
    ridership: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate quantiles per year, direction and band. Each estimate is an observed value."""
    keys = ("file_year", "direction")
    sketches = ridership.groupBy(*keys).agg(
        *per_band(f"kll_sketch_agg_bigint({{band}}, {QUANTILE_SKETCH_SIZE})"),
        *per_band("count({band})", prefix="readings_"),
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([pct / 100 for pct in percentiles])
    )
    by_percentile = F.explode_outer(
        F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    )
    return (
        unpivot_bands(sketches, keys, readings="readings_{band}", sketch="{band}")
        .filter("readings > 0")
        .select("*", by_percentile.alias("pct", "passengers"))
        .select(*keys, "band", "pct", "readings", "passengers")
    )


def find_popular_markers(actions: DataFrame, one_in_n: int = 200) -> DataFrame:
    """Find places with at least ``1 / one_in_n`` of all clicks, without counting every place.

    A frequent-items sketch with ``2 * one_in_n`` counters has no false negatives. A second pass
    counts the candidates exactly to remove false positives.
    """
    clicks = actions.filter(is_marker_click()).select("place_id")
    candidates = clicks.stat.freqItems(["place_id"], support=0.5 / one_in_n).first()[0]
    return (
        clicks.filter(F.col("place_id").isin(candidates))
        .groupBy("place_id")
        .agg(F.count("*").alias("click_estimate"))
        .withColumn("all_clicks", clicks.select(F.count("*")).scalar())
        .filter(F.col("click_estimate") * one_in_n >= F.col("all_clicks"))
    )


def sample_rows(df: DataFrame, one_in_n: int = 10, seed: int = 0) -> DataFrame:
    """Sample each row with probability ``1 / one_in_n`` by hashing its values and copy index.

    Unlike ``DataFrame.sample``, the result is independent of file layout, file names and
    partitioning. Duplicate rows are indexed so that each copy is sampled independently, and large
    groups of duplicates are split into batches across tasks.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    batches = row_counts.withColumn(
        "_first", F.expr(f"explode(sequence(1L, _copies, {COPIES_PER_RUN}))")
    )
    batch_end = F.least(F.col("_first") + COPIES_PER_RUN - 1, "_copies")

    def is_sampled(copy_index: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), copy_index, *df.columns), one_in_n) == 0

    # Sample single-row batches early, so that only candidate rows go through the next shuffle.
    candidates = repartition_for_compute(
        batches.filter((batch_end > F.col("_first")) | is_sampled(F.col("_first")))
    )
    copies = candidates.withColumn("_copy", F.explode(F.sequence("_first", batch_end)))
    return copies.filter(is_sampled(F.col("_copy"))).select(*df.columns)


def estimate_yearly_totals(
    ridership: DataFrame, sample: DataFrame, one_in_n: int = 10
) -> DataFrame:
    """Extrapolate sampled passengers per year and direction, with table and sample row counts."""
    keys = ("file_year", "direction")
    table_counts = ridership.groupBy(*keys).agg(F.count("*").alias("table_rows"))
    sample_totals = compute_control_totals(sample, *keys)
    return table_counts.join(
        sample_totals,
        null_safe_join_conditions(table_counts, sample_totals, keys),
        "left",
    ).select(
        table_counts["*"],
        F.coalesce("row_count", F.lit(0)).alias("sample_rows"),
        F.coalesce(F.col("passengers") * one_in_n, F.lit(0)).alias("estimate"),
    )
