"""Profile and diff a delivery before merging it, and inspect the table after a load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.analytics.totals import filter_not_null
from faregate.functions.bands import band_array
from faregate.functions.text import is_blank
from faregate.operators.cleaning import clean_fields
from faregate.operators.ordering import preview
from faregate.operators.skew import skew_join
from faregate.schema import BANDS, EXPORT_FIELDS, ID_FIELDS, REPORT_KEY


def profile_columns(
    staging: DataFrame, columns: Sequence[str] = (*EXPORT_FIELDS, "total")
) -> DataFrame:
    """Count null, blank, quoted, comma-containing and distinct values per year and raw column.

    Rows are grouped by value first, so each distinct value is checked only once.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    value = F.col("value")
    predicates = {
        "row_count": F.lit(True),
        "null_count": value.isNull(),
        "blank_count": is_blank(value),
        "quoted_count": value.contains('"'),
        "comma_count": value.contains(","),
    }
    return (
        staging.unpivot("file_year", list(columns), "column_name", "value")
        .groupBy("file_year", "column_name", "value")
        .count()
        .groupBy("file_year", "column_name")
        .agg(
            *(
                count_rows_where(predicate).alias(name)
                for name, predicate in predicates.items()
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def diff_delivery(ridership: DataFrame, staging: DataFrame) -> DataFrame:
    """Classify each staged (date, station, direction) key as new, changed or unchanged.

    Both sides are deduplicated and summed across gates before they are compared.
    """

    def sum_bands_by_key(df: DataFrame, output_col: str) -> DataFrame:
        deduped = df.select(*REPORT_KEY, *BANDS).distinct()
        return deduped.groupBy(*REPORT_KEY).agg(
            band_array("coalesce(sum({band}), 0)").alias(output_col)
        )

    staged = filter_not_null(clean_fields(staging), *REPORT_KEY)
    existing = skew_join(
        ridership, staged.select(*REPORT_KEY).distinct(), REPORT_KEY, "left_semi"
    )
    changed_bands = F.expr("size(filter(staged, (amount, i) -> amount != stored[i]))")
    status = (
        F.when(F.col("stored").isNull(), "new")
        .when(F.col("changed_bands") == 0, "unchanged")
        .otherwise("changed")
    )
    return (
        sum_bands_by_key(staged, "staged")
        .join(sum_bands_by_key(existing, "stored"), list(REPORT_KEY), "left")
        .withColumn("changed_bands", F.when(F.col("stored").isNotNull(), changed_bands))
        .select(
            *REPORT_KEY,
            status.alias("status"),
            F.expr("aggregate(stored, 0L, (a, b) -> a + b) AS stored_passengers"),
            F.expr("aggregate(staged, 0L, (a, b) -> a + b) AS staged_passengers"),
            "changed_bands",
        )
    )


def get_latest_loaded_rows(ridership: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recently loaded rows, numbered from 1, with the table's row count."""
    sort_order = [F.desc("loaded_at"), *map(F.asc_nulls_last, ID_FIELDS)]
    latest_rows = preview(ridership.select("loaded_at", *ID_FIELDS), sort_order, limit)
    return latest_rows.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("row_no"),
        "*",
        ridership.select(F.count("*")).scalar().alias("table_rows"),
    )
