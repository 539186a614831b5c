"""Cleaning, type casting and validation of raw ridership fields."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.functions.dates import detect_date_format, parse_date, parse_service_date
from faregate.functions.delimited import split_fields
from faregate.functions.text import (
    empty_to_null,
    is_blank,
    is_truthy,
    parse_integer,
    strip_quotes,
    strip_thousands,
    trim_text,
)
from faregate.operators.skew import skew_join
from faregate.schema import BANDS, EXPORT_FIELDS, RAW_EXPORT_FIELDS, REPORT_KEY

MAX_TEXT_LENGTH = 255

_COUNTS = (*BANDS, "total")
_PARSERS = {
    "service_date": parse_date,
    "station_no": parse_integer,
    "station_name": empty_to_null,
    "direction": empty_to_null,
    **dict.fromkeys(_COUNTS, parse_integer),
}


def normalize_fields(raw: DataFrame) -> DataFrame:
    """Strip double quotes, then remove thousands separators from counts and trim the other fields.

    Fields remain strings. Spaces around a count are left for its parser to handle.
    """

    def normalize(name: str) -> Column:
        text = strip_quotes(name)
        return strip_thousands(text) if name in _COUNTS else trim_text(text)

    return raw.withColumns(
        {name: normalize(name) for name in raw.columns if name in _PARSERS}
    )


def clean_fields(raw: DataFrame) -> DataFrame:
    """Normalize the ridership fields present in ``raw`` and cast them to their types.

    Empty strings and unparseable values become null. Other columns pass through unchanged.
    """
    typed_cols = {
        name: _PARSERS[name](F.col(name)) for name in raw.columns if name in _PARSERS
    }
    return normalize_fields(raw).withColumns(typed_cols)


def validate_delivery(staging: DataFrame) -> DataFrame:
    """Clean a delivery, adding the original row as ``raw`` and its first invalid key as ``fault``."""
    first_invalid_key = F.coalesce(
        *(F.when(F.col(name).isNull(), name) for name in REPORT_KEY)
    )
    return clean_fields(staging.withColumn("raw", F.struct("*"))).withColumn(
        "fault", first_invalid_key
    )


def filter_truthy(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose text starts with a non-zero number, dropping blanks, zero dates and headers."""
    return df.filter(is_truthy(F.col(column)))


def repair_service_dates(staging: DataFrame) -> DataFrame:
    """Parse dates in any supported format and flag whether each falls in its ``file_year``."""
    date_text = F.col("service_date")
    return (
        normalize_fields(staging.select("row_id", "service_date", "file_year"))
        .withColumn("date_format", detect_date_format(date_text))
        .withColumn("service_date", parse_service_date(date_text))
        .withColumn("in_file_year", F.year("service_date") == F.col("file_year"))
        .drop("file_year")
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered export lines into fields by position, tolerating missing or extra fields.

    Headers and blank lines are skipped. ``surplus`` is a line's field count minus that of its
    file's header, so it is negative for a short line.
    """
    num_fields = F.size(split_fields("line_text"))
    headers = lines.filter("line_no = 1").select(
        "file_name", num_fields.alias("header_width")
    )
    records = lines.filter((F.col("line_no") != 1) & ~is_blank("line_text"))
    surplus = num_fields - F.coalesce("header_width", F.lit(len(EXPORT_FIELDS)))
    fields = F.from_csv("line_text", RAW_EXPORT_FIELDS, {"escape": '"'})
    return (
        skew_join(records, headers, ["file_name"], "left")
        .select(*lines.columns, surplus.alias("surplus"), fields.alias("fields"))
        .select(
            *lines.columns, "surplus", *(f"fields.{name}" for name in EXPORT_FIELDS)
        )
    )


def build_line_warnings(records: DataFrame) -> DataFrame:
    """Return the number of affected fields per :func:`parse_export_lines` line and warning type."""

    def count_invalid(
        names: Sequence[str], is_invalid: Callable[[Column], Column]
    ) -> Column:
        return F.size(F.filter(F.array(*names), is_invalid))

    def fails_to_parse(
        parser: Callable[[Column], Column],
    ) -> Callable[[Column], Column]:
        return lambda text: parser(text).isNull() & ~is_blank(text)

    field_counts = {
        "short": -F.col("surplus"),
        "long": F.col("surplus"),
        "bad_date": count_invalid(["service_date"], fails_to_parse(parse_date)),
        "bad_station": count_invalid(["station_no"], fails_to_parse(parse_integer)),
        "bad_count": count_invalid(BANDS, fails_to_parse(parse_integer)),
        "long_text": count_invalid(
            ["station_name", "direction"], lambda t: F.length(t) > MAX_TEXT_LENGTH
        ),
    }
    counts_by_warning = F.map_from_arrays(
        F.lit(list(field_counts)), F.array(*field_counts.values())
    )
    warning_cols = F.explode_outer(counts_by_warning).alias("warning", "field_count")
    warnings = normalize_fields(records).select(
        "file_name", "line_no", "line_text", warning_cols
    )
    return warnings.filter("field_count > 0")
