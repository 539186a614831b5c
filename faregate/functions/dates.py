"""Service date parsing and calendar expressions shared by the reports."""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_FORMAT = "yyyy-MM-dd"
KNOWN_FORMATS = (ISO_FORMAT, "yyyy.MM.dd", "yyyy/MM/dd", "yyyyMMdd")

_DATE_PARTS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def parse_date(text: Column, date_format: str = ISO_FORMAT) -> Column:
    """Strictly parse a date in the given format. Invalid dates become null and do not roll over."""
    if any(date_format.count(part) != 1 for part in _DATE_PARTS):
        raise ValueError(
            f"A date format needs yyyy, MM and dd once each: {date_format!r}"
        )
    pattern = re.sub(
        "|".join(_DATE_PARTS),
        lambda match: _DATE_PARTS[match[0]],
        re.escape(date_format),
    )
    iso_text = text
    if date_format != ISO_FORMAT:
        parts = (
            text.substr(date_format.index(part) + 1, len(part)) for part in _DATE_PARTS
        )
        iso_text = F.concat_ws("-", *parts)
    return F.when(text.rlike(rf"\A{pattern}\z"), iso_text.try_cast("date"))


def parse_service_date(text: Column, formats: Sequence[str] = KNOWN_FORMATS) -> Column:
    """Parse a date using the first matching format."""
    return F.coalesce(*(parse_date(text, date_format) for date_format in formats))


def detect_date_format(text: Column, formats: Sequence[str] = KNOWN_FORMATS) -> Column:
    """Return the first format that parses the text as a valid date."""
    return F.coalesce(
        *(F.when(parse_date(text, fmt).isNotNull(), fmt) for fmt in formats)
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that is independent of the Python and session time zones."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def is_weekend(date: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return F.weekday(date) >= 5


def day_type(date: Column | str) -> Column:
    """Return ``weekend`` or ``weekday``."""
    return F.when(is_weekend(date), "weekend").otherwise("weekday")


def year_month_key(date: Column | str) -> Column:
    """Return a year-month partition key such as ``201712``, or 0 for a null date."""
    return F.coalesce(F.year(date) * 100 + F.month(date), F.lit(0))


def explode_calendar_periods(date: Column, grains: Sequence[str]) -> Column:
    """Generate one ``(grain, period_start)`` row per grain: day, month, year or all."""
    period_starts = {
        "day": date,
        "month": F.trunc(date, "month"),
        "year": F.trunc(date, "year"),
        "all": F.lit(None).cast("date"),
    }
    periods = (
        F.struct(F.lit(g).alias("grain"), period_starts[g].alias("period_start"))
        for g in grains
    )
    return F.inline(F.array(*periods))
