"""Expressions over the 20 hourly counts of a ridership row."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from faregate.schema import BAND_LABELS, BANDS


def band_total(bands: Sequence[str] = BANDS) -> Column:
    """Sum the given band columns within a row, treating nulls as 0."""
    return F.expr(" + ".join(f"coalesce({band}, 0)" for band in bands))


def per_band(template: str, prefix: str = "") -> list[Column]:
    """Return one column per band from a SQL template where ``{band}`` is the column name."""
    return [F.expr(f"{template.format(band=band)} AS {prefix}{band}") for band in BANDS]


def band_sums(nulls_as_zero: bool = False) -> list[Column]:
    """Sum each band across rows. An all-null band sums to null unless ``nulls_as_zero`` is set."""
    return per_band("coalesce(sum({band}), 0)" if nulls_as_zero else "sum({band})")


def band_array(template: str = "{band}") -> Column:
    """Return an array in band order from a SQL template where ``{band}`` is the column name."""
    return F.expr(f"array({', '.join(template.format(band=band) for band in BANDS)})")


def band_mask(condition: str) -> Column:
    """Return a bitmask with bit ``i`` set if band ``i`` meets the SQL ``condition``."""
    bits = (
        f"if({condition.format(band=band)}, {1 << i}, 0)"
        for i, band in enumerate(BANDS)
    )
    return F.expr(" | ".join(bits))


def band_labels() -> Column:
    """Return the labels of all bands as an array."""
    return F.expr(f"array{BAND_LABELS}")


def band_label(band_index: Column | str) -> Column:
    """Return the band label, such as ``05~06``, for a zero-based index."""
    return F.get(band_labels(), band_index)
