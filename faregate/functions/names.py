"""Station name normalization for matching spelling variants.

Spark has no Unicode normalization, so that step runs in a pandas UDF. Apply these functions to
distinct names rather than to ridership rows.
"""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from faregate.functions.text import WHITESPACE_PATTERN, strip_white_space

STATION_SUFFIX = "역"


def normalize_unicode(text: Column | str, lower_case: bool = False) -> Column:
    """Normalize text to Unicode NFC, in which a Hangul syllable is a single code point."""

    @F.pandas_udf("string")
    def nfc(values: pd.Series) -> pd.Series:
        normalized = values.astype("string[python]").str.normalize("NFC")
        return normalized.str.lower() if lower_case else normalized

    return nfc(text)


def normalize_name(name: Column | str) -> Column:
    """Normalize a name to NFC and strip leading and trailing whitespace."""
    return strip_white_space(normalize_unicode(name))


def matching_name(name: Column | str) -> Column:
    """Build a lowercase NFC match key without whitespace, parenthesized text or station suffix."""
    compact = F.regexp_replace(
        normalize_unicode(name, lower_case=True), WHITESPACE_PATTERN, ""
    )
    base_name = F.regexp_replace(compact, r"\([^)]*+\)", "")
    return F.regexp_replace(base_name, rf"{STATION_SUFFIX}\z", "")
