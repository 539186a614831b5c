"""String cleaning and numeric parsing for raw input.

The parsers allow leading and trailing spaces but are otherwise stricter than a cast, which would
ignore tabs and accept ``NaN`` or ``1d``. Unparseable input becomes null so that it cannot be
mistaken for a valid value.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
BOOLEAN_PATTERN = r"\A *+(?i:true|false) *+\z"
NON_ZERO_PREFIX_PATTERN = r"\A\s*+[+-]?0*+(?:\.0*+)?[1-9]"
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def strip_quotes(text: Column | str) -> Column:
    """Remove all double quotes, including embedded ones."""
    return F.replace(text, F.lit('"'))


def strip_thousands(text: Column | str) -> Column:
    """Remove all commas so that ``1,234`` can be parsed as a number."""
    return F.replace(text, F.lit(","))


def trim_text(text: Column | str) -> Column:
    """Trim leading and trailing spaces, preserving tabs and other whitespace."""
    return F.trim(text)


def strip_white_space(text: Column | str) -> Column:
    """Strip all leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        text, rf"\A{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+\z", ""
    )


def is_blank(text: Column | str) -> Column:
    """Return whether a string is empty or contains only spaces."""
    return trim_text(text) == ""


def equals_ignoring_case(a: Column, b: Column) -> Column:
    """Compare short names case-insensitively. Avoids ``lower``, which takes seconds to load."""
    escaped = F.regexp_replace(b, r"\p{Punct}", r"\\$0")
    return F.rlike(a, F.concat(F.lit(r"(?iu)\A"), escaped, F.lit(r"\z")))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def first_non_empty(preferred: Column | str, fallback: Column | str) -> Column:
    """Return ``preferred``, or ``fallback`` unchanged if ``preferred`` is null or empty."""
    return F.coalesce(empty_to_null(preferred), fallback)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits that fit in a bigint."""
    return F.when(text.rlike(INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with an optional sign and exponent as a double."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` case-insensitively."""
    return F.when(text.rlike(BOOLEAN_PATTERN), text.try_cast("boolean"))


def is_truthy(text: Column) -> Column:
    """Return whether text starts with a non-zero number, which loosely typed SQL treats as true."""
    return text.rlike(NON_ZERO_PREFIX_PATTERN)


def prefixed_id(prefix: str, number: Column) -> Column:
    """Build an identifier such as ``subway-7``."""
    return F.concat(F.lit(prefix), number.cast("string"))


def recode_with_default(code: Column, mapping: Mapping, default: object) -> Column:
    """Look up a code by exact match, returning ``default`` for unknown and null codes."""
    if not mapping:
        return F.lit(default)
    lookup = F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))
    return F.coalesce(F.try_element_at(lookup, code), F.lit(default))
