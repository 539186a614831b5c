"""Parsing of CSV lines with an unknown number of fields.

``from_csv`` requires a fixed schema and cannot distinguish empty fields from missing ones. Use
these expressions when the field count matters or varies between files.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+),'
_ENCLOSING_QUOTES = r'\A"([^"]*+(?:""[^"]*+)*+)"'


def split_fields(line: Column | str, skip_spaces: bool = False) -> Column:
    """Split a line into fields, preserving quotes. ``skip_spaces`` drops spaces before a field."""
    pattern = " *+" + FIELD_PATTERN if skip_spaces else FIELD_PATTERN
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(pattern))


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    unquoted = F.replace(
        F.regexp_replace(field, _ENCLOSING_QUOTES, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
