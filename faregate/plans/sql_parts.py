"""Shared DuckDB SQL fragments used to build the ``*_SQL`` query constants."""

from collections.abc import Sequence

from faregate.schema import BAND_LABELS, BANDS, EXPORT_FIELDS


def format_columns(names: Sequence[str], template: str, separator: str = ", ") -> str:
    """Format ``template`` with each column name as ``{0}`` and join the results."""
    return separator.join(template.format(name) for name in names)


def unpivot_bands_sql(source: str) -> str:
    """Build a subquery that unpivots each row into 20, adding ``band``, ``band_no`` and ``n``."""
    return f"""(
        SELECT *, unnest({list(BAND_LABELS)}) AS band, unnest(range({len(BANDS)})) AS band_no,
               unnest([{", ".join(BANDS)}]) AS n
        FROM {source})"""


def distance_sql(left: str, right: str) -> str:
    """Build SQL for the haversine distance in metres between the points of two table aliases."""
    return f"""(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians({right}.lat - {left}.lat) / 2), 2)
        + cos(radians({left}.lat)) * cos(radians({right}.lat))
        * pow(sin(radians({right}.lng - {left}.lng) / 2), 2)))))"""


def normalized_field_sql(name: str) -> str:
    """Build SQL that strips a raw field's quotes, surrounding spaces and, for counts, commas."""
    expr = f"""replace({name}, '"', '')"""
    if name in (*BANDS, "total"):
        expr = f"replace({expr}, ',', '')"
    return f"trim({expr}, ' ')"


def parse_integer_sql(expr: str) -> str:
    """Build SQL that parses optionally signed ASCII digits as an integer, or null if invalid."""
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS BIGINT), NULL)"


def parse_date_sql(expr: str, separator: str = "-") -> str:
    """Build SQL that parses a yyyy-MM-dd date with the given separator, or null if invalid."""
    sep_pattern = f"[{separator}]" if separator else ""
    matches_format = f"regexp_full_match({expr}, '[0-9]{{4}}{sep_pattern}[0-9]{{2}}{sep_pattern}[0-9]{{2}}')"
    parsed = f"try_strptime({expr}, '%Y{separator}%m{separator}%d')::DATE"
    return f"if({matches_format} AND left({expr}, 4) <> '0000', {parsed}, NULL)"


def typed_field_sql(name: str) -> str:
    """Build SQL that cleans a raw ridership field and casts it to its target type."""
    if name in ("station_name", "direction"):
        return f"nullif({normalized_field_sql(name)}, '')"
    return (
        parse_date_sql(normalized_field_sql(name))
        if name == "service_date"
        else parse_integer_sql(normalized_field_sql(name))
    )


def clean_fields_sql(source: str) -> str:
    """Build a subquery that cleans and casts the raw ridership fields of ``source``."""
    fields = ", ".join(
        f"{typed_field_sql(name)} AS {name}" for name in (*EXPORT_FIELDS, "total")
    )
    return f"(SELECT * REPLACE ({fields}) FROM {source})"


FIELDS = ", ".join(EXPORT_FIELDS)
ROW_TOTAL = f"({format_columns(BANDS, 'coalesce({0}, 0)', ' + ')})"
PASSENGERS = f"sum({ROW_TOTAL})::BIGINT"
HAS_STATION_DAY = "station_no IS NOT NULL AND service_date IS NOT NULL"
HAS_REPORT_KEY = f"{HAS_STATION_DAY} AND direction IS NOT NULL"
HAS_VALID_REPORT_KEY = f"{HAS_STATION_DAY} AND direction IN ('승차', '하차')"
VALID_POINT = "(abs(lat) <= 90 AND abs(lng) <= 180 AND (lat <> 0 OR lng <> 0))"
FINITE_POINT = (
    "if(isfinite(lat), lat, NULL) AS lat, if(isfinite(lng), lng, NULL) AS lng"
)

BAND_COUNTS = unpivot_bands_sql("ridership")
DAY_TOTALS = f"""(
    SELECT station_no, service_date, {PASSENGERS} AS passengers
    FROM ridership WHERE {HAS_STATION_DAY} GROUP BY ALL)"""
STATION_TOTALS = (
    f"(SELECT station_no, {PASSENGERS} AS passengers FROM ridership GROUP BY ALL)"
)
VALID_STATION_COORDINATES = (
    f"(SELECT * FROM coordinates WHERE station_no IS NOT NULL AND {VALID_POINT})"
)
STATION_POINTS = f"""(
    SELECT station_no, lat, lng FROM {VALID_STATION_COORDINATES}
    QUALIFY point_id = max(point_id) OVER (PARTITION BY station_no))"""
VALID_PLACES = f"(SELECT * FROM places WHERE {VALID_POINT})"

SPLIT_LINES = """(
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) AS fields
    FROM export_lines)"""
_POSITIONAL_FIELDS = ", ".join(
    f"nullif(fields[{position}], '') AS {name}"
    for position, name in enumerate((*EXPORT_FIELDS, "total"), start=1)
)
RAW_EXPORTS = f"""(
    SELECT file_name, file_year, line_no, len(fields) AS width, {_POSITIONAL_FIELDS}
    FROM {SPLIT_LINES} WHERE line_no <> 1 AND trim(line_text, ' ') <> '')"""
HEADERS = f"(SELECT file_name, fields AS header FROM {SPLIT_LINES} WHERE line_no = 1)"
CLEAN_EXPORTS = clean_fields_sql(RAW_EXPORTS)
CLEAN_STAGING = clean_fields_sql("ridership_staging")
