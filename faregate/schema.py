"""Column names, labels and table schemas shared across the library."""

# Passengers are counted per hour of a service day. The last band is open-ended and is
# attributed to its row's service date.
HOURS = range(5, 25)
BANDS = tuple(f"h{hour:02d}" for hour in HOURS)
BAND_LABELS = (*(f"{hour:02d}~{hour + 1:02d}" for hour in HOURS[:-1]), "24~")

BOARDING = "승차"
ALIGHTING = "하차"
DIRECTIONS = (BOARDING, ALIGHTING)

# The fields of a ridership export record, in file order. Some files add a total column.
ID_FIELDS = ("service_date", "station_no", "station_name", "direction")
EXPORT_FIELDS = (*ID_FIELDS, *BANDS)

# Merge key for deliveries and corrections. Fare gates report separately, so it is not unique.
REPORT_KEY = ("service_date", "station_no", "direction")
STATION_DAY = ("station_no", "service_date")

BOUNDS = ("south", "west", "north", "east")


def _columns_ddl(names: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


TYPED_EXPORT_FIELDS = (
    "service_date date, station_no bigint, station_name string, direction string, "
    + _columns_ddl(BANDS, "bigint")
)
RAW_EXPORT_FIELDS = _columns_ddl((*EXPORT_FIELDS, "total"), "string")

TABLE_SCHEMAS = {
    "ridership": f"{TYPED_EXPORT_FIELDS}, total bigint, file_year int, loaded_at timestamp_ntz",
    "ridership_staging": f"row_id bigint, file_year int, {RAW_EXPORT_FIELDS}",
    "ridership_edits": (
        "edit_id bigint, op string, service_date date, station_no bigint, direction string, "
        "band string, passengers bigint, received_at timestamp_ntz"
    ),
    "export_lines": "file_name string, file_year int, line_no bigint, line_text string",
    "upload_files": "file_name string, header_bytes binary",
    "upload_lines": "line_id bigint, file_name string, line_bytes binary",
    "upload_manifest": (
        "file_name string, mappings array<struct<source_col: string, target_col: string>>"
    ),
    "coordinates": (
        "point_id bigint, station_no bigint, station_name string, route_no bigint, "
        "lat double, lng double"
    ),
    "places": (
        "place_id bigint, place_name string, category string, road_address_name string, "
        "address_name string, phone string, place_url string, lat double, lng double"
    ),
    "map_actions": (
        "action_id bigint, session_id bigint, acted_at timestamp_ntz, kind string, "
        f"{_columns_ddl(BOUNDS, 'double')}, category string, place_id bigint, "
        "received_at timestamp_ntz"
    ),
    "route_stops": "route_no bigint, stop_no bigint, station_no bigint",
    "gate_days": "service_date date, station_no bigint, gate_id bigint, passengers bigint",
}
