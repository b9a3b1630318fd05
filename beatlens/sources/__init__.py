"""Sources: read each raw export and lookup table by name and type it once."""

from beatlens.sources.dimensions import (
    load_geocodes,
    load_stations,
    load_zip_income,
    type_geocodes,
    type_stations,
    type_zip_income,
)
from beatlens.sources.exports import (
    PARSED_COLUMNS,
    REPORT_COLUMNS,
    TYPED_INCIDENT_SCHEMA,
    load_typed_incidents,
    normalize_header,
    normalize_headers,
    raw_reports,
    read_export,
    read_exports,
    read_table,
    require_columns,
    type_reports,
    typed_incidents,
)

__all__ = [
    "PARSED_COLUMNS",
    "REPORT_COLUMNS",
    "TYPED_INCIDENT_SCHEMA",
    "load_geocodes",
    "load_stations",
    "load_typed_incidents",
    "load_zip_income",
    "normalize_header",
    "normalize_headers",
    "raw_reports",
    "read_export",
    "read_exports",
    "read_table",
    "require_columns",
    "type_geocodes",
    "type_reports",
    "type_stations",
    "type_zip_income",
    "typed_incidents",
]
