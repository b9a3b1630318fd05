"""DuckDB SQL stating the typed tables, shared by the reference SQL of the analyses.

Each analysis module keeps, beside its Spark code, DuckDB SQL that states
what the analysis returns over views named after the raw tables
(``crimes_hist``, ``crimes_recent``, ``station_sites``, ``zip_income``,
``revgeo_points``). The tests run both and compare. This module holds the
common ``WITH`` clause those statements start from.
"""

from __future__ import annotations

from beatlens.functions.geo import haversine_km_duckdb_sql
from beatlens.sources.dimensions import (
    TYPED_GEOCODES_DUCKDB_SQL,
    TYPED_STATIONS_DUCKDB_SQL,
    TYPED_ZIP_INCOME_DUCKDB_SQL,
)
from beatlens.sources.exports import RAW_REPORTS_DUCKDB_SQL, TYPED_INCIDENTS_DUCKDB_SQL

LOCATED_DUCKDB = "(lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0)"

_NEAREST_KM = haversine_km_duckdb_sql("i.lat", "i.lon", "s.lat", "s.lon")

# The 2015 victims with their ZIPs, the eligible ZIPs, and each located row's nearest station.
TYPED_TABLES_DUCKDB_SQL = f"""
WITH typed_incidents AS ({TYPED_INCIDENTS_DUCKDB_SQL}),
raw_reports AS ({RAW_REPORTS_DUCKDB_SQL}),
typed_stations AS ({TYPED_STATIONS_DUCKDB_SQL}),
typed_zip_income AS ({TYPED_ZIP_INCOME_DUCKDB_SQL}),
typed_geocodes AS ({TYPED_GEOCODES_DUCKDB_SQL}),
numbered_incidents AS (SELECT *, row_number() OVER () AS row_key FROM typed_incidents),
geo_victims AS (
  SELECT v.*, g.zip
  FROM numbered_incidents v JOIN typed_geocodes g ON v.lat = g.lat AND v.lon = g.lon
  WHERE v.occurred_on >= DATE '2015-01-01' AND v.occurred_on < DATE '2016-01-01' AND v.descent_code IS NOT NULL
),
eligible_zips AS (
  SELECT zip, max(median_income) AS median_income
  FROM typed_zip_income
  WHERE starts_with(community, 'Los Angeles') AND median_income IS NOT NULL
    AND zip IN (SELECT zip FROM geo_victims)
  GROUP BY zip
),
area_months AS (
  SELECT area_id, CAST(date_trunc('month', occurred_on) AS DATE) AS month, count(*) AS incident_count
  FROM typed_incidents WHERE area_id IS NOT NULL AND occurred_on IS NOT NULL GROUP BY 1, 2
),
nearest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT i.*, s.fid, s.division, {_NEAREST_KM} AS distance_km,
           row_number() OVER (PARTITION BY i.row_key ORDER BY {_NEAREST_KM}, s.fid) AS rn
    FROM numbered_incidents i CROSS JOIN typed_stations s
    WHERE {LOCATED_DUCKDB.replace('lat', 'i.lat').replace('lon', 'i.lon')}
      AND s.lat IS NOT NULL AND s.lon IS NOT NULL
  ) WHERE rn = 1
)
"""


def with_typed_tables(body: str) -> str:
    """A complete DuckDB statement: the shared WITH clause followed by ``body``."""
    return TYPED_TABLES_DUCKDB_SQL + body


# The typed incident table itself.
TYPED_INCIDENT_ROWS_DUCKDB_SQL = with_typed_tables("SELECT * FROM typed_incidents")
