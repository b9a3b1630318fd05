"""Reading and typing the lookup tables: police stations, ZIP incomes, reverse geocodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.parsing import parse_decimal, parse_money
from beatlens.sources.exports import normalize_headers, read_table, require_columns, table_path

STATION_TABLE, INCOME_TABLE, GEOCODE_TABLE = "station_sites", "zip_income", "revgeo_points"

# Header spellings of published copies of these lists, mapped to the names used here.
INCOME_ALIASES = {"estimated_median_income": "est_median_income"}
GEOCODE_ALIASES = {"zip_code": "zipcode"}


def type_stations(raw: DataFrame) -> DataFrame:
    """Typed stations: fid, division, address, prec, lat (the y column), lon (the x column)."""
    raw = require_columns(normalize_headers(raw), ("fid", "x", "y", "division", "location", "prec"), STATION_TABLE)
    return raw.select(
        F.col("fid").try_cast("bigint").alias("fid"),
        F.col("division").cast("string").alias("division"),
        F.col("location").cast("string").alias("address"),
        F.col("prec").try_cast("bigint").alias("prec"),
        F.col("y").try_cast("double").alias("lat"),
        F.col("x").try_cast("double").alias("lon"),
    )


def type_zip_income(raw: DataFrame) -> DataFrame:
    """Typed ZIP incomes: zip and community as written, median_income parsed from money text."""
    raw = require_columns(
        normalize_headers(raw, INCOME_ALIASES), ("zip_code", "community", "est_median_income"), INCOME_TABLE
    )
    return raw.select(
        F.col("zip_code").cast("string").alias("zip"),
        F.col("community").cast("string").alias("community"),
        parse_money(F.col("est_median_income").cast("string")).alias("median_income"),
    )


def type_geocodes(raw: DataFrame) -> DataFrame:
    """Typed reverse geocodes: numeric lat and lon, zip text unchanged ('90001-1234' stays)."""
    raw = require_columns(normalize_headers(raw, GEOCODE_ALIASES), ("lat", "lon", "zipcode"), GEOCODE_TABLE)
    return raw.select(
        parse_decimal(F.col("lat").cast("string")).alias("lat"),
        parse_decimal(F.col("lon").cast("string")).alias("lon"),
        F.col("zipcode").cast("string").alias("zip"),
    )


def load_stations(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return type_stations(read_table(spark, table_path(data_dir, STATION_TABLE, fmt), fmt))


def load_zip_income(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return type_zip_income(read_table(spark, table_path(data_dir, INCOME_TABLE, fmt), fmt))


def load_geocodes(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return type_geocodes(read_table(spark, table_path(data_dir, GEOCODE_TABLE, fmt), fmt))


# DuckDB SQL stating the typed lookup tables over views named after the raw tables.
TYPED_STATIONS_DUCKDB_SQL = """
SELECT CAST(fid AS BIGINT) AS fid, division, location AS address, CAST(prec AS BIGINT) AS prec,
       CAST(y AS DOUBLE) AS lat, CAST(x AS DOUBLE) AS lon
FROM station_sites
"""

TYPED_ZIP_INCOME_DUCKDB_SQL = r"""
SELECT zip_code AS zip, community,
  CASE WHEN regexp_full_match(regexp_replace(est_median_income, '[^0-9.]', '', 'g'), '([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       THEN TRY_CAST(regexp_replace(est_median_income, '[^0-9.]', '', 'g') AS DOUBLE) END AS median_income
FROM zip_income
"""

TYPED_GEOCODES_DUCKDB_SQL = r"""
SELECT
  CASE WHEN regexp_full_match(lat, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(lat AS DOUBLE) END AS lat,
  CASE WHEN regexp_full_match(lon, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(lon AS DOUBLE) END AS lon,
  zipcode AS zip
FROM revgeo_points
"""
