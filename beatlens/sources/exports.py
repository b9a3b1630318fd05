"""Reading and typing the crime report exports.

Reports arrive as exports (a historical one and a recent one) that hold every
value as text, the way a CSV export does. Each export is read on its own,
its headers are normalised ('AREA ' and 'Date Rptd' become 'area' and
'date_rptd'), required columns are checked by name, and only then are the
exports typed and stacked by name. Typing is a single projection of built-in
expressions, so Catalyst prunes it to the columns a query uses and pushes
filters on raw columns down to the scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.parsing import parse_decimal, parse_integer, parse_report_date

# Column order of a crime report export.
REPORT_COLUMNS = (
    "dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name", "rpt_dist_no",
    "part_1_2", "crm_cd", "crm_cd_desc", "mocodes", "vict_age", "vict_sex", "vict_descent",
    "premis_cd", "premis_desc", "weapon_used_cd", "weapon_desc", "status", "status_desc",
    "crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4", "location", "cross_street", "lat", "lon",
)

# Raw columns the typed incident table is built from.
TYPED_SOURCE_COLUMNS = (
    "dr_no", "date_rptd", "date_occ", "time_occ", "area", "vict_age",
    "vict_descent", "premis_desc", "weapon_used_cd", "lat", "lon",
)

# Raw columns that are parsed (rather than passed through) when typing, in table order.
PARSED_COLUMNS = ("date_rptd", "date_occ", "time_occ", "area", "vict_age", "lat", "lon")

# Typed incident columns and their type names.
TYPED_INCIDENT_SCHEMA = (
    ("incident_id", "string"),
    ("export", "string"),
    ("reported_on", "date"),
    ("occurred_on", "date"),
    ("time_hhmm", "int"),
    ("area_id", "int"),
    ("victim_age", "int"),
    ("descent_code", "string"),
    ("premise", "string"),
    ("weapon_code", "string"),
    ("lat", "double"),
    ("lon", "double"),
)

HIST, RECENT = "hist", "recent"
EXPORT_TABLES = {HIST: "crimes_hist", RECENT: "crimes_recent"}


def normalize_header(name: str) -> str:
    """'AREA ' -> 'area', 'Date Rptd' -> 'date_rptd', 'Part 1-2' -> 'part_1_2'."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def normalize_headers(raw: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Rename every column to its normalised header (and known aliases to their canonical name)."""
    aliases = aliases or {}
    renames = {}
    for c in raw.columns:
        n = normalize_header(c)
        n = aliases.get(n, n)
        if n != c:
            renames[c] = n
    return raw.withColumnsRenamed(renames) if renames else raw


def require_columns(df: DataFrame, required: Iterable[str], table: str) -> DataFrame:
    """Raise ValueError naming the first required column the table lacks."""
    present = set(df.columns)
    for c in required:
        if c not in present:
            raise ValueError(f"{table}: required column '{c}' is missing (have: {', '.join(df.columns)})")
    return df


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", infer_types: bool = False) -> DataFrame:
    """Read one table. CSV is read with its header and, unless ``infer_types``, every value as text.

    ``infer_types`` asks Spark's CSV reader to infer column types (an extra pass
    over the file; '0830' becomes the integer 830). The typing rules of this
    library work on either form, so inference is only for callers who want it.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        # Values keep their surrounding spaces ('STREET ' is not 'STREET').
        return (
            spark.read.option("header", "true")
            .option("inferSchema", str(infer_types).lower())
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path)
        )
    return spark.read.format(fmt).load(path)


def table_path(data_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{table}.{fmt}"


def read_export(spark: SparkSession, path: str, fmt: str = "parquet", name: str | None = None) -> DataFrame:
    """Read one report export by column name, with normalised headers and required columns checked."""
    raw = normalize_headers(read_table(spark, path, fmt))
    return require_columns(raw, TYPED_SOURCE_COLUMNS, name or path)


def read_exports(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Both raw exports of a data folder, keyed by export name ('hist', 'recent')."""
    return {
        export: read_export(spark, table_path(data_dir, table, fmt), fmt, table)
        for export, table in EXPORT_TABLES.items()
    }


def type_reports(raw: DataFrame, export: str, *texts: str) -> DataFrame:
    """Typed incident rows of one raw export, one per input row; ``texts`` names raw columns to keep beside them."""
    return raw.select(
        F.col("dr_no").alias("incident_id"),
        F.lit(export).alias("export"),
        parse_report_date("date_rptd").alias("reported_on"),
        parse_report_date("date_occ").alias("occurred_on"),
        parse_integer("time_occ").alias("time_hhmm"),
        parse_integer("area").alias("area_id"),
        parse_integer("vict_age").alias("victim_age"),
        F.col("vict_descent").alias("descent_code"),
        F.col("premis_desc").alias("premise"),
        F.col("weapon_used_cd").alias("weapon_code"),
        parse_decimal("lat").alias("lat"),
        parse_decimal("lon").alias("lon"),
        *texts,
    )


def typed_incidents(exports: dict[str, DataFrame]) -> DataFrame:
    """Typed rows of every export, stacked by name; repeats kept."""
    frames = [type_reports(raw, export) for export, raw in exports.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def raw_reports(exports: dict[str, DataFrame], columns: Sequence[str] = REPORT_COLUMNS) -> DataFrame:
    """Raw report rows of every export stacked by name, with an ``export`` column; values stay text."""
    frames = []
    for export, raw in exports.items():
        require_columns(raw, columns, export)
        frames.append(raw.select(F.lit(export).alias("export"), *[F.col(c) for c in columns]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_digest(raw: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """What tells a row from all that differ in any text, so that whole rows are compared without moving them; NULL equals only NULL."""
    texts = [F.col(c).cast("string") for c in columns or raw.columns]
    # The lengths tell where each text ends, and which are NULL.
    lengths = [F.coalesce(F.octet_length(text), F.lit(-1)) for text in texts]
    return F.struct(F.unhex(F.sha2(F.concat_ws("", *texts), 256)).alias("texts"), F.xxhash64(*lengths).alias("lengths"))


def without_repeats(raw: DataFrame, columns: Sequence[str] = TYPED_SOURCE_COLUMNS) -> DataFrame:
    """These columns of each distinct row of ``raw``; rows that differ in any other column stay apart."""
    return raw.select(*columns, row_digest(raw).alias("_row")).dropDuplicates().drop("_row")


def load_typed_incidents(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return typed_incidents(read_exports(spark, data_dir, fmt))


# DuckDB SQL stating the typed incident rows over views named after the raw
# tables; the reference SQL of the analyses starts from it.
TYPED_INCIDENTS_DUCKDB_SQL = r"""
SELECT
  dr_no AS incident_id,
  export,
  CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
       THEN CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS reported_on,
  CASE WHEN regexp_full_match(date_occ, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
       THEN CAST(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS occurred_on,
  CASE WHEN regexp_full_match(time_occ, '-?[0-9]+') THEN TRY_CAST(time_occ AS INTEGER) END AS time_hhmm,
  CASE WHEN regexp_full_match(area, '-?[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area_id,
  CASE WHEN regexp_full_match(vict_age, '-?[0-9]+') THEN TRY_CAST(vict_age AS INTEGER) END AS victim_age,
  vict_descent AS descent_code,
  premis_desc AS premise,
  weapon_used_cd AS weapon_code,
  CASE WHEN regexp_full_match(lat, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(lat AS DOUBLE) END AS lat,
  CASE WHEN regexp_full_match(lon, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(lon AS DOUBLE) END AS lon
FROM (
  SELECT 'hist' AS export, * FROM crimes_hist
  UNION ALL
  SELECT 'recent' AS export, * FROM crimes_recent
) AS raw_rows
"""

# DuckDB SQL stacking the raw rows of both exports with an export column.
RAW_REPORTS_DUCKDB_SQL = """
SELECT 'hist' AS export, * FROM crimes_hist
UNION ALL
SELECT 'recent' AS export, * FROM crimes_recent
"""
