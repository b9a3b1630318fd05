"""Data-quality audits of the report exports and simple profiles of the typed table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlens.functions.geo import grid_cell, is_located
from beatlens.functions.labels import descent_label, is_arrest, method_codes
from beatlens.functions.labels import descent_label_duckdb_sql
from beatlens.functions.parsing import (
    DECIMAL_SHAPE,
    INTEGER_SHAPE,
    fails_to_parse,
    parse_decimal,
    parse_integer,
    parse_report_date,
)
from beatlens.operators.ranking import top_k_with_ties
from beatlens.sources.exports import EXPORT_TABLES, PARSED_COLUMNS, REPORT_COLUMNS, TYPED_INCIDENT_SCHEMA, row_digest, type_reports
from beatlens.sources.duckdb_views import LOCATED_DUCKDB, with_typed_tables


def key_uniqueness(df: DataFrame, keys: Sequence[str] = ("dr_no",)) -> DataFrame:
    """Rows, distinct key tuples (a NULL key counts as one value) and whether they are equal."""
    out = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(*keys)).alias("distinct_count"),
    )
    return out.withColumn("is_unique", F.col("row_count") == F.col("distinct_count"))


def incident_profile(incidents: DataFrame) -> DataFrame:
    """One row per typed column: its name, its type name and the table's row count."""
    names = F.array(*[F.struct(F.lit(n).alias("column_name"), F.lit(t).alias("data_type")) for n, t in TYPED_INCIDENT_SCHEMA])
    total = incidents.agg(F.count(F.lit(1)).alias("row_count"))
    return total.select(F.inline(names), "row_count")


def _failure_flags(raw: DataFrame) -> list[tuple[str, F.Column]]:
    """(raw column, 'text present but typed value NULL') for each parsed column, in table order."""
    parsers = {
        "date_rptd": parse_report_date, "date_occ": parse_report_date, "time_occ": parse_integer,
        "area": parse_integer, "vict_age": parse_integer, "lat": parse_decimal, "lon": parse_decimal,
    }
    return [(c, fails_to_parse(F.col(c), parsers[c](c))) for c in PARSED_COLUMNS]


def validation_summary(exports: dict[str, DataFrame]) -> DataFrame:
    """Per export and parsed column: rows, NULL texts, and texts that fail to parse. One pass per export."""
    frames = []
    for export, raw in exports.items():
        flags = _failure_flags(raw)
        aggs = [F.count(F.lit(1)).alias("row_count")]
        for c, bad in flags:
            aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__null"), F.count_if(bad).alias(f"{c}__bad")]
        stats = raw.agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__null").alias("null_rows"),
                    F.col(f"{c}__bad").alias("unparsed_rows"),
                )
                for c, _ in flags
            ]
        )
        frames.append(
            stats.select(F.lit(export).alias("export"), "row_count", F.inline(rows)).select(
                "export", "column_name", "row_count", "null_rows", "unparsed_rows"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def failed_columns(raw: DataFrame) -> F.Column:
    """Array of the raw column names whose text fails to parse, in table order (empty when none)."""
    names = F.array(*[F.when(bad, F.lit(c)) for c, bad in _failure_flags(raw)])
    return F.filter(names, lambda x: x.isNotNull())


def split_bad_rows(raw: DataFrame, export: str, *texts: str) -> tuple[DataFrame, DataFrame]:
    """(bad raw rows with ``failed_columns``, typed rows of the good ones). NULL text alone is never bad.

    ``texts`` names raw columns that the good rows keep beside the typed ones.

    Rows are split on a plain OR of the per-column failure tests (compiled
    code); the list of failing column names is built only for the bad rows.
    """
    any_bad = reduce(lambda a, b: a | b, [bad for _, bad in _failure_flags(raw)])
    bad = raw.where(any_bad).withColumn("failed_columns", failed_columns(raw)).withColumn("export", F.lit(export))
    good = type_reports(raw.where(~any_bad), export, *texts)
    return bad, good


def quarantine_report(bad: DataFrame) -> DataFrame:
    """The quarantined rows as (incident_id, export, failed_columns)."""
    return bad.select(F.col("dr_no").alias("incident_id"), "export", "failed_columns")


def duplicate_report_ids(raw_reports: DataFrame) -> DataFrame:
    """Report numbers on more than one row: rows, distinct raw versions (export ignored), exports seen in.

    Rows are compared by a digest of their columns, so the shuffle carries no texts. Equal rows are counted map-side
    first: a number holding a large share of the rows is reduced before its final shuffle.
    """
    rows = raw_reports.where(F.col("dr_no").isNotNull()).select("dr_no", "export", row_digest(raw_reports, REPORT_COLUMNS).alias("_row"))
    versions = rows.groupBy("dr_no", "_row").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.bool_or(F.col("export") == export).alias(export) for export in EXPORT_TABLES]
    )
    return (
        versions.groupBy(F.col("dr_no").alias("incident_id"))
        .agg(
            F.sum("_rows").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_versions"),
            reduce(add, [F.bool_or(export).cast("int") for export in EXPORT_TABLES]).alias("export_count"),
        )
        .where("row_count > 1")
    )


def export_overlap_ids(exports: dict[str, DataFrame], first: str = "hist", second: str = "recent") -> DataFrame:
    """Report numbers present in both exports with their row counts in each (aggregate, then join)."""
    a = exports[first].groupBy("dr_no").agg(F.count(F.lit(1)).alias(f"{first}_rows"))
    b = exports[second].groupBy("dr_no").agg(F.count(F.lit(1)).alias(f"{second}_rows"))
    return a.join(b, "dr_no", "inner").select(F.col("dr_no").alias("incident_id"), f"{first}_rows", f"{second}_rows")


def area_name_conflicts(raw_reports: DataFrame) -> DataFrame:
    """Area numbers written with more than one distinct area name."""
    pairs = (
        raw_reports.select(parse_integer("area").alias("area_id"), "area_name")
        .where(F.col("area_id").isNotNull() & F.col("area_name").isNotNull())
        .groupBy("area_id", "area_name")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        pairs.groupBy("area_id")
        .agg(F.count(F.lit(1)).alias("name_count"), F.sum("_rows").alias("report_count"))
        .where(F.col("name_count") > 1)
    )


def status_outcomes_by_area(raw_reports: DataFrame) -> DataFrame:
    """Per area: reports, reports ending in an adult or juvenile arrest, and their share."""
    return (
        raw_reports.groupBy(parse_integer("area").alias("area_id"))
        .agg(F.count(F.lit(1)).alias("report_count"), F.count_if(is_arrest("status")).alias("arrest_count"))
        .withColumn("arrest_share", F.col("arrest_count") / F.col("report_count"))
    )


def mocode_frequency(raw_reports: DataFrame) -> DataFrame:
    """Rows mentioning each modus operandi code; a code repeated within a row counts once."""
    return (
        raw_reports.where(F.col("mocodes").isNotNull())
        .select(F.explode(method_codes("mocodes")).alias("mocode"))
        .groupBy("mocode")
        .agg(F.count(F.lit(1)).alias("report_rows"))
        .orderBy(F.desc("report_rows"), "mocode")
    )


def victim_sex_descent_cube(raw_reports: DataFrame) -> DataFrame:
    """Report counts over every grouping of victim sex and descent text, subtotals labelled by grouping."""
    cube = raw_reports.cube("vict_sex", "vict_descent").agg(
        F.count(F.lit(1)).alias("report_count"), F.grouping_id().alias("_g")
    )
    grouping = (
        F.when(F.col("_g") == 0, "both").when(F.col("_g") == 1, "sex").when(F.col("_g") == 2, "descent").otherwise("all")
    )
    return cube.select(grouping.alias("grouping"), "vict_sex", "vict_descent", "report_count")


def inferred_column_types(exports: dict[str, DataFrame]) -> DataFrame:
    """Narrowest of int, bigint, double, string that every non-null text of a column fits, per export.

    The exports are unpivoted into one (export, position, value) row per
    non-null cell, so the shape tests are one small expression applied to one
    column, and a grouped aggregate (combined map-side to one row per column
    and task) counts the values that miss each type. Columns holding only
    NULLs come back from the list of columns as 'string'.
    """
    cells, columns = [], []
    for export, raw in exports.items():
        pairs = F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).cast("string").alias("v"))
                          for i, c in enumerate(raw.columns)])
        cells.append(raw.select(F.lit(export).alias("export"), F.inline(pairs)))
        columns += [(export, i, c) for i, c in enumerate(raw.columns)]
    stacked = cells[0]
    for c in cells[1:]:
        stacked = stacked.unionByName(c)
    v = F.col("v")
    integral = v.rlike(INTEGER_SHAPE)
    as_long = F.when(integral, v.try_cast("bigint"))
    counts = (
        stacked.where(v.isNotNull())
        .groupBy("export", "position")
        .agg(
            F.count_if(~F.coalesce(as_long.between(-(2**31), 2**31 - 1), F.lit(False))).alias("not_int"),
            F.count_if(as_long.isNull()).alias("not_long"),
            F.count_if(~integral & ~v.rlike(DECIMAL_SHAPE)).alias("not_double"),
        )
    )
    listed = stacked.sparkSession.createDataFrame(columns, "export string, position int, column_name string")
    kind = (
        F.when(F.col("not_int").isNull(), "string")
        .when(F.col("not_int") == 0, "int")
        .when(F.col("not_long") == 0, "bigint")
        .when(F.col("not_double") == 0, "double")
        .otherwise("string")
    )
    # One row per export column: bounded by the schema, so broadcast.
    return listed.join(F.broadcast(counts), ["export", "position"], "left").select(
        "export", "position", "column_name", kind.alias("inferred_type")
    )


def geocode_coverage(incidents: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Per export and year: rows, located rows, and located rows matching at least one geocode point."""
    points = (
        geocodes.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select(F.col("lat").alias("_glat"), F.col("lon").alias("_glon"))
        .distinct()
        .withColumn("_hit", F.lit(1))
    )
    grouped = incidents.groupBy(
        "export", F.year("occurred_on").alias("year"), is_located().alias("_located"), "lat", "lon"
    ).agg(F.count(F.lit(1)).alias("_n"))
    joined = grouped.join(
        points,
        F.col("_located") & (grouped["lat"] == points["_glat"]) & (grouped["lon"] == points["_glon"]),
        "left",
    )
    return joined.groupBy("export", "year").agg(
        F.sum("_n").alias("incident_count"),
        F.sum(F.when(F.col("_located"), F.col("_n")).otherwise(0)).alias("located_count"),
        F.sum(F.when(F.col("_hit").isNotNull(), F.col("_n")).otherwise(0)).alias("geocoded_count"),
    )


def incidents_without_station(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows whose area has no station (NULL areas included), counted per area."""
    per_area = incidents.groupBy("area_id").agg(F.count(F.lit(1)).alias("incident_count"))
    precincts = stations.select(F.col("prec").alias("_prec")).distinct()
    return per_area.join(
        precincts, per_area["area_id"].cast("bigint") == precincts["_prec"], "left_anti"
    ).select("area_id", "incident_count")


def victim_descent_by_area(incidents: DataFrame) -> DataFrame:
    """Victims per area and decoded descent over all years."""
    return (
        incidents.where(F.col("descent_code").isNotNull())
        .groupBy("area_id", descent_label("descent_code").alias("victim_descent"))
        .agg(F.count(F.lit(1)).alias("victim_count"))
    )


def descent_labels(incidents: DataFrame) -> DataFrame:
    """Every row with its decoded victim descent."""
    return incidents.select("incident_id", "descent_code", descent_label("descent_code").alias("victim_descent"))


def incident_row_ids(incidents: DataFrame) -> DataFrame:
    """A 64-bit id per row, unique across the table (partition index in the high bits, row in the low)."""
    return incidents.select("incident_id", F.monotonically_increasing_id().alias("row_id"))


def top_premises(incidents: DataFrame, k: int = 10) -> DataFrame:
    """Premises ranked by report count, ranks with gaps, ties at the cut kept."""
    counts = (
        incidents.where(F.col("premise").isNotNull())
        .groupBy("premise")
        .agg(F.count(F.lit(1)).alias("report_count"))
    )
    ranked = top_k_with_ties(counts, [F.desc("report_count")], k, "premise_rank")
    return ranked.orderBy(F.desc("report_count"), "premise")


def busiest_locations(incidents: DataFrame, k: int = 20) -> DataFrame:
    """Located coordinates ranked by report count, ranks with gaps, ties at the cut kept."""
    counts = incidents.where(is_located()).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("report_count"))
    ranked = top_k_with_ties(counts, [F.desc("report_count")], k, "location_rank")
    return ranked.orderBy(F.desc("report_count"), "lat", "lon")


def grid_cell_counts(incidents: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Located rows per grid cell (a hundredth of a degree by default)."""
    return (
        incidents.where(is_located())
        .groupBy(grid_cell("lat", cells_per_degree).alias("cell_lat"), grid_cell("lon", cells_per_degree).alias("cell_lon"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )


def approx_distinct_reports(incidents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct report numbers per export and year (1% standard error)."""
    return incidents.groupBy("export", F.year("occurred_on").alias("year")).agg(
        F.approx_count_distinct("incident_id", rsd).alias("distinct_estimate"),
        F.count(F.lit(1)).alias("row_count"),
    )


def approx_victim_age_median(incidents: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per area: exact count of rows with a positive age and an approximate median age (rank error 1/accuracy)."""
    return (
        incidents.where(F.col("victim_age") > 0)
        .groupBy("area_id")
        .agg(
            F.count(F.lit(1)).alias("victim_rows"),
            F.percentile_approx("victim_age", 0.5, accuracy).cast("int").alias("median_age"),
        )
    )


# --- DuckDB reference SQL over views of the raw tables (compared with the plans above in the tests) ---

_DATE_SHAPE_DUCKDB = "'[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)'"


def _unparsed_duckdb(c: str) -> str:
    """DuckDB predicate: the raw text is present but does not parse."""
    if c in ("date_rptd", "date_occ"):
        ok = f"(regexp_full_match({c}, {_DATE_SHAPE_DUCKDB}) AND try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL)"
    elif c in ("lat", "lon"):
        ok = f"(regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') AND TRY_CAST({c} AS DOUBLE) IS NOT NULL)"
    else:
        ok = f"(regexp_full_match({c}, '-?[0-9]+') AND TRY_CAST({c} AS INTEGER) IS NOT NULL)"
    return f"({c} IS NOT NULL AND NOT {ok})"


KEY_UNIQUENESS_DUCKDB_SQL = with_typed_tables("""
SELECT count(*) AS row_count, count(DISTINCT ROW(dr_no)) AS distinct_count,
       count(*) = count(DISTINCT ROW(dr_no)) AS is_unique
FROM raw_reports
""")

INCIDENT_PROFILE_DUCKDB_SQL = with_typed_tables(
    "SELECT c.column_name, c.data_type, t.row_count FROM (VALUES "
    + ", ".join(f"('{n}', '{t}')" for n, t in TYPED_INCIDENT_SCHEMA)
    + ") AS c(column_name, data_type), (SELECT count(*) AS row_count FROM typed_incidents) AS t"
)

VALIDATION_SUMMARY_DUCKDB_SQL = with_typed_tables(
    " UNION ALL ".join(
        f"SELECT export, '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
        f"count(*) FILTER (WHERE {_unparsed_duckdb(c)}) AS unparsed_rows FROM raw_reports GROUP BY export"
        for c in PARSED_COLUMNS
    )
)

QUARANTINE_BAD_ROWS_DUCKDB_SQL = with_typed_tables(
    "SELECT dr_no AS incident_id, export, failed_columns FROM (SELECT dr_no, export, list_filter(["
    + ", ".join(f"CASE WHEN {_unparsed_duckdb(c)} THEN '{c}' END" for c in PARSED_COLUMNS)
    + "], lambda x: x IS NOT NULL) AS failed_columns FROM raw_reports) WHERE len(failed_columns) > 0"
)

DUPLICATE_REPORT_IDS_DUCKDB_SQL = with_typed_tables(
    "SELECT dr_no AS incident_id, count(*) AS row_count, count(DISTINCT ROW("
    + ", ".join(REPORT_COLUMNS)
    + ")) AS distinct_versions, CAST(count(DISTINCT export) AS INTEGER) AS export_count "
    "FROM raw_reports GROUP BY dr_no HAVING count(*) > 1"
)

EXACT_DUPLICATE_REMOVAL_DUCKDB_SQL = with_typed_tables("""
SELECT * FROM typed_incidents WHERE FALSE
""").replace("SELECT 'hist' AS export, * FROM crimes_hist", "SELECT DISTINCT 'hist' AS export, * FROM crimes_hist").replace(
    "SELECT 'recent' AS export, * FROM crimes_recent", "SELECT DISTINCT 'recent' AS export, * FROM crimes_recent"
).replace("SELECT * FROM typed_incidents WHERE FALSE", "SELECT * FROM typed_incidents")

EXPORT_OVERLAP_IDS_DUCKDB_SQL = with_typed_tables("""
SELECT h.dr_no AS incident_id, h.n AS hist_rows, r.n AS recent_rows
FROM (SELECT dr_no, count(*) AS n FROM crimes_hist GROUP BY 1) h
JOIN (SELECT dr_no, count(*) AS n FROM crimes_recent GROUP BY 1) r ON h.dr_no = r.dr_no
""")

AREA_NAME_CONFLICTS_DUCKDB_SQL = with_typed_tables("""
SELECT area_id, count(DISTINCT area_name) AS name_count, count(*) AS report_count
FROM (SELECT CASE WHEN regexp_full_match(area, '-?[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area_id, area_name
      FROM raw_reports)
WHERE area_id IS NOT NULL AND area_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT area_name) > 1
""")

STATUS_OUTCOMES_BY_AREA_DUCKDB_SQL = with_typed_tables("""
SELECT area_id, count(*) AS report_count, count(*) FILTER (WHERE status IN ('AA', 'JA')) AS arrest_count,
       count(*) FILTER (WHERE status IN ('AA', 'JA')) / count(*) AS arrest_share
FROM (SELECT CASE WHEN regexp_full_match(area, '-?[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area_id, status
      FROM raw_reports)
GROUP BY 1
""")

MOCODE_FREQUENCY_DUCKDB_SQL = with_typed_tables(r"""
SELECT mocode, count(*) AS report_rows
FROM (SELECT unnest(list_distinct(list_filter(regexp_split_to_array(mocodes, '\s+'), lambda x: x <> ''))) AS mocode
      FROM raw_reports WHERE mocodes IS NOT NULL)
GROUP BY 1 ORDER BY report_rows DESC, mocode
""")

VICTIM_SEX_DESCENT_CUBE_DUCKDB_SQL = with_typed_tables("""
SELECT CASE grouping(vict_sex, vict_descent) WHEN 0 THEN 'both' WHEN 1 THEN 'sex' WHEN 2 THEN 'descent' ELSE 'all' END
         AS grouping,
       vict_sex, vict_descent, count(*) AS report_count
FROM raw_reports GROUP BY CUBE (vict_sex, vict_descent)
""")

GEOCODE_COVERAGE_DUCKDB_SQL = with_typed_tables(f"""
SELECT export, CAST(year(occurred_on) AS INTEGER) AS year, count(*) AS incident_count,
       count(*) FILTER (WHERE {LOCATED_DUCKDB}) AS located_count,
       count(*) FILTER (WHERE {LOCATED_DUCKDB}
                        AND EXISTS (SELECT 1 FROM typed_geocodes g WHERE g.lat = i.lat AND g.lon = i.lon))
         AS geocoded_count
FROM typed_incidents i GROUP BY 1, 2
""")

INCIDENTS_WITHOUT_STATION_DUCKDB_SQL = with_typed_tables("""
SELECT area_id, count(*) AS incident_count FROM typed_incidents i
WHERE NOT EXISTS (SELECT 1 FROM typed_stations s WHERE s.prec = i.area_id)
GROUP BY 1
""")

VICTIM_DESCENT_BY_AREA_DUCKDB_SQL = with_typed_tables(f"""
SELECT area_id, {descent_label_duckdb_sql("descent_code")} AS victim_descent, count(*) AS victim_count
FROM typed_incidents WHERE descent_code IS NOT NULL GROUP BY 1, 2
""")

DESCENT_LABELS_DUCKDB_SQL = with_typed_tables(f"""
SELECT incident_id, descent_code, {descent_label_duckdb_sql("descent_code")} AS victim_descent FROM typed_incidents
""")

TOP_PREMISES_DUCKDB_SQL = with_typed_tables("""
SELECT premise, report_count, CAST(premise_rank AS INTEGER) AS premise_rank FROM (
  SELECT premise, count(*) AS report_count, rank() OVER (ORDER BY count(*) DESC) AS premise_rank
  FROM typed_incidents WHERE premise IS NOT NULL GROUP BY premise
) WHERE premise_rank <= 10 ORDER BY report_count DESC, premise
""")

BUSIEST_LOCATIONS_DUCKDB_SQL = with_typed_tables(f"""
SELECT lat, lon, report_count, CAST(location_rank AS INTEGER) AS location_rank FROM (
  SELECT lat, lon, count(*) AS report_count, rank() OVER (ORDER BY count(*) DESC) AS location_rank
  FROM typed_incidents WHERE {LOCATED_DUCKDB} GROUP BY lat, lon
) WHERE location_rank <= 20 ORDER BY report_count DESC, lat, lon
""")

GRID_CELL_COUNTS_DUCKDB_SQL = with_typed_tables(f"""
SELECT CAST(floor(CAST(lat AS DECIMAL(20, 10)) * 100) AS INTEGER) AS cell_lat,
       CAST(floor(CAST(lon AS DECIMAL(20, 10)) * 100) AS INTEGER) AS cell_lon, count(*) AS incident_count
FROM typed_incidents WHERE {LOCATED_DUCKDB} GROUP BY 1, 2
""")
