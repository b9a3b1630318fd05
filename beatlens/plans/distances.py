"""Distances from armed incidents to police stations.

Assigned station: the station whose precinct equals the report's area.
Nearest station: the least great-circle distance over all located stations,
ties to the lowest fid, the area ignored.

The nearest station depends only on a report's coordinates, and many reports
share a coordinate (a few hold very many). Reports are therefore first
aggregated per (group key, lat, lon) - a map-side-combined aggregate that also
defuses hot coordinates - and only the distinct points are measured against the
broadcast station list. Means are rebuilt from the per-point sums and counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.functions.geo import grid_cell, is_located
from beatlens.functions.geo import haversine_km_duckdb_sql
from beatlens.functions.labels import is_firearm
from beatlens.functions.udfs import default_haversine, four_doubles_udf
from beatlens.operators.stations import (
    attach_assigned_station,
    attach_nearest_station,
    explode_station_distances,
    located_stations,
    radius_counts,
)
from beatlens.sources.duckdb_views import LOCATED_DUCKDB, with_typed_tables

FIREARM, ANY = "firearm", "any"


def armed_located(incidents: DataFrame, weapons: str) -> DataFrame:
    """Located rows with a firearm ('firearm': code starts with '1') or with any weapon code ('any')."""
    weapon = is_firearm("weapon_code") if weapons == FIREARM else F.col("weapon_code").isNotNull()
    return incidents.where(is_located() & weapon)


def _rounded_mean(total: Column, n: Column) -> Column:
    # Spark's round() is half-up on the decimal value of the double.
    return F.round(total / n, 3)


def assigned_distance(incidents: DataFrame, stations: DataFrame, by: str, weapons: str) -> DataFrame:
    """Mean km to the assigned station and count, grouped by 'year', 'division' or 'division_year'."""
    rows = attach_assigned_station(armed_located(incidents, weapons), stations).withColumn(
        "year", F.year("occurred_on")
    )
    keys = {"year": ["year"], "division": ["division"], "division_year": ["division", "year"]}[by]
    out = rows.groupBy(*keys).agg(
        F.round(F.avg("distance_km"), 3).alias("average_distance"),
        F.count(F.lit(1)).alias("incident_count"),
    )
    return out.orderBy(*[F.asc_nulls_first(k) for k in keys])


def nearest_distance(incidents: DataFrame, stations: DataFrame, by: str, weapons: str) -> DataFrame:
    """Mean km to the nearest station and count, grouped by 'year' or by the nearest 'division'."""
    rows = armed_located(incidents, weapons)
    if by == "year":
        points = rows.groupBy(F.year("occurred_on").alias("year"), "lat", "lon").agg(F.count(F.lit(1)).alias("_n"))
    else:
        points = rows.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("_n"))
    matched = attach_nearest_station(points, stations)
    out = matched.groupBy(by).agg(
        _rounded_mean(F.sum(F.col("distance_km") * F.col("_n")), F.sum("_n")).alias("average_distance"),
        F.sum("_n").alias("incident_count"),
    )
    return out.orderBy(F.asc_nulls_first(by))


def assigned_station_per_incident(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Every row paired with its area's station(s) and the distance; zero coordinates are measured as they are."""
    return attach_assigned_station(incidents, stations).select(
        "incident_id", "area_id", "fid", "division", "distance_km"
    )


def assigned_station_with_function(incidents: DataFrame, stations: DataFrame, fn=None) -> DataFrame:
    """Assigned-station pairs with a caller-supplied Python function of the four coordinates (Pandas UDF)."""
    udf = four_doubles_udf(fn or default_haversine())
    pairs = attach_assigned_station(incidents, stations)
    return pairs.select(
        "incident_id",
        "area_id",
        "fid",
        "division",
        udf(F.col("lat"), F.col("lon"), F.col("station_lat"), F.col("station_lon")).alias("distance_km"),
    )


def nearest_station_per_incident(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Every located row with its nearest station and the distance; repeated rows stay repeated."""
    located = incidents.where(is_located()).select("incident_id", "lat", "lon")
    return attach_nearest_station(located, stations).select("incident_id", "fid", "division", "distance_km")


def incident_station_distances(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Distance from every located row to every located station (the full distance matrix)."""
    located = incidents.where(is_located()).select("incident_id", "lat", "lon")
    return explode_station_distances(located, stations).select("incident_id", "fid", "distance_km")


def assigned_vs_nearest_by_division(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per assigned division: rows, rows whose nearest station differs, and both mean distances."""
    assigned = attach_assigned_station(incidents.where(is_located()), stations).select(
        "lat", "lon", F.col("fid").alias("assigned_fid"), F.col("division").alias("assigned_division"),
        F.col("distance_km").alias("assigned_km"),
    )
    points = assigned.groupBy("assigned_division", "assigned_fid", "assigned_km", "lat", "lon").agg(
        F.count(F.lit(1)).alias("_n")
    )
    matched = attach_nearest_station(points, stations)
    return matched.groupBy(F.col("assigned_division").alias("division")).agg(
        F.sum("_n").alias("incident_count"),
        F.sum(F.when(F.col("fid") != F.col("assigned_fid"), F.col("_n")).otherwise(0)).alias("nearest_differs"),
        (F.sum(F.col("assigned_km") * F.col("_n")) / F.sum("_n")).alias("mean_assigned_km"),
        (F.sum(F.col("distance_km") * F.col("_n")) / F.sum("_n")).alias("mean_nearest_km"),
    )


def station_nearest_workload(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per located station: rows whose nearest station it is (0 if none) and their mean distance."""
    points = incidents.where(is_located()).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("_n"))
    matched = attach_nearest_station(points, stations)
    load = matched.groupBy("fid").agg(
        F.sum("_n").alias("incident_count"), (F.sum(F.col("distance_km") * F.col("_n")) / F.sum("_n")).alias("mean_km")
    )
    return (
        located_stations(stations)
        .select("fid", "division")
        .join(load, "fid", "left")
        .select("fid", "division", F.coalesce("incident_count", F.lit(0)).alias("incident_count"), "mean_km")
    )


def incidents_within_radius(incidents: DataFrame, stations: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Per located station: located rows within ``radius_km`` (a row may count for several stations)."""
    points = incidents.where(is_located()).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("_n"))
    near = radius_counts(points, stations, radius_km, "_n")
    return (
        located_stations(stations)
        .select("fid", "division")
        .join(near, "fid", "left")
        .select("fid", "division", F.coalesce("total", F.lit(0)).cast("bigint").alias("incident_count"))
    )


def weapon_type_by_division(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per nearest-station division of located reports: firearm, other-weapon and unarmed counts, firearm share."""
    armed = F.col("weapon_code").isNotNull()
    firearm = armed & is_firearm("weapon_code")
    points = incidents.where(is_located()).groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(firearm).alias("_firearm"),
        F.count_if(armed & ~firearm).alias("_other"),
        F.count_if(~armed).alias("_unarmed"),
    )
    matched = attach_nearest_station(points, stations)
    return (
        matched.groupBy("division")
        .agg(
            F.sum("_n").alias("report_count"),
            F.sum("_firearm").alias("firearm_count"),
            F.sum("_other").alias("other_weapon_count"),
            F.sum("_unarmed").alias("unarmed_count"),
        )
        .withColumn("firearm_share", F.col("firearm_count") / F.col("report_count"))
    )


def hour_of_day(hhmm: Column | str) -> Column:
    """Hour (0-23) of an HHMM integer; NULL for a NULL time or one outside 0000-2359."""
    t = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    return F.when((t >= 0) & (t < 2400), (t / 100).cast("int"))


def station_load_by_hour(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per nearest station and hour of the day of located reports: report count, for shift planning.

    Reports are counted per (lat, lon) into one column per hour (and one for reports without a usable
    time), so each distinct point is measured against the stations once; the hour columns are then
    unpivoted and summed per station. The hour is NULL for reports without a usable time."""
    hours = [*range(24), None]

    def slot(h: int | None) -> str:
        return "_h_none" if h is None else f"_h{h}"

    located = incidents.where(is_located()).select("lat", "lon", hour_of_day("time_hhmm").alias("_hour"))
    points = located.groupBy("lat", "lon").agg(
        *[F.count_if(F.col("_hour").isNull() if h is None else F.col("_hour") == h).alias(slot(h)) for h in hours]
    )
    matched = attach_nearest_station(points, stations)
    cells = F.array(*[F.struct(F.lit(h).cast("int").alias("hour"), F.col(slot(h)).alias("n")) for h in hours])
    per_hour = matched.select("fid", "division", F.inline(cells)).where(F.col("n") > 0)
    return per_hour.groupBy("fid", "division", "hour").agg(F.sum("n").alias("report_count"))


def station_coverage_gaps(incidents: DataFrame, stations: DataFrame, max_km: float = 3.0) -> DataFrame:
    """Grid cells (a hundredth of a degree) whose located reports lie on average more than ``max_km``
    from their nearest station: cell, report count, mean and largest nearest-station distance."""
    points = incidents.where(is_located()).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("_n"))
    matched = attach_nearest_station(points, stations)
    cells = matched.groupBy(grid_cell("lat").alias("cell_lat"), grid_cell("lon").alias("cell_lon")).agg(
        F.sum("_n").alias("incident_count"),
        (F.sum(F.col("distance_km") * F.col("_n")) / F.sum("_n")).alias("mean_nearest_km"),
        F.max("distance_km").alias("max_nearest_km"),
    )
    return cells.where(F.col("mean_nearest_km") > max_km)


def nearest_distance_quantiles(incidents: DataFrame, stations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per nearest division of armed located rows: exact count, approximate median and 90th percentile km."""
    rows = armed_located(incidents, ANY).select("lat", "lon")
    matched = attach_nearest_station(rows, stations)
    q = F.percentile_approx("distance_km", [0.5, 0.9], accuracy)
    return matched.groupBy("division").agg(F.count(F.lit(1)).alias("incident_count"), q.alias("_q")).select(
        "division", "incident_count", F.col("_q")[0].alias("median_km"), F.col("_q")[1].alias("p90_km")
    )


# --- DuckDB reference SQL over views of the raw tables (compared with the plans above in the tests) ---

_ASSIGNED_KM = haversine_km_duckdb_sql("i.lat", "i.lon", "s.lat", "s.lon")
_ASSIGNED = f"""
  SELECT i.*, s.fid, s.division, {_ASSIGNED_KM} AS distance_km
  FROM typed_incidents i JOIN typed_stations s ON i.area_id = s.prec
"""
_LOCATED_I = LOCATED_DUCKDB.replace("lat", "i.lat").replace("lon", "i.lon")

ASSIGNED_DISTANCE_BY_YEAR_DUCKDB_SQL = with_typed_tables(f"""
SELECT CAST(year(occurred_on) AS INTEGER) AS year, round(avg(distance_km), 3) AS average_distance,
       count(*) AS incident_count
FROM ({_ASSIGNED} WHERE {_LOCATED_I} AND starts_with(i.weapon_code, '1'))
GROUP BY 1 ORDER BY 1 NULLS FIRST
""")

ASSIGNED_DISTANCE_BY_DIVISION_DUCKDB_SQL = with_typed_tables(f"""
SELECT division, round(avg(distance_km), 3) AS average_distance, count(*) AS incident_count
FROM ({_ASSIGNED} WHERE {_LOCATED_I} AND i.weapon_code IS NOT NULL)
GROUP BY 1 ORDER BY 1
""")

ASSIGNED_DISTANCE_BY_DIVISION_YEAR_DUCKDB_SQL = with_typed_tables(f"""
SELECT division, CAST(year(occurred_on) AS INTEGER) AS year, round(avg(distance_km), 3) AS average_distance,
       count(*) AS incident_count
FROM ({_ASSIGNED} WHERE {_LOCATED_I} AND i.weapon_code IS NOT NULL)
GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
""")

NEAREST_DISTANCE_BY_YEAR_DUCKDB_SQL = with_typed_tables("""
SELECT CAST(year(occurred_on) AS INTEGER) AS year, round(avg(distance_km), 3) AS average_distance,
       count(*) AS incident_count
FROM nearest WHERE starts_with(weapon_code, '1')
GROUP BY 1 ORDER BY 1 NULLS FIRST
""")

NEAREST_DISTANCE_BY_DIVISION_DUCKDB_SQL = with_typed_tables("""
SELECT division, round(avg(distance_km), 3) AS average_distance, count(*) AS incident_count
FROM nearest WHERE weapon_code IS NOT NULL
GROUP BY 1 ORDER BY 1
""")

ASSIGNED_STATION_PER_INCIDENT_DUCKDB_SQL = with_typed_tables(f"""
SELECT incident_id, area_id, fid, division, distance_km FROM ({_ASSIGNED})
""")

NEAREST_STATION_PER_INCIDENT_DUCKDB_SQL = with_typed_tables("""
SELECT incident_id, fid, division, distance_km FROM nearest
""")

INCIDENT_STATION_DISTANCES_DUCKDB_SQL = with_typed_tables(f"""
SELECT i.incident_id, s.fid, {_ASSIGNED_KM} AS distance_km
FROM typed_incidents i CROSS JOIN typed_stations s
WHERE {_LOCATED_I} AND s.lat IS NOT NULL AND s.lon IS NOT NULL
""")

ASSIGNED_VS_NEAREST_BY_DIVISION_DUCKDB_SQL = with_typed_tables(f"""
SELECT s.division, count(*) AS incident_count,
       count(*) FILTER (WHERE n.fid <> s.fid) AS nearest_differs,
       avg({haversine_km_duckdb_sql("n.lat", "n.lon", "s.lat", "s.lon")}) AS mean_assigned_km,
       avg(n.distance_km) AS mean_nearest_km
FROM nearest n JOIN typed_stations s ON n.area_id = s.prec
GROUP BY 1
""")

STATION_NEAREST_WORKLOAD_DUCKDB_SQL = with_typed_tables("""
SELECT s.fid, s.division, count(n.fid) AS incident_count, avg(n.distance_km) AS mean_km
FROM typed_stations s LEFT JOIN nearest n ON n.fid = s.fid
WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
GROUP BY 1, 2
""")

INCIDENTS_WITHIN_RADIUS_DUCKDB_SQL = with_typed_tables(f"""
SELECT s.fid, s.division,
       count(i.incident_id) FILTER (WHERE {_ASSIGNED_KM} <= 1.0) AS incident_count
FROM typed_stations s LEFT JOIN typed_incidents i ON {_LOCATED_I}
WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
GROUP BY 1, 2
""")

WEAPON_TYPE_BY_DIVISION_DUCKDB_SQL = with_typed_tables("""
SELECT division, count(*) AS report_count,
       count(*) FILTER (WHERE starts_with(weapon_code, '1')) AS firearm_count,
       count(*) FILTER (WHERE weapon_code IS NOT NULL AND NOT starts_with(weapon_code, '1')) AS other_weapon_count,
       count(*) FILTER (WHERE weapon_code IS NULL) AS unarmed_count,
       count(*) FILTER (WHERE starts_with(weapon_code, '1')) / count(*) AS firearm_share
FROM nearest GROUP BY 1
""")

STATION_LOAD_BY_HOUR_DUCKDB_SQL = with_typed_tables("""
SELECT fid, division,
       CASE WHEN time_hhmm >= 0 AND time_hhmm < 2400 THEN time_hhmm // 100 END AS hour,
       count(*) AS report_count
FROM nearest GROUP BY 1, 2, 3
""")

STATION_COVERAGE_GAPS_DUCKDB_SQL = with_typed_tables("""
SELECT CAST(floor(CAST(lat AS DECIMAL(20, 10)) * 100) AS INTEGER) AS cell_lat,
       CAST(floor(CAST(lon AS DECIMAL(20, 10)) * 100) AS INTEGER) AS cell_lon,
       count(*) AS incident_count, avg(distance_km) AS mean_nearest_km, max(distance_km) AS max_nearest_km
FROM nearest GROUP BY 1, 2 HAVING avg(distance_km) > 3.0
""")
