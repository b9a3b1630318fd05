"""The analysis-ready crime table: clean, labelled rows with their stations and ZIP codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlens.functions.geo import is_located
from beatlens.functions.labels import day_part, descent_label
from beatlens.operators.stations import with_nearest_station


def incident_facts(incidents: DataFrame, stations: DataFrame, geocodes: DataFrame) -> DataFrame:
    """One row per row of ``incidents`` (typed, with ``crm_cd_desc``): lookups never drop or multiply rows.

    Each lookup table is first brought to one row per key: the station with the lowest fid for a precinct, the sorted list of
    distinct ZIP codes for a place. A missing station is NULL, a place without ZIP codes has an empty list.
    """
    assigned = stations.groupBy(F.col("prec").alias("_area")).agg(F.min(F.struct("fid", "division")).alias("_assigned"))
    zips = geocodes.where("lat is not null and lon is not null and zip is not null").groupBy(F.col("lat").alias("_lat"), F.col("lon").alias("_lon")).agg(
        F.array_sort(F.collect_set("zip")).alias("_zips")
    )
    # Many reports share a place, so stations are measured and ZIP codes looked up once for each.
    places = incidents.where("lat is not null and lon is not null").select(F.col("lat").alias("_lat"), F.col("lon").alias("_lon")).distinct()
    places = with_nearest_station(places, stations, "_lat", "_lon").join(zips, ["_lat", "_lon"], "left")
    joined = incidents.join(assigned, F.col("area_id").cast("bigint") == F.col("_area"), "left").join(
        places, (F.col("lat") == F.col("_lat")) & (F.col("lon") == F.col("_lon")), "left"
    )
    located = lambda name: F.when(is_located(), F.col(f"nearest.{name}"))
    return joined.select(
        "incident_id", "export", "occurred_on", "time_hhmm", day_part("time_hhmm").alias("period"), "area_id",
        F.col("crm_cd_desc").alias("crime_type"), "victim_age", descent_label("descent_code").alias("victim_descent"), "premise", "weapon_code",
        "lat", "lon", F.col("_assigned.division").alias("assigned_division"), located("division").alias("nearest_division"),
        located("distance_km").alias("nearest_km"), F.coalesce("_zips", F.array().cast("array<string>")).alias("zips"),
    )
