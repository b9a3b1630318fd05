"""Matching incidents to police stations.

* ``attach_assigned_station``: equi-join of a report's area to the station
  precinct. Spark picks the join strategy from table statistics (the station
  list is a few kilobytes, so it is broadcast; a large list would sort-merge,
  with adaptive skew splitting for hot areas).
* ``attach_nearest_station``, ``explode_station_distances`` and
  ``stations_within_radius`` keep the incident side where it is: the located
  stations become one row that holds them as an array, which each task
  searches. The same plan serves lists of any length, in batch and in streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlens.functions.geo import central_angle_km, half_chord, haversine_km

# Covers rounding: stations whose distances come out equal differ by far less in their half chords.
ROUNDING = 1e-12


def located_stations(stations: DataFrame) -> DataFrame:
    """Stations with both coordinates; stations without them can never be nearest."""
    return stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def attach_assigned_station(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Each incident row joined to every station whose prec equals its area_id, with ``distance_km``.

    Adds fid, division, station_lat, station_lon and distance_km; rows with NULL
    area_id or without such a station drop out.
    """
    s = stations.select(
        F.col("prec").alias("_prec"),
        "fid",
        "division",
        F.col("lat").alias("station_lat"),
        F.col("lon").alias("station_lon"),
    )
    joined = incidents.join(s, incidents["area_id"].cast("bigint") == s["_prec"], "inner").drop("_prec")
    return joined.withColumn(
        "distance_km", haversine_km("lat", "lon", "station_lat", "station_lon")
    )


def _station_array(stations: DataFrame) -> DataFrame:
    """The located stations as one row holding an array of (fid, division, lat, lon) structs."""
    return located_stations(stations).agg(
        F.collect_list(F.struct("fid", "division", "lat", "lon")).alias("_stations")
    )


def _with_stations(points: DataFrame, stations: DataFrame, lat: str, lon: str) -> DataFrame:
    """Points with both coordinates, each beside the array of located stations (``_stations``)."""
    return points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).join(_station_array(stations), how="inner")


def with_nearest_station(
    rows: DataFrame, stations: DataFrame, lat: str = "lat", lon: str = "lon", drop_unmatched: bool = False
) -> DataFrame:
    """Every row with ``nearest``, a struct of its nearest station's distance_km, fid and division.

    Least distance wins, equal distances go to the lowest fid, stations without coordinates are ignored. NULL for a row
    without coordinates, and for all where no station has any, unless ``drop_unmatched`` leaves those out. Every station's half
    chord is taken once for each row, and the distance only where that is the least.
    """
    phi, lam = F.radians("lat"), F.radians("lon")
    listed = located_stations(stations).select(F.struct("fid", "division", phi.alias("phi"), lam.alias("lam"), F.cos(phi).alias("cos")).alias("_s"))
    listed = listed.agg(F.collect_list("_s").alias("_stations"))
    # Where no station has coordinates, a filter drops the rows before they are measured.
    listed = listed.where(F.size("_stations") > 0) if drop_unmatched else listed
    # Taken ahead of the join, radians and cosines can't be moved into the search, which would take them for every station.
    placed = rows.withColumns({"_phi": F.radians(lat), "_lam": F.radians(lon), "_cos": F.cos(F.radians(lat))}).join(listed, how="inner")
    between = lambda measure, s: measure(F.col("_phi"), F.col("_lam"), F.col("_cos"), s["phi"], s["lam"], s["cos"])
    chords = F.when(F.col(lat).isNotNull() & F.col(lon).isNotNull(), F.transform("_stations", lambda s: between(half_chord, s)))
    placed = placed.withColumn("_chords", chords).withColumn("_reach", F.array_min("_chords") * (1 + ROUNDING))
    candidates = F.filter("_stations", lambda s, k: F.get("_chords", k) <= F.col("_reach"))
    distance = lambda s: F.struct(between(central_angle_km, s).alias("distance_km"), s["fid"].alias("fid"), s["division"].alias("division"))
    nearest = F.when(F.col("_reach").isNotNull(), F.array_min(F.transform(candidates, distance)))
    return placed.select(*rows.columns, nearest.alias("nearest"))


def attach_nearest_station(incidents: DataFrame, stations: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Each incident row with its nearest station: fid, division and distance_km.

    The area plays no part. Incidents without coordinates get no match (no row). With no located station, no rows come out.
    """
    located = incidents.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    matched = with_nearest_station(located, stations, lat, lon, drop_unmatched=True)
    return matched.select(*incidents.columns, "nearest.fid", "nearest.division", "nearest.distance_km")


def explode_station_distances(incidents: DataFrame, stations: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """One row per incident row and located station, with the station's fid, division and distance_km."""
    pairs = _with_stations(incidents, stations, lat, lon).select(*incidents.columns, F.explode("_stations").alias("_s"))
    km = haversine_km(F.col(lat), F.col(lon), F.col("_s.lat"), F.col("_s.lon"), nullable=False)
    return pairs.select(*incidents.columns, "_s.fid", "_s.division", km.alias("distance_km"))


def stations_within_radius(
    points: DataFrame, stations: DataFrame, radius_km: float, lat: str = "lat", lon: str = "lon"
) -> DataFrame:
    """One row per point and located station no farther than ``radius_km``: the point's columns plus fid."""
    near = explode_station_distances(points, stations, lat, lon).where(F.col("distance_km") <= radius_km)
    return near.select(*points.columns, "fid")


def radius_counts(
    points: DataFrame, stations: DataFrame, radius_km: float, weight: str, lat: str = "lat", lon: str = "lon"
) -> DataFrame:
    """Per located station: the summed ``weight`` of points no farther than ``radius_km`` (stations with none absent)."""
    return stations_within_radius(points, stations, radius_km, lat, lon).groupBy("fid").agg(F.sum(weight).alias("total"))
