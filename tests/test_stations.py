"""Assigned and nearest stations on hand-built rows (two stations, six reports)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from beatlens.operators.stations import attach_nearest_station, explode_station_distances, with_nearest_station
from beatlens.plans import distances
from beatlens.sources.exports import typed_incidents
from tests.builders import raw_export, report, stations


def two_stations(spark):
    return stations(spark, [(1, "ALPHA", 1, 34.0, -118.0), (2, "BRAVO", 2, 35.0, -118.0)])


def reports(spark):
    rows = [
        report("1", "03/01/2015 12:00:00 AM", area="1", weapon_used_cd="102", lat="34.25", lon="-118"),
        report("1", "03/01/2015 12:00:00 AM", area="1", weapon_used_cd="109", lat="34.75", lon="-118"),
        report("2", "03/01/2016 12:00:00 AM", area="2", weapon_used_cd="400", lat="35", lon="-118"),
        report("3", "03/01/2016 12:00:00 AM", area="9", weapon_used_cd="113", lat="34", lon="-118"),
        report("4", "03/01/2016 12:00:00 AM", area="1", weapon_used_cd="102", lat="0", lon="-118"),
        report("5", "03/01/2016 12:00:00 AM", area="1", weapon_used_cd=None, lat="34", lon="-118"),
    ]
    return typed_incidents({"hist": raw_export(spark, rows)})


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_assigned_by_year(spark):
    got = rows_of(distances.assigned_distance(reports(spark), two_stations(spark), by="year", weapons="firearm"))
    assert got == [(2015, pytest.approx(55.597, abs=1e-9), 2)]


def test_assigned_by_division(spark):
    got = rows_of(distances.assigned_distance(reports(spark), two_stations(spark), by="division", weapons="any"))
    assert got == [("ALPHA", pytest.approx(55.597), 2), ("BRAVO", 0.0, 1)]


def test_nearest_by_year(spark):
    got = rows_of(distances.nearest_distance(reports(spark), two_stations(spark), by="year", weapons="firearm"))
    assert got == [(2015, pytest.approx(27.799), 2), (2016, 0.0, 1)]


def test_nearest_by_division(spark):
    got = rows_of(distances.nearest_distance(reports(spark), two_stations(spark), by="division", weapons="any"))
    assert got == [("ALPHA", pytest.approx(13.899), 2), ("BRAVO", pytest.approx(13.899), 2)]


def test_equal_distances_go_to_lowest_fid_and_null_stations_never_win(spark):
    points = spark.createDataFrame([(10.0, 1.0)], "lat double, lon double")
    s = stations(spark, [(7, "HIGH", 7, 10.0, 2.0), (3, "LOW", 3, 10.0, 0.0), (1, "NOWHERE", 1, None, None)])
    got = attach_nearest_station(points, s).first()
    assert (got.fid, got.division) == (3, "LOW")


def test_no_stations_no_rows(spark):
    points = spark.createDataFrame([(10.0, 1.0)], "lat double, lon double")
    empty = stations(spark, [])
    assert attach_nearest_station(points, empty).count() == 0


def test_nearest_never_farther_than_assigned_and_keeps_rows(spark, sf0001):
    from beatlens import jobs

    incidents, s = jobs._with_stations(spark, sf0001)
    per_row = distances.nearest_station_per_incident(incidents, s)
    located = incidents.where("lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0").count()
    assert per_row.count() == located
    cmp = distances.assigned_vs_nearest_by_division(incidents, s).collect()
    assert all(r.mean_nearest_km <= r.mean_assigned_km + 1e-12 for r in cmp)


def test_nearest_plan_does_not_shuffle_reports(spark, sf0001):
    from beatlens import jobs

    incidents, s = jobs._with_stations(spark, sf0001)
    df = distances.nearest_station_per_incident(incidents, s)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The only exchange is the one that gathers the station list.
    assert plan.count("Exchange SinglePartition") <= 1 and "hashpartitioning" not in plan


def test_distances_are_worked_out_for_the_likeliest_stations_alone(spark):
    points = spark.createDataFrame([(10.0, 1.0)], "lat double, lon double")
    plan = attach_nearest_station(points, two_stations(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "transform(filter(_stations" in plan and plan.count("ATAN2") == 1
    # The search itself takes neither radians nor the least chord for each station anew.
    search = next(line for line in plan.splitlines() if "ATAN2" in line)
    assert "RADIANS" not in search and search.count("array_min") == 1


def test_nearest_station_of_odd_places(spark):
    # Made-up places: poles, the date line, opposite ends of the globe, numbers that are no places, ties and repeats.
    odd = [(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -180.0), (10.0, 1.0), (10.0, 1.0), (-34.0, 62.0), (34.0, -118.0), (1e17, 5.0),
           (400.0, 1e9), (float("inf"), 1.0), (float("nan"), 1.0), (1e-170, 1e-170), (0.0, 0.0)]
    s = [(9, "SAME", 9, 34.0, -118.0), (4, "SAME", 4, 34.0, -118.0), (7, "HIGH", 7, 10.0, 2.0), (3, "LOW", 3, 10.0, 0.0), (1, "NONE", 1, None, 0.0),
         (None, "UNNUMBERED", 2, -10.0, 0.0), (2, "NOWHERE", 2, float("nan"), 0.0)]
    points = spark.createDataFrame([(k, *place) for k, place in enumerate([*odd, (None, 1.0), (1.0, None)])], "id int, lat double, lon double")
    for listed in (s, s[:2], s[:1] + s[-1:], s[-1:]):
        listed = stations(spark, listed)
        pairs = explode_station_distances(points, listed).groupBy("id").agg(F.min(F.struct("distance_km", "fid", "division")).alias("n"))
        least = {r.id: str(tuple(r.n)) for r in pairs.collect()}
        got = {r.id: r.nearest and str(tuple(r.nearest)) for r in with_nearest_station(points, listed).collect()}
        assert got == least | {len(odd): None, len(odd) + 1: None}


def test_radius_counts_include_empty_stations(spark):
    s = stations(spark, [(1, "ALPHA", 1, 34.0, -118.0), (2, "FAR", 2, 40.0, -100.0)])
    got = {r.fid: r.incident_count for r in distances.incidents_within_radius(reports(spark), s, 30.0).collect()}
    assert got == {1: 3, 2: 0}


def test_station_load_by_hour(spark):
    # Made-up reports: same point at different hours, odd times, and one unlocated row.
    rows = [
        report("10", time_occ="0000", lat="34.1", lon="-118"),
        report("11", time_occ="0059", lat="34.1", lon="-118"),
        report("12", time_occ="2359", lat="34.1", lon="-118"),
        report("13", time_occ="1530", lat="34.9", lon="-118"),
        report("14", time_occ="1530", lat="34.1", lon="-118"),
        report("15", time_occ="2400", lat="34.9", lon="-118"),
        report("16", time_occ=None, lat="34.9", lon="-118"),
        report("17", time_occ="-5", lat="34.1", lon="-118"),
        report("18", time_occ="0700", lat="0", lon="-118"),
    ]
    incidents = typed_incidents({"hist": raw_export(spark, rows)})
    got = sorted(rows_of(distances.station_load_by_hour(incidents, two_stations(spark))), key=str)
    # Brute force: ALPHA (34.0) is nearest to 34.1, BRAVO (35.0) to 34.9; hour = HHMM // 100 within 0000-2359.
    expected = [(1, "ALPHA", 0, 2), (1, "ALPHA", 15, 1), (1, "ALPHA", 23, 1), (1, "ALPHA", None, 1),
                (2, "BRAVO", 15, 1), (2, "BRAVO", None, 2)]
    assert got == sorted(expected, key=str)
