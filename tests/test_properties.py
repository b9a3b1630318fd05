"""Properties over generated rows: partitioning never changes results, counts add up, distance is a metric."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from beatlens.functions import haversine_km, parse_integer
from beatlens.plans import calendar, dayparts, distances
from beatlens.sources.exports import typed_incidents
from tests.builders import raw_export, report, stations

SLOW = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Generated report rows: dates, times (including junk text), premises and coordinates, all made up.
row = st.fixed_dictionaries({
    "date_occ": st.one_of(st.none(), st.dates().map(lambda d: d.strftime("%m/%d/%Y") + " 12:00:00 AM"), st.just("bad")),
    "time_occ": st.one_of(st.none(), st.integers(-50, 2500).map(str), st.just("12:30")),
    "premis_desc": st.sampled_from(["STREET", "Street", "STREET ", "SIDEWALK", None]),
    "weapon_used_cd": st.sampled_from(["102", "400", "0102", None]),
    "area": st.sampled_from(["1", "2", "07", None]),
    "lat": st.sampled_from(["34", "34.5", "0", None]),
    "lon": st.sampled_from(["-118", "-118.25", "0", None]),
})


def incidents_from(spark, rows):
    return typed_incidents({"hist": raw_export(spark, [report(str(i), **r) for i, r in enumerate(rows)])})


@SLOW
@given(st.lists(row, min_size=1, max_size=30))
def test_repartitioning_changes_nothing(spark, rows):
    incidents = incidents_from(spark, rows)
    again = incidents.repartition(5)
    assert calendar.top_months(incidents).collect() == calendar.top_months(again).collect()
    assert dayparts.street_day_parts(incidents).collect() == dayparts.street_day_parts(again).collect()


@SLOW
@given(st.lists(row, min_size=1, max_size=30))
def test_day_part_counts_add_up(spark, rows):
    incidents = incidents_from(spark, rows)
    total = sum(r.incident_count for r in dayparts.street_day_parts(incidents).collect())
    assert total == sum(1 for r in rows if r["premis_desc"] == "STREET")


@SLOW
@given(st.lists(row, min_size=1, max_size=30))
def test_nearest_never_farther_than_assigned(spark, rows):
    incidents = incidents_from(spark, rows)
    s = stations(spark, [(1, "ALPHA", 1, 34.0, -118.0), (2, "BRAVO", 2, 35.0, -118.0), (7, "GOLF", 7, 34.4, -118.3)])
    comparison = distances.assigned_vs_nearest_by_division(incidents, s).collect()
    assert all(r.mean_nearest_km <= r.mean_assigned_km + 1e-9 for r in comparison)
    located = sum(1 for r in rows if r["lat"] not in (None, "0") and r["lon"] not in (None, "0"))
    assert distances.nearest_station_per_incident(incidents, s).count() == located


coordinate = st.tuples(st.floats(-89.9, 89.9), st.floats(-179.9, 179.9))


@SLOW
@given(st.lists(st.tuples(coordinate, coordinate), min_size=1, max_size=20))
def test_distance_is_symmetric_and_zero_to_self(spark, pairs):
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1]) for a, b in pairs], "a double, b double, c double, d double")
    out = df.select(
        haversine_km("a", "b", "c", "d").alias("ab"), haversine_km("c", "d", "a", "b").alias("ba"),
        haversine_km("a", "b", "a", "b").alias("aa"),
    ).collect()
    for r in out:
        assert abs(r.ab - r.ba) <= 1e-9 * max(1.0, r.ab) and r.aa == 0.0 and 0.0 <= r.ab <= 20015.09


@SLOW
@given(st.lists(st.integers(-(2**31), 2**31 - 1), min_size=1, max_size=20), st.integers(0, 3))
def test_integer_text_round_trip(spark, values, zeros):
    texts = [("-" if v < 0 else "") + "0" * zeros + str(abs(v)) for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_integer(F.col("t"))).collect()] == values
