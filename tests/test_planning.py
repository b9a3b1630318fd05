"""Officer workload and recovered places: hand-worked rows, and a plain Python version over the small tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from beatlens import jobs
from beatlens.plans import planning
from tests.builders import stations


def test_officer_workload_by_hand(spark):
    day = lambda d, m=12, y=2014: dt.date(y, m, d)
    incidents = spark.createDataFrame(
        [(1, day(30)), (1, day(31)), (1, day(31)), (1, day(1, 1, 2015)), (2, day(2, 1, 2015)), (None, day(31)), (1, None)],
        "area_id int, occurred_on date",
    )
    staffing = spark.createDataFrame(
        [("A", day(1), 9), ("A", day(31), 4), ("A", day(31), 5), ("A", day(31), 5), ("A", day(1, 1, 2015), None),
         ("A", day(2, 1, 2015), 0), ("B", day(2, 1, 2015), 3)],
        "division string, from_date date, officers long",
    )
    listed = stations(spark, [(1, "A", 1, 0.0, 0.0), (2, "A", 1, 0.0, 0.0), (3, "B", 2, 0.0, 0.0)])
    got = sorted(tuple(r) for r in planning.officer_workload(incidents, listed, staffing).collect())
    assert got == [("A", 2014, 14, 3, 3000 / 14), ("A", 2015, 0, 0, None), ("B", 2015, 3, 1, 1000 / 3)]


def test_recovered_locations_by_hand(spark):
    rows = [
        ("a", 0.0, 0.0, 1, " 5  CAÑON st"), ("b", 2.0, 1.0, 1, "5 cañon ST "), ("c", 1.0, 9.0, 1, "5 CAÑON ST"), ("d", 1.0, 0.0, 1, "5 CANON ST"),
        ("e", None, 3.0, 2, "5 CAÑON ST"), ("f", 0.0, 1.0, 1, " "), ("g", 4.0, 4.0, 1, " "), ("h", None, None, None, "5 CAÑON ST"),
    ]
    frame = spark.createDataFrame(rows, "incident_id string, lat double, lon double, area_id int, location string")
    got = {r.incident_id: tuple(r)[1:] for r in planning.recovered_locations(frame).collect()}
    assert got == {"a": (1.0, 9.0, 2), "d": (None, None, 0), "e": (None, None, 0), "f": (None, None, 0), "h": (None, None, 0)}


def test_recovered_locations_over_the_exports(spark, sf001):
    found, known, unknown = jobs.recovered_locations_job(spark, sf001).collect(), defaultdict(Counter), []
    for export, raw in jobs.read_exports(spark, sf001).items():
        typed = jobs.type_reports(raw, export, "location")
        for r in typed.select("incident_id", "lat", "lon", "area_id", "location").collect():
            key = (" ".join((r.location or "").split()).lower(), r.area_id)
            if r.lat and r.lon:
                known[key][r.lat, r.lon] += 1
            else:
                unknown.append((r.incident_id, key))
    expected = Counter()
    for incident, key in unknown:
        counts = known[key] if key[0] and key[1] is not None else {}
        place = min(counts, key=lambda p: (-counts[p], p)) if counts else (None, None)
        expected[incident, *place, sum(counts.values())] += 1
    assert Counter(map(tuple, found)) == expected and unknown
