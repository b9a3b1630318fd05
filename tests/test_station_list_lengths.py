"""Station lists of any length are matched by the same plan, in batch and in a stream."""

from __future__ import annotations

import math
import random
import tempfile

import pytest

from beatlens.operators.stations import attach_nearest_station, radius_counts
from beatlens.streaming import reports as streams
from tests.builders import raw_export, report, stations


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 6371.0 * 2 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


@pytest.mark.parametrize("n", [1, 21, 60, 300])
def test_nearest_station_for_any_list_length(spark, n):
    rng = random.Random(n)
    sites = [(k, f"D{k}", k, rng.uniform(33, 35), rng.uniform(-119, -117)) for k in range(n)]
    points = [(rng.uniform(33, 35), rng.uniform(-119, -117)) for _ in range(50)]
    frame, listed = spark.createDataFrame(points, "lat double, lon double"), stations(spark, sites)
    best = {p: min((km(p, s[3:]), s[0]) for s in sites) for p in points}
    got = attach_nearest_station(frame, listed).collect()
    assert {(r.lat, r.lon): r.fid for r in got} == {p: fid for p, (_, fid) in best.items()}
    assert all(abs(r.distance_km - best[r.lat, r.lon][0]) < 1e-9 for r in got)
    near = {s[0]: sum(km(p, s[3:]) <= 30 for p in points) for s in sites}
    counted = radius_counts(frame.selectExpr("*", "1 AS n"), listed, 30.0, "n").collect()
    assert {r.fid: r.total for r in counted} == {fid: total for fid, total in near.items() if total}


def test_nearest_station_in_a_stream_with_a_long_list(spark):
    folder = tempfile.mkdtemp(prefix="beatlens-stations-")
    sites = [(k, f"D{k}", k, 33.0 + k / 200, -118.0) for k in range(300)]
    raw_export(spark, [report("1", lat="33.5", lon="-118", weapon_used_cd="101")]).write.parquet(f"{folder}/in/a")
    raw = streams.read_report_stream(spark, f"{folder}/in/*")
    count = lambda batch: streams.nearest_division_counts(batch, stations(spark, sites))
    streams.run_count_log(raw, count, f"{folder}/log", f"{folder}/checkpoint")
    assert [tuple(r) for r in streams.read_count_log(spark, f"{folder}/log", ["division"]).collect()] == [("D100", 1)]
