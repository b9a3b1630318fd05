"""Forecasts, level shifts, station sites, hot spots, misspelt addresses and the fact table, on made-up reports."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from beatlens import jobs
from beatlens.functions.udfs import default_haversine
from beatlens.plans import addresses, facts, hotspots, planning, sites
from beatlens.sources.exports import type_reports
from tests.builders import raw_export, report, stations


def dated(spark, rows):
    return spark.createDataFrame(rows, "area_id int, occurred_on date")


def plain_levels(counts: list[int]) -> tuple:
    n = len(counts)
    penalty = 3 * math.log(n) * np.mean(np.diff(counts) ** 2) / 2
    options = []
    for k in range(n // 6):
        for cuts in combinations(range(6, n - 5), k):
            starts = [0, *cuts]
            parts = [counts[a:b] for a, b in zip(starts, [*cuts, n])]
            if all(len(part) >= 6 for part in parts):
                options.append((round(sum(len(p) * np.var(p) for p in parts) + penalty * len(parts), 6), len(parts), starts))
    return min(options)[2]


@pytest.mark.parametrize("listed", [[(1, "A", 1, 34.0, -118.0), (2, "B", 2, None, 1.0)], []])
def test_sites_equal_those_of_trying_every_cell(spark, listed):
    rng, km = random.Random(5), default_haversine()
    points = [(rng.randint(3380, 3440) / 100 + 0.003, rng.randint(-11840, -11790) / 100) for _ in range(90)] * 2 + [(34.004, 150.0), (0.0, 5.0)]
    found = sites.new_station_sites(spark.createDataFrame(points, "lat double, lon double"), stations(spark, listed), k=4).collect()
    known = [p for p in points if p[0]]
    cells = {(math.floor(round(lat * 100, 6)), math.floor(round(lon * 100, 6))) for lat, lon in known}
    nearest = [min([km(*p, s[3], s[4]) for s in listed if s[3]], default=math.inf) for p in known]
    for row in found:
        options = []
        for cell in cells:
            distances = [km(*p, (cell[0] + 0.5) / 100, (cell[1] + 0.5) / 100) for p in known]
            options.append((round(sum(map(min, nearest, distances)) / len(known), 9), *cell, distances))
        mean, *cell, distances = min(options)
        assert [row.cell_lat, row.cell_lon] == cell and row.mean_km == pytest.approx(mean)
        assert row.incidents_gained == sum(d < n for d, n in zip(distances, nearest))
        nearest = list(map(min, nearest, distances))
        cells.remove(tuple(cell))
    assert [r.step for r in found] == [1, 2, 3, 4]


def test_chances_equal_sums_of_all_terms():
    cases = [(1, 1, 1.0), (1, 9, 0.2), (9, 9, 0.2), (5, 9, 0.5), (40, 90, 0.07), (3, 200, 0.05), (2000, 2000, 0.01), (7, 7, 1.0)]
    exact = [sum(math.comb(n, k) * q**k * (1 - q) ** (n - k) for k in range(x, n + 1)) if n < 1000 else 0.0 for x, n, q in cases]
    assert hotspots.chance_of_at_least(*map(np.array, zip(*cases))) == pytest.approx(exact, rel=1e-9)


def test_planted_hotspots_are_found_and_even_data_has_none(spark):
    rng = random.Random(2)
    rows = [(f"r{k}", dt.date(2020 + k % 24 // 12, k % 12 + 1, 1 + k % 28), 34 + rng.randrange(12) / 100, -118 - rng.randrange(12) / 100) for k in range(4000)]
    planted = [(f"p{k}", dt.date(2021, 6, 9), 34.055, -118.055) for k in range(40)]
    frame = lambda rows: spark.createDataFrame(rows, "incident_id string, occurred_on date, lat double, lon double")
    assert not any(r.is_hotspot for r in hotspots.emerging_hotspots(frame(rows + rows[:500])).collect())
    found = [r for r in hotspots.emerging_hotspots(frame(rows + planted)).collect() if r.is_hotspot]
    assert {r.month for r in found} == {dt.date(2021, 6, 1)} and (3405, -11806) in {(r.cell_lat, r.cell_lon) for r in found}


def test_hotspots_read_reports_once_and_keep_to_known_places_and_days(spark, tmp_path):
    # Made-up reports: without a number, repeated, and without a day or a place that lies in a cell.
    june, july = dt.date(2021, 6, 9), dt.date(2021, 7, 1)
    rows = [(None, june, 34.055, -118.055)] * 2 + [("", june, 34.055, -118.055), ("a", june, 34.055, -118.055), ("a", june, 34.065, -118.055)]
    rows += [("a", july, 34.055, -118.055)] * 2 + [("b", None, 34.055, -118.055), ("b", june, 0.0, -118.055), ("b", june, None, -118.055), ("b", june, 1e11, 5.0)]
    spark.createDataFrame(rows, "incident_id string, occurred_on date, lat double, lon double").write.parquet(f"{tmp_path}/reports")
    # The chance of any month is at most 1, so the level tells how many cells and months were looked at.
    for level, unlikely in ((3.0, False), (3.001, True)):
        found = hotspots.emerging_hotspots(spark.read.parquet(f"{tmp_path}/reports"), level)
        got = {(r.cell_lat, r.cell_lon, r.month.month): (r.observed, round(r.expected, 9), r.p_value, r.is_hotspot) for r in found.collect()}
        assert got == {(3405, -11806, 6): (4, 4.0, 1.0, unlikely), (3406, -11806, 6): (4, 4.0, 1.0, unlikely), (3405, -11806, 7): (1, 1.0, pytest.approx(1 - 0.8**5), True)}
        assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("FileScan") == 1


def one_slip(a: str, b: str) -> bool:
    if len(a) == len(b):
        apart = [k for k in range(len(a)) if a[k] != b[k]]
        return len(apart) == 1 or len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_misspelt_addresses_equal_a_comparison_of_all_pairs(spark):
    rng, rows = random.Random(9), [(None, "ab"), (1, None), (1, " ")]
    for _ in range(900):
        text = "".join(rng.choice("abñ 1") for _ in range(rng.randint(1, 5)))
        rows.append((rng.choice([1, 2]), rng.choice([text, f" {text.upper()}\t"])))
    counts = Counter((area, " ".join((text or "").lower().split())) for area, text in rows if area and text and text.strip())
    digits = lambda text: [c for c in text if c.isdigit()]
    expected = set()
    for (area, text), n in counts.items():
        near = [(-m, other) for (where, other), m in counts.items() if where == area and m > n and digits(text) == digits(other) and one_slip(text, other)]
        if near:
            expected.add((area, text, n, min(near)[1], -min(near)[0]))
    found = addresses.misspelt_addresses(spark.createDataFrame(rows, "area_id int, location string")).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected) > 20


def test_no_dated_report_gives_no_workload(spark):
    staffing = spark.createDataFrame([("A", dt.date(2020, 1, 1), 5), ("A", dt.date(2021, 1, 1), 6)], "division string, from_date date, officers long")
    assert planning.officer_workload(dated(spark, [(1, None)]), stations(spark, [(1, "A", 1, 0.0, 0.0)]), staffing).collect() == []


def test_fact_table_keeps_each_clean_row_once(spark, odd_dir, tmp_path):
    exports = jobs.read_exports(spark, odd_dir)
    bad = Counter((r.export, r.incident_id) for r in jobs.quarantine_bad_rows_job(spark, odd_dir).collect())
    facts = jobs.incident_fact_table_job(spark, odd_dir)
    for export, raw in exports.items():
        clean = raw.dropDuplicates()
        rejected = jobs.audits.split_bad_rows(clean, export)[0].count()
        assert facts.where(facts.export == export).count() == clean.count() - rejected and (rejected > 0) == any(e == export for e, _ in bad)
    zips = defaultdict(set)
    for r in jobs.load_geocodes(spark, odd_dir).collect():
        zips[r.lat, r.lon].add(r.zip)
    assert all(r.zips == sorted(zips.get((r.lat, r.lon), set()) - {None}) for r in facts.collect())
    nearest = {(r.incident_id, r.division, r.distance_km) for r in jobs.nearest_station_per_incident_job(spark, odd_dir).collect()}
    assert {(r.incident_id, r.nearest_division, r.nearest_km) for r in facts.collect() if r.nearest_km is not None} <= nearest
    for table in ("crimes_hist", "crimes_recent", "station_sites", "revgeo_points"):
        spark.read.parquet(f"{odd_dir}/{table}.parquet").write.option("header", "true").option("emptyValue", "").csv(f"{tmp_path}/{table}.csv")
    ordered = lambda rows: sorted(map(repr, rows.collect()))
    assert ordered(jobs.incident_fact_table_job(spark, odd_dir)) == ordered(facts)
    assert jobs.incident_fact_table_job(spark, str(tmp_path), fmt="csv").count() > 0


def test_facts_measure_stations_once_for_each_place(spark, monkeypatch):
    measured = []
    nearest = facts.with_nearest_station
    monkeypatch.setattr(facts, "with_nearest_station", lambda rows, *rest: measured.append(rows.count()) or nearest(rows, *rest))
    raw = raw_export(spark, [report(f"{k}", lat=lat, lon="-118.2", area="1") for k, lat in enumerate(["34.1", "34.1", "34.1", "34.2", None, "0"])])
    geocodes = spark.createDataFrame([(34.1, -118.2, "90012"), (34.1, -118.2, "90011")], "lat double, lon double, zip string")
    found = facts.incident_facts(type_reports(raw, "hist", "crm_cd_desc"), stations(spark, [(1, "A", 1, 34.1, -118.2), (2, "B", 2, 34.2, -118.2)]), geocodes)
    got = {r.incident_id: (r.assigned_division, r.nearest_division, r.zips) for r in found.collect()}
    near = ("A", "A", ["90011", "90012"])
    assert got == {"0": near, "1": near, "2": near, "3": ("A", "B", []), "4": ("A", None, []), "5": ("A", None, [])} and measured == [3]
