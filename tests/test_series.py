"""Series of linked crimes and near repeats against a comparison of all pairs of made-up reports."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pyarrow as pa
import pytest

from beatlens.functions.udfs import default_haversine
from beatlens.operators.nearby import near_pairs
from beatlens.plans import series


@pytest.fixture(scope="module")
def crimes() -> list[tuple]:
    """Reports in a few streets, at the date line and at a pole, with repeats, one crowded place and missing values."""
    rng, rows = random.Random(11), []
    for k in range(420):
        lat, lon = rng.choice([(34.05, -118.24), (34.05, -118.24), (10.0, 179.999), (10.0, -179.999), (89.9999, 20.0), (89.9999, -160.0)])
        if rng.random() < 0.7:
            lat, lon = lat + rng.randint(-60, 60) / 10_000, lon + rng.randint(-60, 60) / 10_000
        day = dt.date(2020, 1, 1) + dt.timedelta(rng.randint(0, 200))
        codes = rng.choice([None, "", " 1 2 ", "2  3", "4", "1 1 4", "5 6"])
        rows.append((f"r{k % 390}", rng.choice(["310", "310", "510", None]), codes, rng.choice([day] * 9 + [None]), rng.choice([lat] * 19 + [0.0]), lon))
    return rows + rows[:30]


@pytest.fixture(scope="module")
def reports(spark, crimes):
    return spark.createDataFrame(crimes, "incident_id string, crm_cd string, mocodes string, occurred_on date, lat double, lon double")


def test_series_equal_those_of_all_pairs(reports, crimes):
    km, links = default_haversine(), set()
    for (i, code, own, day, lat, lon), (j, code2, other, day2, lat2, lon2) in combinations(crimes, 2):
        if i != j and code == code2 and code and day and day2 and lat and lat2 and abs((day - day2).days) <= 30:
            if set((own or "").split()) & set((other or "").split()) and km(lat, lon, lat2, lon2) <= 1:
                links |= {(i, j), (j, i)}
    root = {i: i for i, _ in links}
    for _ in root:
        root = {i: min([root[i], *(root[b] for a, b in links if a == i)]) for i in root}
    expected = {(i, top, list(root.values()).count(top), sum(a == i for a, _ in links)) for i, top in root.items()}
    got = series.linked_crime_series(reports).collect()
    assert set(map(tuple, got)) == expected and len(got) == len(expected) > 50


@pytest.mark.parametrize("at_a_time", [50, 2_000_000])
def test_links_of_a_crowded_cell_are_counted_and_not_listed(monkeypatch, at_a_time):
    monkeypatch.setattr(series, "PAIRS_AT_A_TIME", at_a_time)
    rng = random.Random(8)
    rows = [
        {
            "incident_id": f"r{k % 190}", "crm_cd": rng.choice("ab"), "codes": rng.choice([["1", "2"], ["2", "1", "3"], ["3"], ["4"]]),
            "occurred_on": dt.date(2020, 1, 1) + dt.timedelta(rng.randint(0, 90)), "lat": 34 + rng.randint(0, 300) / 10_000, "lon": -118.0,
            "scattered": k % 190 < 10, "at_home": rng.random() < 0.7,
        }
        for k in range(200)
    ]
    km, links = default_haversine(), set()
    for a in (row for row in rows if row["at_home"]):
        for b in rows:
            alike = a["incident_id"] != b["incident_id"] and a["crm_cd"] == b["crm_cd"] and set(a["codes"]) & set(b["codes"])
            if alike and abs((a["occurred_on"] - b["occurred_on"]).days) <= 30 and km(a["lat"], a["lon"], b["lat"], b["lon"]) <= 1:
                links.add((a["incident_id"], b["incident_id"]))
    lowest = {i: i for link in links for i in link}
    for _ in lowest:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    scattered = {row["incident_id"] for row in rows if row["scattered"]}
    expected = [(i, low, 0 if i in scattered else sum(a == i for a, _ in links), None) for i, low in lowest.items()]
    expected += [(a, lowest[a], 0, b) for a, b in links if a in scattered]
    got = [tuple(row.values()) for row in series._link_cell(pa.Table.from_pylist(rows), 1.0, 30).to_pylist()]
    assert sorted(got, key=str) == sorted(expected, key=str) and len(links) > 5 * len(lowest)


def test_near_pairs_equal_all_pairs(reports, crimes):
    km, expected = default_haversine(), set()
    for (i, code, _, day, lat, lon), (j, code2, _, day2, lat2, lon2) in combinations(crimes, 2):
        if i != j and code and code == code2 and day and day2 and abs((day - day2).days) <= 30 and km(lat, lon, lat2, lon2) <= 1:
            expected.add((min(i, j), max(i, j)))
    pairs = near_pairs(reports, ["incident_id"], 1.0, 30, on=["crm_cd"])
    assert set(map(tuple, pairs.select("a_incident_id", "b_incident_id").collect())) == expected


def test_near_repeats_equal_all_pairs(reports, crimes):
    km = default_haversine()
    distinct = {(i, day, lat, lon) for i, code, _, day, lat, lon in crimes if code == "310" and day and lat}
    pairs = [(1000 * km(*a[2:], *b[2:]), abs((a[1] - b[1]).days)) for a, b in combinations(sorted(distinct), 2)]
    got = {(r.max_metres, r.max_days): r for r in series.near_repeats(reports).collect()}
    assert len(got) == 9
    for low, metres in ((-1, 100), (100, 200), (200, 400)):
        for first, days in ((0, 7), (8, 14), (15, 28)):
            near, soon = [low < m <= metres for m, _ in pairs], [first <= d <= days for _, d in pairs]
            both, expected = sum(map(all, zip(near, soon))), sum(near) * sum(soon) / len(pairs)
            row = got[metres, days]
            assert row.pair_count == both and row.expected_pairs == pytest.approx(expected) and row.ratio == pytest.approx(both / expected)


def test_no_crimes_give_nine_rows_and_no_series(reports):
    rows = series.near_repeats(reports.limit(0)).collect()
    assert len(rows) == 9 and all((r.pair_count, r.expected_pairs, r.ratio) == (0, None, None) for r in rows)
    assert series.linked_crime_series(reports.limit(0)).collect() == []


def test_crowded_cells_are_counted_block_by_block(monkeypatch):
    rng = random.Random(4)
    places = [(34.05 + rng.randint(0, 40) / 10_000, -118.24 + rng.randint(0, 40) / 10_000) for _ in range(60)]
    rows = sorted({(*place, dt.date(2020, 1, 1) + dt.timedelta(rng.randint(0, 90))) for place in places for _ in range(8)})
    columns = {"lat": [r[0] for r in rows], "lon": [r[1] for r in rows], "occurred_on": [r[2] for r in rows]}
    cell = pa.table(columns | {"n": [rng.randint(1, 3) for _ in rows], "at_home": [rng.random() < 0.5 for _ in rows]})
    km, expected = default_haversine(), dict.fromkeys([(m, d) for d in (7, 14, 28) for m in (100, 200, 400)], 0)
    for a in (row for row in cell.to_pylist() if row["at_home"]):
        for b in cell.to_pylist():
            metres, days = 1000 * km(a["lat"], a["lon"], b["lat"], b["lon"]), abs((a["occurred_on"] - b["occurred_on"]).days)
            if metres <= 400 and days <= 28:
                expected[min(m for m in (100, 200, 400) if metres <= m), min(d for d in (7, 14, 28) if days <= d)] += a["n"] * b["n"]
    for block in (7, 1000):
        monkeypatch.setattr(series, "PLACE_BLOCK", block)
        assert {(r["max_metres"], r["max_days"]): r["times"] for r in series._count_near_repeats(cell).to_pylist()} == expected
