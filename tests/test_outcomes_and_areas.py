"""Arrest chances, balanced station areas and patterns of circumstances, on made-up reports, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from beatlens.plans import balance, circumstances, outcomes
from tests.builders import stations

CASES = "incident_id string, export string, reported_on date, crm_cd string, weapon_code string, premise string, area_id int, status string"
PLACES = "lat double, lon double"
CIRCUMSTANCES = "crm_cd_desc string, premise string, weapon_desc string, vict_sex string, time_hhmm int, mocodes string"


def cases(rng: random.Random, arrested) -> list[tuple]:
    rows = []
    for k in range(2600):
        code, year = f"{rng.randrange(40)}", 2018 if k < 1000 else 2019
        status = "IC" if k >= 2000 else rng.choice(["AA", "JA"]) if arrested(code) else rng.choice(["AO", "CC", "ic"])
        rows.append((f"{k}", "hist", dt.date(year, 1 + k % 12, 1), code, rng.choice([None, "1", "2"]), rng.choice("ABCDEFGH"), rng.randrange(21), status))
    return rows


def errors(found, rows) -> tuple[float, float]:
    """The mean squared error of the test rows, and that of the earlier rows' share of arrests."""
    earlier = [r[7] in ("AA", "JA") for r in rows if r[7] != "IC" and r[2].year == 2018]
    share = sum(earlier) / len(earlier)
    test = [r for r in found if r.part == "test"]
    assert len(test) == 1000
    return np.mean([(r.probability - r.arrested) ** 2 for r in test]), np.mean([(share - r.arrested) ** 2 for r in test])


@pytest.mark.parametrize("seed", [1, 2])
def test_chances_hold_on_later_cases(spark, seed):
    rng = random.Random(seed)
    telling = cases(rng, lambda code: int(code) % 3 == 0)
    ours, plain = errors(outcomes.arrest_likelihood(spark.createDataFrame(telling, CASES)).collect(), telling)
    assert ours < 0.1 * plain
    # By chance alone, and with every row twice.
    even = [row for row in cases(rng, lambda code: rng.random() < 0.4)]
    found = outcomes.arrest_likelihood(spark.createDataFrame(even + even, CASES)).dropDuplicates(["incident_id"]).collect()
    ours, plain = errors(found, even)
    assert ours < 0.001 + 1.05 * plain


def test_later_outcomes_leave_the_trial_as_it_is(spark):
    rows = cases(random.Random(3), lambda code: code < "2") + [("x", "hist", None, None, None, None, None, "IC"), ("y", "hist", None, None, None, None, None, None)]
    changed = [r[:7] + ("AA",) if r[7] not in ("IC", None) and r[2].year == 2019 else r for r in rows]
    first, second = (outcomes.arrest_likelihood(spark.createDataFrame(r, CASES)).collect() for r in (rows, changed))
    chances = lambda found, part: {r.incident_id: r.probability for r in found if r.part == part}
    assert chances(first, "test") == chances(second, "test")
    opened = chances(first, "open")
    assert len(opened) == 601 and opened != chances(second, "open") and all(0 <= p <= 1 for p in opened.values())
    assert all(r.arrested is None for r in first if r.part == "open")


def test_no_chances_without_closed_cases(spark):
    rows = [("1", "hist", dt.date(2020, 1, 1), "1", None, None, 1, "IC"), ("2", "hist", dt.date(2020, 1, 1), "1", None, None, 1, "AA")]
    found = {r.part: r.probability for r in outcomes.arrest_likelihood(spark.createDataFrame(rows, CASES)).collect()}
    assert found["test"] is None and found["open"] > 0.5
    assert outcomes.arrest_likelihood(spark.createDataFrame([], CASES)).collect() == []


@pytest.mark.parametrize("seed", range(12))
def test_sharing_is_the_best_of_all(seed):
    rng = np.random.default_rng(seed)
    km, counts = rng.integers(0, 6, (4, 3)) + rng.random((4, 3)).round(1), rng.integers(1, 3, 4)
    limit = -(-int(counts.sum()) // 3) + seed % 2
    given = balance.share_out(km, counts, limit)
    assert (given >= 0).all() and (given.sum(1) == counts).all() and given.sum(0).max() <= limit
    single = np.repeat(np.arange(4), counts)
    best = min(km[single, list(to)].sum() for to in product(range(3), repeat=len(single)) if max(Counter(to).values()) <= limit)
    assert (given * km).sum() == pytest.approx(best)


@pytest.mark.parametrize("blocks", [10_000, 12])
def test_station_areas_hold_every_incident_and_keep_the_limit(spark, monkeypatch, blocks):
    monkeypatch.setattr(balance, "MOST_BLOCKS", blocks)
    rng = random.Random(4)
    places = [(round(34 + rng.random() ** 3 / 5, 4), round(-118 - rng.random() / 9, 4)) for _ in range(900)] + [(34.0011, -118.0011)] * 500
    posts = stations(spark, [(1, "A", 1, 34.0, -118.0), (2, "B", 2, 34.1, -118.1), (3, "C", 3, 34.2, -118.0), (4, "D", 4, None, None)])
    incidents = spark.createDataFrame(places + [(0.0, 0.0), (None, -118.0)], PLACES)
    found = balance.balanced_station_areas(incidents, posts).collect()
    cells, loads = Counter(), Counter()
    for r in found:
        assert r.incident_count > 0 and r.distance_km >= 0
        cells[r.cell_lat, r.cell_lon] += r.incident_count
        loads[r.fid] += r.incident_count
    whole = lambda value: int(np.floor(round(value * 100, 6)))
    assert cells == Counter((whole(lat), whole(lon)) for lat, lon in places)
    assert set(loads) == {1, 2, 3} and max(loads.values()) <= 514
    assert balance.balanced_station_areas(incidents, posts.where("fid = 4")).collect() == []
    assert balance.balanced_station_areas(incidents.limit(0), posts).collect() == []


def test_patterns_equal_counting_every_set(spark):
    rng = random.Random(5)
    pick = lambda *values: rng.choice([None, *values])
    rows = [(pick("x", "X", "y "), pick("x", "bank"), pick("gun"), pick("F", "M"), pick(600, 1300), pick("", "0344 1822  0344", "1822")) for _ in range(700)]
    sets, single = Counter(), Counter()
    for crime, premise, weapon, sex, time, codes in rows:
        period = time and ("Morning" if time == 600 else "Afternoon")
        named = {"crime": crime, "premise": premise, "weapon": weapon, "victim": sex, "period": period}
        held = sorted({f"{name}={value}" for name, value in named.items() if value} | {f"mo={code}" for code in (codes or "").split()})
        single.update(held)
        sets.update(s for size in range(2, len(held) + 1) for s in combinations(held, size))
    found = circumstances.circumstance_patterns(spark.createDataFrame(rows, CIRCUMSTANCES), 0.05, 20).collect()
    assert {tuple(r.circumstances): r.incident_count for r in found} == {s: n for s, n in sets.items() if n >= 35}
    for r in found:
        assert r.lift == pytest.approx(r.incident_count / 700 / np.prod([single[item] / 700 for item in r.circumstances]))
    assert circumstances.circumstance_patterns(spark.createDataFrame(rows[:15], CIRCUMSTANCES)).collect() == []
    assert circumstances.circumstance_patterns(spark.createDataFrame([], CIRCUMSTANCES)).collect() == []


def test_patterns_are_grown_once_and_leave_nothing_held(spark):
    # Made-up rows: repeated, without any circumstance, and with empty texts.
    rows = [("x", "bank", None, "F", None, None)] * 25 + [(None,) * 6] * 5 + [("", "", None, None, None, "")] * 20
    held = spark.sparkContext._jsc.getPersistentRDDs().size()
    found = circumstances.circumstance_patterns(spark.createDataFrame(rows, CIRCUMSTANCES))
    # What is returned reads the written sets, so that using it twice doesn't grow them twice.
    assert found.inputFiles() and spark.sparkContext._jsc.getPersistentRDDs().size() == held
    pairs = {("crime=x", "premise=bank"), ("crime=x", "victim=F"), ("premise=bank", "victim=F"), ("crime=x", "premise=bank", "victim=F")}
    assert {tuple(r.circumstances): r.incident_count for r in found.collect()} == dict.fromkeys(pairs, 25) | {("crime=", "premise="): 20}


def test_patterns_grow_from_numbers_of_frequent_circumstances(spark):
    held = spark.createDataFrame([(["b", "x", "a"],), ([],), (["x"],), (["a"],)], "items array<string>").coalesce(1)
    assert [r["items"] for r in circumstances._numbered(held, ["a", "b"]).collect()] == [[1, 0], [], [], [0]]
    assert [r["items"] for r in circumstances._numbered(held, []).collect()] == [[]] * 4
