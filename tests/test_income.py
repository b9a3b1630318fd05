"""Income extremes: eligibility, ties and NULL incomes on hand-built ZIPs (FIXTURES-style case, k = 1)."""

from __future__ import annotations

from beatlens.plans import income
from beatlens.sources.dimensions import type_geocodes, type_zip_income
from beatlens.sources.exports import typed_incidents
from tests.builders import raw_export, report

# Made-up ZIPs, each with one coordinate of its own: (zip, community, income text, 2015 descent codes).
ZIPS = [
    ("90001", "Los Angeles (A)", "$200,000", [None]),
    ("90002", "East Los Angeles", "$150,000", ["W"]),
    ("90003", "Los Angeles (B)", "$100,000", ["X", "X", "-"]),
    ("90004", "Los Angeles (C)", "$100,000", ["K"]),
    ("90005", "Los Angeles (D)", "$9,000", ["O"]),
    ("90006", "Los Angeles (E)", "n/a", ["J"]),
]


def inputs(spark):
    rows, geo, inc, n = [], [], [], 0
    for i, (z, community, money, codes) in enumerate(ZIPS):
        lat, lon = f"34.{i:04d}", "-118.0000"
        geo.append((lat, lon, z))
        inc.append((z, community, money))
        for code in codes:
            n += 1
            rows.append(report(str(n), "06/01/2015 12:00:00 AM", vict_descent=code, lat=lat.rstrip("0"), lon="-118"))
    rows.append(report("99", "06/01/2014 12:00:00 AM", vict_descent="W", lat="34", lon="-118"))
    incidents = typed_incidents({"hist": raw_export(spark, rows)})
    geocodes = type_geocodes(spark.createDataFrame(geo, "lat string, lon string, zipcode string"))
    incomes = type_zip_income(spark.createDataFrame(inc, "zip_code string, community string, est_median_income string"))
    return incidents, geocodes, incomes


def test_top_and_bottom(spark):
    incidents, geocodes, incomes = inputs(spark)
    top = income.descent_by_income(incidents, geocodes, incomes, end="top", k=1).collect()
    bottom = income.descent_by_income(incidents, geocodes, incomes, end="bottom", k=1).collect()
    assert [tuple(r) for r in top] == [("Unknown", 2), ("-", 1)]
    assert [tuple(r) for r in bottom] == [("Other", 1)]


def test_hints_change_plans_not_rows(spark):
    incidents, geocodes, incomes = inputs(spark)
    base = income.descent_income_hinted(incidents, geocodes, incomes, k=1)
    merged = income.descent_income_hinted(
        incidents, geocodes, incomes, k=1, hints={"geocode": "merge", "eligible": "shuffle_hash", "extremes": "broadcast"}
    )
    assert base.collect() == merged.collect()
    plan = base._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan


def test_eligible_zips_need_victims_and_prefix(spark):
    incidents, geocodes, incomes = inputs(spark)
    geo = income.geocode_victims(income.year_victims(incidents), geocodes)
    got = {r.zip for r in income.eligible_zip_incomes(incomes, geo).collect()}
    assert got == {"90003", "90004", "90005"}


def test_repeated_zip_keeps_highest_income(spark):
    incomes = type_zip_income(
        spark.createDataFrame(
            [("90001", "Los Angeles (A)", "$10,000"), ("90001", "Los Angeles (A)", "$20,000")],
            "zip_code string, community string, est_median_income string",
        )
    )
    geo = spark.createDataFrame([("90001",)], "zip string")
    assert income.eligible_zip_incomes(incomes, geo).select("median_income").first()[0] == 20000.0


def test_extreme_zips_overlap_when_few(spark):
    eligible = spark.createDataFrame([("90001", 5.0), ("90002", 7.0)], "zip string, median_income double")
    got = income.income_extreme_zips(eligible, k=3).orderBy("income_end", "income_rank").collect()
    assert [(r.income_end, r.income_rank, r.zip) for r in got] == [
        ("bottom", 1, "90001"), ("bottom", 2, "90002"), ("top", 1, "90002"), ("top", 2, "90001")
    ]


def test_geocode_text_matches_report_coordinates_as_numbers(spark):
    rows = [report("1", "06/01/2015 12:00:00 AM", vict_descent="W", lat="34.05", lon="-118.25")]
    incidents = typed_incidents({"hist": raw_export(spark, rows)})
    geocodes = type_geocodes(
        spark.createDataFrame([("34.0500", "-118.2500", "90001"), ("34.0500", "-118.2500", "90001-1234")],
                              "lat string, lon string, zipcode string")
    )
    got = sorted(r.zip for r in income.reverse_geocoded_victims(incidents, geocodes).collect())
    assert got == ["90001", "90001-1234"]
