"""Results worked out by hand from each analysis's rule, on a few made-up reports with NULLs, ties and repeats."""

from __future__ import annotations

import pytest

from beatlens import jobs
from beatlens.plans import audits, calendar, income
from beatlens.sources.dimensions import type_geocodes, type_zip_income
from beatlens.sources.exports import raw_reports, typed_incidents
from tests.builders import raw_export, report, stations


def day(text: str | None) -> str | None:
    return text and f"{text} 12:00:00 AM"


def made_up_reports() -> list[dict]:
    theft = dict(
        area="1", crm_cd_desc="THEFT", vict_sex="F", mocodes="0200", premis_desc="STREET", lat="0.0", lon="0.0", date_rptd=day("02/03/2015")
    )
    return [
        report("1", day("01/01/2015"), **theft | dict(
            date_rptd=day("01/01/2016"), vict_descent="W", mocodes="0100 0100  0200", lat="34.1", lon="-118.1")),
        report("2", day("02/01/2015"), **theft),
        report("2", day("02/01/2015"), **theft),
        report("3", day("03/01/2015"), date_rptd=None, crm_cd_desc="FRAUD", vict_sex="M", vict_descent="W", premis_desc="street"),
        report("4", None, area="1", crm_cd_desc="FRAUD"),
        report("6", day("04/01/2015"), area="2", crm_cd_desc="ARSON", vict_sex="M", vict_descent="B", mocodes=" ",
               premis_desc="ALLEY", lat="34.2", lon="-118.2"),
    ]


@pytest.fixture(scope="module")
def exports(spark):
    return {"hist": raw_export(spark, made_up_reports()), "recent": raw_export(spark, [])}


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_top_crime_types_share_ranks_without_gaps(exports):
    got = rows(calendar.top_crime_types_per_year(raw_reports(exports), k=2))
    assert got == {(2015, "THEFT", 3, 1), (2015, "FRAUD", 1, 2), (2015, "ARSON", 1, 2)}


def test_report_delays(exports):
    got = rows(calendar.report_delay_summary(typed_incidents(exports)))
    assert got == {(2015, 5, 4, 92.25, 365, 1), (None, 1, 0, None, None, 0)}


def test_rollup_tells_null_groups_from_subtotals(exports):
    assert rows(calendar.year_area_rollup(typed_incidents(exports))) == {
        ("year_area", 2015, 1, 3), ("year_area", 2015, None, 1), ("year_area", 2015, 2, 1), ("year_area", None, 1, 1),
        ("year", 2015, None, 5), ("year", None, None, 1), ("all", None, None, 6),
    }


def test_cube_tells_null_groups_from_subtotals(exports):
    assert rows(audits.victim_sex_descent_cube(raw_reports(exports))) == {
        ("both", "F", "W", 1), ("both", "F", None, 2), ("both", "M", "W", 1), ("both", "M", "B", 1), ("both", None, None, 1),
        ("sex", "F", None, 3), ("sex", "M", None, 2), ("sex", None, None, 1),
        ("descent", None, "W", 2), ("descent", None, "B", 1), ("descent", None, None, 3), ("all", None, None, 6),
    }


def test_code_counts_once_a_row(exports):
    assert [tuple(r) for r in audits.mocode_frequency(raw_reports(exports)).collect()] == [("0200", 3), ("0100", 1)]


def test_premises_are_exact_texts_and_ties_stay(exports):
    got = [tuple(r) for r in audits.top_premises(typed_incidents(exports), k=2).collect()]
    assert got == [("STREET", 3, 1), ("ALLEY", 1, 2), ("street", 1, 2)]


def test_geocode_coverage_counts_a_report_once(spark, exports):
    points = [("34.10", "-118.1", "90001"), ("34.10", "-118.1", "90002"), ("0", "0", "90003"), (None, None, "90004")]
    geocodes = type_geocodes(spark.createDataFrame(points, "lat string, lon string, zipcode string"))
    got = rows(audits.geocode_coverage(typed_incidents(exports), geocodes))
    assert got == {("hist", 2015, 5, 2, 1), ("hist", None, 1, 0, 0)}


def test_equal_rows_merge_within_an_export_only(spark, tmp_path):
    raw_export(spark, made_up_reports()).write.parquet(f"{tmp_path}/crimes_hist.parquet")
    raw_export(spark, made_up_reports()[2:3]).write.parquet(f"{tmp_path}/crimes_recent.parquet")
    got = jobs.exact_duplicate_removal_job(spark, str(tmp_path)).select("export", "incident_id")
    assert rows(got) == {("hist", k) for k in "12346"} | {("recent", "2")}


@pytest.fixture(scope="module")
def zips(spark):
    """ZIP k of seven has k victims in 2015, and the third one more in 2016; an eighth isn't in a listed community."""
    money = ["$10,000", "$10,000", "$20,000", "$30,000", "$40,000", "$50,000", "$60,000", "$70,000"]
    place = lambda k: dict(lat="34.0" if k < 3 else "35.0", lon=f"-118.{k}")
    victims = [report(f"{k}-{n}", day("06/01/2015"), vict_descent="W", **place(k)) for k in range(1, 9) for n in range(k)]
    victims.append(report("late", day("06/01/2016"), vict_descent="B", **place(3)))
    incomes = [(f"9000{k}", "los angeles" if k == 8 else "Los Angeles (A)", money[k - 1]) for k in range(1, 9)]
    points = [(*place(k).values(), f"9000{k}") for k in range(1, 9)]
    return (
        typed_incidents({"hist": raw_export(spark, victims)}),
        type_geocodes(spark.createDataFrame(points, "lat string, lon string, zipcode string")),
        type_zip_income(spark.createDataFrame(incomes, "zip_code string, community string, est_median_income string")),
    )


def test_income_groups_put_the_larger_ones_first(zips):
    got = rows(income.income_quintile_victims(*zips))
    assert got == {(1, "White", 3), (2, "White", 7), (3, "White", 5), (4, "White", 6), (5, "White", 7)}
    assert rows(income.income_quintile_victims(*zips, groups=9)) == {(k, "White", k) for k in range(1, 8)}
    assert rows(income.income_quintile_victims(*zips, groups=1)) == {(1, "White", 28)}


def test_extremes_are_judged_within_each_year(zips):
    got = rows(income.descent_extremes_by_year(*zips, k=1))
    assert got == {(2015, "top", "White", 7), (2015, "bottom", "White", 1), (2016, "top", "Black", 1), (2016, "bottom", "Black", 1)}


def test_victim_income_per_nearest_division(spark, zips):
    near = stations(spark, [(1, "SOUTH", 1, 34.0, -118.0), (2, "NORTH", 2, 35.0, -118.0)])
    assert rows(income.division_victim_income(*zips, near)) == {("SOUTH", 3, 10_000.0), ("NORTH", 25, 44_000.0)}


@pytest.mark.parametrize("job", [
    jobs.descent_richest_zips_job, jobs.descent_poorest_zips_job, jobs.descent_extremes_by_year_job,
    jobs.income_quintile_victims_job, jobs.division_victim_income_job,
])
def test_income_reports_read_each_export_once(spark, sf0001, job):
    result = job(spark, sf0001)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("vict_descent:string") == 2


@pytest.fixture(scope="module")
def csv_dir(spark, sf0001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    for name in ("crimes_hist", "crimes_recent", "station_sites", "zip_income", "revgeo_points"):
        writer = spark.read.parquet(f"{sf0001}/{name}.parquet").write.option("header", "true").option("escape", '"')
        writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(f"{folder}/{name}.csv")
    return str(folder)


@pytest.mark.parametrize("job, settings", [
    (jobs.top_months_job, {"k": 1}),
    (jobs.street_day_parts_job, {"premise": "SIDEWALK"}),
    (jobs.descent_richest_zips_job, {"k": 2, "year": 2016}),
    (jobs.descent_income_hinted_job, {"k": 1, "hints": {"geocode": "merge"}}),
    (jobs.incidents_within_radius_job, {"radius_km": 3.0}),
    (jobs.day_part_udf_job, {"fn": lambda time: None if time is None else str(time // 100)}),
    (jobs.top_premises_job, {"k": 2}),
])
def test_jobs_take_csv_and_settings(spark, sf0001, csv_dir, job, settings):
    found = lambda df: sorted(map(str, df.collect()))
    got = found(job(spark, csv_dir, fmt="csv", **settings))
    assert got == found(job(spark, sf0001, **settings)) != found(job(spark, sf0001))
