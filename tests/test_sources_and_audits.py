"""Reading exports by name, typing, audits and keyed merges on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from beatlens.operators.keyed import merge_by_key, one_row_per_key
from beatlens.plans import audits
from beatlens.sources.exports import normalize_headers, read_export, require_columns, type_reports, typed_incidents, without_repeats
from tests.builders import raw_export, report


def test_headers_normalise_and_line_up_by_name(spark, tmp_path):
    a = spark.createDataFrame([("1", "07")], ["DR_NO", "AREA "])
    b = spark.createDataFrame([("7", "2")], ["AREA", "DR_NO"])
    stacked = normalize_headers(a).unionByName(normalize_headers(b))
    assert sorted(tuple(r) for r in stacked.select("dr_no", "area").collect()) == [("1", "07"), ("2", "7")]


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([("1",)], ["dr_no"])
    with pytest.raises(ValueError, match="date_rptd"):
        require_columns(df, ["dr_no", "date_rptd"], "crimes_hist")


def test_csv_round_trip_reproduces_typed_rows(spark, tmp_path):
    raw = raw_export(spark, [report("1", time_occ="0830", area="07", lat="33.918", lon="-118.2", vict_age="31"),
                             report("2", None, time_occ="12:30", area=None, lat="0", lon="0")])
    out = str(tmp_path / "export.csv")
    upper = raw.select([F.col(c).alias(c.upper().replace("_", " ")) for c in raw.columns])
    upper.write.option("header", "true").csv(out)
    back = read_export(spark, out, "csv")
    assert sorted(type_reports(back, "hist").collect()) == sorted(type_reports(raw, "hist").collect())


@pytest.mark.parametrize(
    "keys, expected",
    [(["a", "b"], (2, 2, True)), (["a", "a"], (2, 1, False)), (["a", None], (2, 2, True)),
     (["a", None, None], (3, 2, False)), ([], (0, 0, True))],
)
def test_key_uniqueness(spark, keys, expected):
    df = spark.createDataFrame([(k,) for k in keys], "dr_no string")
    assert tuple(audits.key_uniqueness(df).first()) == expected


def test_quarantine_names_failing_columns_in_order(spark):
    raw = raw_export(spark, [report("1", time_occ="12:30", lat="x"), report("2", time_occ=None), report("3", time_occ="0830")])
    bad, good = audits.split_bad_rows(raw, "hist")
    assert [(r.dr_no, r.failed_columns) for r in bad.collect()] == [("1", ["time_occ", "lat"])]
    assert sorted(r.incident_id for r in good.collect()) == ["2", "3"]


def test_merge_updates_matches_inserts_rest_and_is_idempotent(spark):
    hist = type_reports(raw_export(spark, [report("1", area="1"), report("2", area="2"), report("2", area="3")]), "hist")
    recent = type_reports(raw_export(spark, [report("2", area="9"), report("4", area="4")]), "recent")
    current = one_row_per_key(hist, ["incident_id"])
    assert current.count() == 2
    once = merge_by_key(current, recent, ["incident_id"])
    twice = merge_by_key(once, recent, ["incident_id"])
    got = {r.incident_id: (r.export, r.area_id) for r in once.collect()}
    assert got == {"1": ("hist", 1), "2": ("recent", 9), "4": ("recent", 4)}
    assert sorted(once.collect()) == sorted(twice.collect())
    # Updates taken from the table itself change nothing.
    assert sorted(merge_by_key(once, once, ["incident_id"]).collect()) == sorted(once.collect())


def test_duplicate_versions_ignore_export(spark):
    rows = [report("1", area="1"), report("1", area="1"), report("1", area="2")]
    raw = raw_export(spark, rows)
    stacked = raw.withColumn("export", F.lit("hist")).unionByName(
        raw_export(spark, [report("1", area="1")]).withColumn("export", F.lit("recent"))
    )
    got = audits.duplicate_report_ids(stacked).first()
    assert (got.row_count, got.distinct_versions, got.export_count) == (4, 2, 2)


def test_inferred_types(spark):
    df = spark.createDataFrame(
        [("0830", "99999999999", "1.5", "x", None), ("-7", "1", "2", "1", None)], "a string, b string, c string, d string, e string"
    )
    got = [r.inferred_type for r in audits.inferred_column_types({"hist": df}).orderBy("position").collect()]
    assert got == ["int", "bigint", "double", "string", "string"]


def test_profile_lists_twelve_columns(spark):
    typed = typed_incidents({"hist": raw_export(spark, [report("1"), report("1")])})
    rows = audits.incident_profile(typed).collect()
    assert len(rows) == 12 and {r.row_count for r in rows} == {2}
    assert {r.column_name: r.data_type for r in rows}["occurred_on"] == "date"


def test_upsert_job_keeps_one_current_row_per_id(spark, sf0001):
    from beatlens import jobs

    out = jobs.upsert_incident_table_job(spark, sf0001)
    typed = jobs._incidents(spark, sf0001)
    ids = typed.select("incident_id").distinct().count()
    assert out.count() == ids == out.select("incident_id").distinct().count()
    recent = {r[0] for r in typed.where(F.col("export") == "recent").select("incident_id").distinct().collect()}
    assert all((r.export == "recent") == (r.incident_id in recent) for r in out.select("incident_id", "export").collect())
    assert out.exceptAll(typed).count() == 0


def test_positional_day_parts_on_inferred_csv_exports(spark, tmp_path):
    from beatlens.plans import dayparts
    from beatlens.sources.exports import read_table

    first = raw_export(spark, [report("1", time_occ="0830", premis_desc="STREET"),
                               report("2", time_occ="2300", premis_desc="STREET")])
    second = raw_export(spark, [report("3", time_occ="1300", premis_desc="STREET"),
                                report("4", time_occ="1300", premis_desc="Street")])
    paths = []
    for i, df in enumerate((first, second)):
        path = str(tmp_path / f"export{i}.csv")
        df.write.option("header", "true").csv(path)
        paths.append(path)
    inferred = [read_table(spark, p, "csv", infer_types=True) for p in paths]
    assert dict(inferred[0].dtypes)["time_occ"] == "int"
    got = [tuple(r) for r in dayparts.street_day_parts_positional(inferred).collect()]
    assert got == [("Afternoon", 1), ("Morning", 1), ("Night", 1)]


def test_csv_exports_with_published_headers_type_like_parquet(spark, sf0001, tmp_path):
    from beatlens import jobs
    from beatlens.sources.dimensions import load_stations, load_zip_income
    from beatlens.sources.exports import read_exports

    # Headers spelled the way published exports spell them, trailing space included.
    spelled = {"dr_no": "DR_NO", "date_rptd": "Date Rptd", "date_occ": "DATE OCC", "time_occ": "TIME OCC",
               "area": "AREA ", "vict_age": "Vict Age", "part_1_2": "Part 1-2"}
    for table in ("crimes_hist", "crimes_recent", "station_sites", "zip_income"):
        df = spark.read.parquet(f"{sf0001}/{table}.parquet")
        df = df.select([F.col(c).alias(spelled.get(c, c.replace("_", " ").title())) for c in df.columns])
        (df.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false").csv(str(tmp_path / f"{table}.csv")))
    csv_dir = str(tmp_path)
    from_csv = typed_incidents(read_exports(spark, csv_dir, "csv"))
    from_parquet = jobs._incidents(spark, sf0001)
    assert from_csv.exceptAll(from_parquet).count() == 0 and from_parquet.exceptAll(from_csv).count() == 0
    assert sorted(load_stations(spark, csv_dir, "csv").collect()) == sorted(load_stations(spark, sf0001).collect())
    assert sorted(load_zip_income(spark, csv_dir, "csv").collect()) == sorted(load_zip_income(spark, sf0001).collect())


def test_rows_are_told_apart_by_columns_that_are_not_kept(spark):
    rows = [("1", "ab", "c"), ("1", "a", "bc"), ("1", "abc", None), ("1", None, "abc"), ("1", "abc", ""), ("1", "abc", ""), (None, None, None), (None, None, None)]
    kept = without_repeats(spark.createDataFrame(rows, "dr_no string, location string, cross_street string"), ["dr_no"])
    assert sorted(kept.collect(), key=str) == sorted([("1",)] * 5 + [(None,)], key=str)


def test_repeated_numbers_shuffle_digests_instead_of_whole_rows(spark):
    found = audits.duplicate_report_ids(raw_export(spark, [report("1"), report("1")]).withColumn("export", F.lit("hist")))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and [tuple(r) for r in found.collect()] == [("1", 2, 1, 1)]
