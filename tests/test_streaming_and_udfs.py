"""Streams survive restarts; UDF wrappers agree with the native rules; approximations stay in bounds."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from beatlens import jobs
from beatlens.plans import audits, dayparts, distances
from beatlens.streaming import reports as streams
from tests.builders import raw_export, report


def test_ingest_resumes_without_loss_or_duplicates(spark):
    folder = tempfile.mkdtemp(prefix="beatlens-stream-")
    source, table, checkpoint = f"{folder}/in", f"{folder}/table", f"{folder}/checkpoint"
    first = raw_export(spark, [report("1"), report("1"), report("2")])
    first.write.parquet(f"{source}/part=1")
    streams.ingest_typed_reports(streams.read_report_stream(spark, f"{source}/*"), table, checkpoint)
    assert spark.read.parquet(table).count() == 3
    # A restart with nothing new adds nothing; new files are picked up once.
    streams.ingest_typed_reports(streams.read_report_stream(spark, f"{source}/*"), table, checkpoint)
    raw_export(spark, [report("3")]).write.parquet(f"{source}/part=2")
    streams.ingest_typed_reports(streams.read_report_stream(spark, f"{source}/*"), table, checkpoint)
    got = sorted(r.incident_id for r in spark.read.parquet(table).collect())
    assert got == ["1", "1", "2", "3"]


def test_registered_stream_jobs_resume(spark):
    folder = tempfile.mkdtemp(prefix="beatlens-resume-")
    export = f"{folder}/crimes_recent.parquet"
    raw_export(spark, [report("1"), report("1"), report("2")]).coalesce(1).write.parquet(export)
    raw_export(spark, [report("9")]).coalesce(1).write.parquet(f"{export}.old")  # a neighbour that isn't part of the export
    state = f"{folder}/state"
    assert jobs.incident_stream_ingest_job(spark, folder, f"{state}/a").count() == 3
    assert jobs.streaming_monthly_counts_job(spark, folder, f"{state}/b").first().incident_count == 3
    raw_export(spark, [report("3")]).coalesce(1).write.mode("append").parquet(export)
    got = [r.incident_id for r in jobs.incident_stream_ingest_job(spark, folder, f"{state}/a").collect()]
    assert sorted(got) == ["1", "1", "2", "3"]
    assert jobs.streaming_monthly_counts_job(spark, folder, f"{state}/b").first().incident_count == 4


def test_running_counts_resume(spark):
    folder = tempfile.mkdtemp(prefix="beatlens-counts-")
    source, log, checkpoint = f"{folder}/in", f"{folder}/log", f"{folder}/checkpoint"
    run = lambda: streams.run_count_log(streams.read_report_stream(spark, f"{source}/*"), streams.monthly_counts, log, checkpoint)
    raw_export(spark, [report("1", "01/02/2015 12:00:00 AM"), report("2", "01/03/2015 12:00:00 AM")]).write.parquet(
        f"{source}/part=1"
    )
    run()
    # A late row: reported now, occurred years before; it still counts in its month.
    raw_export(spark, [report("3", "01/09/2015 12:00:00 AM", date_rptd="05/05/2021 12:00:00 AM"),
                       report("4", "02/01/2016 12:00:00 AM")]).write.parquet(f"{source}/part=2")
    run()
    run()
    got = sorted(tuple(r) for r in streams.read_count_log(spark, log, ["year", "month"]).collect())
    assert got == [(2015, 1, 3), (2016, 2, 1)]


def test_totals_are_written_anew_after_a_failure(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "BATCHES_PER_TOTAL", 2)
    source, log, checkpoint, keys = f"{tmp_path}/in", f"{tmp_path}/log", tmp_path / "checkpoint", ["incident_id"]

    def run() -> list[tuple]:
        raw = streams.read_report_stream(spark, f"{source}/*", max_files_per_trigger=1)
        streams.run_count_log(raw, streams.first_seen, log, str(checkpoint), keys)
        return sorted(tuple(r) for r in streams.read_count_log(spark, log, keys).collect())

    assert run() == []
    for k in range(4):
        rows = [report("1", date_rptd=f"01/0{9 - k}/2021 12:00:00 AM"), report(f"n{k}", date_rptd="02/01/2021 12:00:00 AM")]
        raw_export(spark, rows).coalesce(1).write.parquet(f"{source}/part={k}")
    expected = [("1", 4, dt.date(2021, 1, 6)), *[(f"n{k}", 1, dt.date(2021, 2, 1)) for k in range(4)]]
    assert run() == expected
    totals = spark.read.parquet(f"{log}_totals")
    assert {r.batch_id: r.n for r in totals.groupBy("batch_id").agg(F.sum("row_count").alias("n")).collect()} == {1: 4, 3: 8}
    # As if the last batch had failed while its totals were written.
    totals.where("batch_id = 1").drop("batch_id").write.mode("overwrite").parquet(f"{log}_totals/batch_id=3")
    for name in ("3", ".3.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)
    assert run() == expected


def test_area_alerts_are_the_same_in_any_order_and_after_restarts(spark):
    filed = lambda day, **fields: report("1", date_rptd=f"{day} 12:00:00 AM", **fields)
    usual = [filed(f"01/{k:02}/2019", area="07") for k in range(1, 11)] + [filed("01/01/2019", area="7"), filed("01/05/2019"), filed("01/20/2019", area="8")]
    # Area 7: 11 reports in 20 days, so 0.55 a day; 3 are over its mean and three deviations, 2 are not. Nothing is known of area 9.
    new = [filed("02/01/2021", area="7")] * 3 + [filed("02/02/2021", area="7")] * 2 + [filed("02/01/2021", area="9"), filed("bad", area="9"), filed("02/01/2021")]
    for order in (new, new[::-1]):
        folder = tempfile.mkdtemp(prefix="beatlens-alerts-")
        raw_export(spark, usual).write.parquet(f"{folder}/crimes_hist.parquet")
        export = f"{folder}/crimes_recent.parquet"
        raw_export(spark, []).write.parquet(export)
        for low in range(0, len(order), 3):
            raw_export(spark, order[low : low + 3]).write.mode("append").parquet(export)
            found = jobs.streaming_area_alerts_job(spark, folder).collect()
        assert sorted(map(tuple, found)) == [(7, dt.date(2021, 2, 1), 3, 0.55), (9, dt.date(2021, 2, 1), 1, 0.0)]


def test_counts_before_the_first_file_are_empty(spark, tmp_path):
    (tmp_path / "crimes_recent.parquet").mkdir()
    assert jobs.streaming_monthly_counts_job(spark, str(tmp_path)).collect() == []
    raw_export(spark, [report("1")]).write.mode("append").parquet(f"{tmp_path}/crimes_recent.parquet")
    assert [r.incident_count for r in jobs.streaming_monthly_counts_job(spark, str(tmp_path)).collect()] == [1]


def test_first_seen_spans_runs(spark):
    folder = tempfile.mkdtemp(prefix="beatlens-first-seen-")
    export = f"{folder}/crimes_recent.parquet"
    raw_export(spark, [report("1", "05/02/2021 12:00:00 AM"), report("2", None)]).write.parquet(export)
    jobs.streaming_report_first_seen_job(spark, folder)
    raw_export(spark, [report("1", "05/01/2021 12:00:00 AM"), report("1", "bad")]).write.mode("append").parquet(export)
    got = sorted(tuple(r) for r in jobs.streaming_report_first_seen_job(spark, folder).collect())
    assert got == [("1", 3, dt.date(2021, 5, 1)), ("2", 1, None)]


def test_day_part_udf_matches_native(spark, sf0001):
    incidents = jobs._incidents(spark, sf0001)
    native = dayparts.incident_day_parts(incidents)
    udf = dayparts.day_part_with_function(incidents)
    assert native.exceptAll(udf).count() == 0 and udf.exceptAll(native).count() == 0


def test_day_part_udf_takes_any_function(spark, sf0001):
    incidents = jobs._incidents(spark, sf0001)
    got = dayparts.day_part_with_function(incidents, lambda t: None if t is None else str(t // 100))
    row = got.where(F.col("time_hhmm") == 1830).first()
    assert row.period == "18"


def test_haversine_udf_matches_native(spark, sf0001):
    incidents, s = jobs._with_stations(spark, sf0001)

    def rows(df):
        return sorted(
            (r.incident_id, r.area_id, r.fid, r.division, None if r.distance_km is None else round(r.distance_km, 9))
            for r in df.collect()
        )

    native = rows(distances.assigned_station_per_incident(incidents, s))
    assert native and rows(distances.assigned_station_with_function(incidents, s)) == native


def test_row_ids_are_distinct(spark, sf0001):
    ids = audits.incident_row_ids(jobs._incidents(spark, sf0001).repartition(7))
    assert ids.select("row_id").distinct().count() == ids.count() == jobs._incidents(spark, sf0001).count()


def test_distinct_estimate_within_five_percent(spark, sf001):
    incidents = jobs._incidents(spark, sf001)
    est = {(r.export, r.year): r.distinct_estimate for r in audits.approx_distinct_reports(incidents).collect()}
    exact = incidents.groupBy("export", F.year("occurred_on").alias("year")).agg(F.count_distinct("incident_id").alias("n"))
    for r in exact.collect():
        assert abs(est[(r.export, r.year)] - r.n) <= 0.05 * r.n


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    incidents, s = jobs._with_stations(spark, sf001)
    approx = {r.division: r for r in distances.nearest_distance_quantiles(incidents, s).collect()}
    rows = distances.armed_located(incidents, distances.ANY).select("lat", "lon")
    from beatlens.operators.stations import attach_nearest_station

    by_div: dict[str, list[float]] = {}
    for r in attach_nearest_station(rows, s).collect():
        by_div.setdefault(r.division, []).append(r.distance_km)
    for div, values in by_div.items():
        values.sort()
        n = len(values)
        assert approx[div].incident_count == n
        for q, got in ((0.5, approx[div].median_km), (0.9, approx[div].p90_km)):
            lo, hi = values.index(got), n - 1 - values[::-1].index(got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_age_median_within_one_percent_of_rank(spark, sf001):
    incidents = jobs._incidents(spark, sf001)
    approx = {r.area_id: r for r in audits.approx_victim_age_median(incidents).collect()}
    ages: dict = {}
    for r in incidents.where(F.col("victim_age") > 0).select("area_id", "victim_age").collect():
        ages.setdefault(r.area_id, []).append(r.victim_age)
    assert set(ages) == set(approx)
    for area, values in ages.items():
        values.sort()
        n = len(values)
        got = approx[area]
        assert got.victim_rows == n
        lo, hi = values.index(got.median_age), n - 1 - values[::-1].index(got.median_age)
        assert lo - 0.01 * n - 1 <= 0.5 * n <= hi + 0.01 * n + 1


def test_ingest_from_csv_files_keeps_spaces(spark):
    folder = tempfile.mkdtemp(prefix="beatlens-csv-stream-")
    rows = raw_export(spark, [report("1", premis_desc="STREET "), report("2", premis_desc="STREET")])
    (rows.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(f"{folder}/in"))
    stream = streams.read_report_stream(spark, f"{folder}/in", fmt="csv")
    streams.ingest_typed_reports(stream, f"{folder}/table", f"{folder}/checkpoint")
    got = sorted((r.incident_id, r.premise) for r in spark.read.parquet(f"{folder}/table").collect())
    assert got == [("1", "STREET "), ("2", "STREET")]


def test_csv_stream_follows_the_header(spark):
    folder = tempfile.mkdtemp(prefix="beatlens-csv-order-")
    rows = raw_export(spark, [report("1", premis_desc="STREET", area="7")])
    mixed = rows.select(*reversed(rows.columns)).withColumnsRenamed({"date_occ": "DATE OCC", "area": "AREA "})
    mixed.write.option("header", "true").option("ignoreTrailingWhiteSpace", "false").csv(f"{folder}/in")
    run = lambda name: streams.ingest_typed_reports(
        streams.read_report_stream(spark, f"{folder}/in", fmt="csv"), f"{folder}/{name}", f"{folder}/{name}-checkpoint"
    )
    run("table")
    row = spark.read.parquet(f"{folder}/table").first()
    assert (row.incident_id, row.premise, row.area_id, row.occurred_on) == ("1", "STREET", 7, dt.date(2015, 3, 1))
    rows.write.mode("append").option("header", "true").csv(f"{folder}/in")
    with pytest.raises(StreamingQueryException):
        run("both")
