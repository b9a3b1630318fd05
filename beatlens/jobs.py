"""Ready-to-run jobs: each takes a SparkSession and the folder holding the tables and returns a DataFrame.

The folder holds one table per name (``crimes_hist``, ``crimes_recent``,
``station_sites``, ``zip_income``, ``revgeo_points``) in Parquet, or in CSV
with ``fmt="csv"``. Further keyword arguments go to the analysis, which names
and explains them: ``top_months_job(spark, folder, k=5)``. Jobs that write tables or stream checkpoints do so under
the session's shared folder (``spark.checkpoint.dir``), in a fresh folder per
run (streams: one per source, so that they resume), and return the written table read back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.operators.keyed import merge_into_table, write_keyed_table
from beatlens.plans import (
    addresses, audits, balance, calendar, circumstances, dayparts, disclosure, distances, facts, hotspots, income, outcomes, outlook, planning, series, sites,
)
from beatlens.sources.dimensions import load_geocodes, load_stations, load_zip_income
from beatlens.sources.exports import (
    EXPORT_TABLES,
    RECENT,
    TYPED_SOURCE_COLUMNS,
    raw_reports,
    read_exports,
    read_table,
    table_path,
    type_reports,
    typed_incidents,
    without_repeats,
)
from beatlens.sources.storage import new_run_folder, shared_folder, write_parquet
from beatlens.streaming import reports as streams


def _incidents(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return typed_incidents(read_exports(spark, data_dir, fmt))


def _incidents_with(spark: SparkSession, data_dir: str, fmt: str, *texts: str) -> DataFrame:
    """The typed incidents with raw columns beside them."""
    frames = [type_reports(raw, export, *texts) for export, raw in read_exports(spark, data_dir, fmt).items()]
    return frames[0].unionByName(frames[1])


def _raw(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return raw_reports(read_exports(spark, data_dir, fmt))


# --- typing and profiles -------------------------------------------------------------------------


def typed_incidents_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Type both exports and write the typed rows as a table; returns the table."""
    return write_parquet(_incidents(spark, data_dir, fmt), f"{new_run_folder(spark, 'typed_incidents')}/table")


def incident_profile_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return audits.incident_profile(_incidents(spark, data_dir, fmt))


def typed_stations_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return load_stations(spark, data_dir, fmt)


def typed_zip_income_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return load_zip_income(spark, data_dir, fmt)


def typed_geocodes_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return load_geocodes(spark, data_dir, fmt)


def inferred_column_types_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    exports = {
        e: read_table(spark, table_path(data_dir, t, fmt), fmt) for e, t in EXPORT_TABLES.items()
    }
    return audits.inferred_column_types(exports)


# --- calendar ----------------------------------------------------------------------------------


def top_months_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return calendar.top_months(_incidents(spark, data_dir, fmt), **settings)


def top_months_sql_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return calendar.top_months_sql(spark, _incidents(spark, data_dir, fmt), **settings)


def daily_counts_filled_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return calendar.daily_counts_filled(_incidents(spark, data_dir, fmt))


def monthly_counts_by_area_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return calendar.monthly_counts_by_area(_incidents(spark, data_dir, fmt))


def rolling_area_months_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return calendar.rolling_area_months(_incidents(spark, data_dir, fmt))


def area_year_over_year_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return calendar.area_year_over_year(_incidents(spark, data_dir, fmt))


def area_year_pivot_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return calendar.area_year_pivot(_incidents(spark, data_dir, fmt), **settings)


def year_area_rollup_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return calendar.year_area_rollup(_incidents(spark, data_dir, fmt))


def victim_age_bands_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return calendar.victim_age_bands(_incidents(spark, data_dir, fmt))


def report_delay_summary_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return calendar.report_delay_summary(_incidents(spark, data_dir, fmt))


def weapon_share_by_year_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return calendar.weapon_share_by_year(_incidents(spark, data_dir, fmt))


def late_report_profile_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return calendar.late_report_profile(_raw(spark, data_dir, fmt), **settings)


def top_crime_types_per_year_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return calendar.top_crime_types_per_year(_raw(spark, data_dir, fmt), **settings)


# --- parts of the day ----------------------------------------------------------------------------


def street_day_parts_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return dayparts.street_day_parts(_incidents(spark, data_dir, fmt), **settings)


def street_day_parts_positional_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    exports = [read_table(spark, table_path(data_dir, t, fmt), fmt) for t in EXPORT_TABLES.values()]
    return dayparts.street_day_parts_positional(exports, **settings)


def incident_day_parts_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return dayparts.incident_day_parts(_incidents(spark, data_dir, fmt))


def day_part_by_area_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return dayparts.day_part_by_area(_incidents(spark, data_dir, fmt))


def premise_day_part_matrix_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return dayparts.premise_day_part_matrix(_incidents(spark, data_dir, fmt), **settings)


def day_part_udf_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return dayparts.day_part_with_function(_incidents(spark, data_dir, fmt), **settings)


# --- income extremes -----------------------------------------------------------------------------


def _income_inputs(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame, DataFrame]:
    return _incidents(spark, data_dir, fmt), load_geocodes(spark, data_dir, fmt), load_zip_income(spark, data_dir, fmt)


def descent_richest_zips_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return income.descent_by_income(*_income_inputs(spark, data_dir, fmt), end=income.TOP, **settings)


def descent_poorest_zips_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return income.descent_by_income(*_income_inputs(spark, data_dir, fmt), end=income.BOTTOM, **settings)


def descent_income_hinted_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return income.descent_income_hinted(*_income_inputs(spark, data_dir, fmt), **settings)


def descent_extremes_by_year_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return income.descent_extremes_by_year(*_income_inputs(spark, data_dir, fmt), **settings)


def victims_by_zip_descent_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return income.victims_by_zip_descent(_incidents(spark, data_dir, fmt), load_geocodes(spark, data_dir, fmt), **settings)


def income_quintile_victims_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return income.income_quintile_victims(*_income_inputs(spark, data_dir, fmt), **settings)


def reverse_geocoded_victims_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return income.reverse_geocoded_victims(_incidents(spark, data_dir, fmt), load_geocodes(spark, data_dir, fmt), **settings)


def eligible_zip_incomes_job(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", year: int = income.DEFAULT_YEAR, **settings
) -> DataFrame:
    incidents, geocodes, incomes = _income_inputs(spark, data_dir, fmt)
    geo = income.geocode_victims(income.year_victims(incidents, year), geocodes)
    return income.eligible_zip_incomes(incomes, geo, **settings)


def income_extreme_zips_job(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", k: int = income.DEFAULT_K, **settings
) -> DataFrame:
    return income.income_extreme_zips(eligible_zip_incomes_job(spark, data_dir, fmt, **settings), k)


def division_victim_income_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return income.division_victim_income(*_income_inputs(spark, data_dir, fmt), load_stations(spark, data_dir, fmt), **settings)


# --- stations and distances ----------------------------------------------------------------------


def _with_stations(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    return _incidents(spark, data_dir, fmt), load_stations(spark, data_dir, fmt)


def assigned_distance_by_year_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return distances.assigned_distance(*_with_stations(spark, data_dir, fmt), by="year", weapons=distances.FIREARM)


def assigned_distance_by_division_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return distances.assigned_distance(*_with_stations(spark, data_dir, fmt), by="division", weapons=distances.ANY)


def assigned_distance_by_division_year_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return distances.assigned_distance(*_with_stations(spark, data_dir, fmt), by="division_year", weapons=distances.ANY)


def nearest_distance_by_year_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return distances.nearest_distance(*_with_stations(spark, data_dir, fmt), by="year", weapons=distances.FIREARM)


def nearest_distance_by_division_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return distances.nearest_distance(*_with_stations(spark, data_dir, fmt), by="division", weapons=distances.ANY)


def assigned_station_per_incident_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return distances.assigned_station_per_incident(*_with_stations(spark, data_dir, fmt))


def haversine_udf_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return distances.assigned_station_with_function(*_with_stations(spark, data_dir, fmt), **settings)


def nearest_station_per_incident_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return distances.nearest_station_per_incident(*_with_stations(spark, data_dir, fmt))


def incident_station_distances_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return distances.incident_station_distances(*_with_stations(spark, data_dir, fmt))


def assigned_vs_nearest_by_division_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return distances.assigned_vs_nearest_by_division(*_with_stations(spark, data_dir, fmt))


def station_nearest_workload_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return distances.station_nearest_workload(*_with_stations(spark, data_dir, fmt))


def incidents_within_radius_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return distances.incidents_within_radius(*_with_stations(spark, data_dir, fmt), **settings)


def station_coverage_gaps_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return distances.station_coverage_gaps(*_with_stations(spark, data_dir, fmt), **settings)


def station_load_by_hour_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return distances.station_load_by_hour(*_with_stations(spark, data_dir, fmt))


def weapon_type_by_division_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return distances.weapon_type_by_division(*_with_stations(spark, data_dir, fmt))


def approx_nearest_distance_quantiles_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return distances.nearest_distance_quantiles(*_with_stations(spark, data_dir, fmt), **settings)


def incidents_without_station_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return audits.incidents_without_station(*_with_stations(spark, data_dir, fmt))


# --- audits and profiles -------------------------------------------------------------------------


def key_uniqueness_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return audits.key_uniqueness(_raw(spark, data_dir, fmt), **settings)


def validation_summary_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return audits.validation_summary(read_exports(spark, data_dir, fmt))


def quarantine_bad_rows_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write bad raw rows to a quarantine table and good rows, typed, to the typed table; report the bad rows."""
    folder = new_run_folder(spark, "quarantine")
    bad_frames, good_frames = [], []
    for export, raw in read_exports(spark, data_dir, fmt).items():
        bad, good = audits.split_bad_rows(raw, export)
        bad_frames.append(bad)
        good_frames.append(good)
    bad_all, good_all = bad_frames[0], good_frames[0]
    for b, g in zip(bad_frames[1:], good_frames[1:]):
        bad_all, good_all = bad_all.unionByName(b), good_all.unionByName(g)
    quarantined = write_parquet(bad_all, f"{folder}/quarantine")
    write_parquet(good_all, f"{folder}/typed")
    return audits.quarantine_report(quarantined)


def duplicate_report_ids_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return audits.duplicate_report_ids(_raw(spark, data_dir, fmt))


def exact_duplicate_removal_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    frames = [type_reports(without_repeats(raw), export) for export, raw in read_exports(spark, data_dir, fmt).items()]
    return frames[0].unionByName(frames[1])


def upsert_incident_table_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Build the keyed incident table from the historical export, then upsert the recent export into it."""
    folder = new_run_folder(spark, "incident_table")
    exports = read_exports(spark, data_dir, fmt)
    key = ["incident_id"]
    hist = type_reports(exports["hist"], "hist")
    write_keyed_table(hist, f"{folder}/v0", key)
    return merge_into_table(f"{folder}/v0", type_reports(exports[RECENT], RECENT), key, f"{folder}/v1")


def area_name_conflicts_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return audits.area_name_conflicts(_raw(spark, data_dir, fmt))


def status_outcomes_by_area_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return audits.status_outcomes_by_area(_raw(spark, data_dir, fmt))


def export_overlap_ids_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return audits.export_overlap_ids(read_exports(spark, data_dir, fmt), **settings)


def geocode_coverage_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return audits.geocode_coverage(_incidents(spark, data_dir, fmt), load_geocodes(spark, data_dir, fmt))


def victim_descent_by_area_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return audits.victim_descent_by_area(_incidents(spark, data_dir, fmt))


def descent_labels_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return audits.descent_labels(_incidents(spark, data_dir, fmt))


def incident_row_ids_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return audits.incident_row_ids(_incidents(spark, data_dir, fmt))


def mocode_frequency_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return audits.mocode_frequency(_raw(spark, data_dir, fmt))


def victim_sex_descent_cube_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return audits.victim_sex_descent_cube(_raw(spark, data_dir, fmt))


def top_premises_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return audits.top_premises(_incidents(spark, data_dir, fmt), **settings)


def busiest_locations_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return audits.busiest_locations(_incidents(spark, data_dir, fmt), **settings)


def grid_cell_counts_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return audits.grid_cell_counts(_incidents(spark, data_dir, fmt), **settings)


def approx_distinct_reports_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return audits.approx_distinct_reports(_incidents(spark, data_dir, fmt), **settings)


def approx_victim_age_median_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return audits.approx_victim_age_median(_incidents(spark, data_dir, fmt), **settings)


# --- planning ------------------------------------------------------------------------------------


def officer_workload_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    staffing = read_table(spark, table_path(data_dir, "station_staffing", fmt), fmt).select(
        "division", F.col("from_date").cast("date").alias("from_date"), F.col("officers").cast("bigint").alias("officers")
    )
    return planning.officer_workload(_incidents(spark, data_dir, fmt), load_stations(spark, data_dir, fmt), staffing)


def recovered_locations_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return planning.recovered_locations(_incidents_with(spark, data_dir, fmt, "location"))


def new_station_sites_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return sites.new_station_sites(_incidents(spark, data_dir, fmt), load_stations(spark, data_dir, fmt), **settings)


def area_month_forecast_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return outlook.area_month_forecast(_incidents(spark, data_dir, fmt))


def area_level_shifts_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return outlook.area_level_shifts(_incidents(spark, data_dir, fmt))


def incident_fact_table_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the clean, labelled rows as a table split by year of occurrence, and the raw bad rows as a quarantine beside it.

    Exact repeats within an export count once. Every run writes a new version of both from the exports as they are, so running
    it again gives the same table.
    """
    folder = new_run_folder(spark, "incident_facts")
    exports, kept = read_exports(spark, data_dir, fmt), (*TYPED_SOURCE_COLUMNS, "crm_cd_desc")
    # Only the few bad rows are moved whole.
    bad, more_bad = [audits.split_bad_rows(raw, export)[0].dropDuplicates() for export, raw in exports.items()]
    good, more_good = [audits.split_bad_rows(without_repeats(raw, kept), export, "crm_cd_desc")[1] for export, raw in exports.items()]
    write_parquet(bad.unionByName(more_bad), f"{folder}/quarantine")
    reports = write_parquet(good.unionByName(more_good), f"{folder}/reports")
    table = facts.incident_facts(reports, load_stations(spark, data_dir, fmt), load_geocodes(spark, data_dir, fmt))
    written = write_parquet(table.withColumn("year", F.year("occurred_on")), f"{folder}/table", partition_by=["year"])
    return written.select(*table.columns)


def misspelt_addresses_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return addresses.misspelt_addresses(_incidents_with(spark, data_dir, fmt, "location"))


def emerging_hotspots_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return hotspots.emerging_hotspots(_incidents(spark, data_dir, fmt), **settings)


def balanced_station_areas_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return balance.balanced_station_areas(_incidents(spark, data_dir, fmt), load_stations(spark, data_dir, fmt), **settings)


def arrest_likelihood_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return outcomes.arrest_likelihood(_incidents_with(spark, data_dir, fmt, "crm_cd", "status"))


def publishable_victim_counts_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return disclosure.publishable_victim_counts(_incidents_with(spark, data_dir, fmt, "vict_sex", "crm_cd_desc"), **settings)


# --- crimes that belong together -----------------------------------------------------------------


def linked_crime_series_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return series.linked_crime_series(_incidents_with(spark, data_dir, fmt, "crm_cd", "mocodes"), **settings)


def near_repeat_burglaries_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    return series.near_repeats(_incidents_with(spark, data_dir, fmt, "crm_cd"), **settings)


def crime_circumstance_patterns_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", **settings) -> DataFrame:
    texts = ("crm_cd_desc", "weapon_desc", "vict_sex", "mocodes")
    return circumstances.circumstance_patterns(_incidents_with(spark, data_dir, fmt, *texts), **settings)


# --- streaming -----------------------------------------------------------------------------------


def _recent_source(data_dir: str) -> str:
    # A stream follows a folder or a glob. This glob matches the export's name alone, whether
    # that is one file or a folder that new files are added to.
    path = table_path(data_dir, EXPORT_TABLES[RECENT])
    return f"{path[:-1]}[{path[-1]}]"


def _state_folder(spark: SparkSession, name: str, data_dir: str, state: str | None) -> str:
    """Where a stream keeps its output and progress: the caller's folder, or one that belongs to the job and its source."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return state or f"{shared_folder(spark)}/beatlens/{name}/{source}"


def incident_stream_ingest_job(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Stream the recent export into the typed table until drained; returns the table.

    Run again with the same ``state`` folder (by default one for this source under the
    shared folder), it goes on where it stopped. The other streaming jobs do the same.
    """
    folder = _state_folder(spark, "stream_ingest", data_dir, state)
    raw = streams.read_report_stream(spark, _recent_source(data_dir))
    streams.ingest_typed_reports(raw, f"{folder}/table", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/table")


def _stream_counts(
    spark: SparkSession, data_dir: str, name: str, state: str | None, count: Callable[[DataFrame], DataFrame], keys: list[str]
) -> DataFrame:
    folder = _state_folder(spark, name, data_dir, state)
    raw = streams.read_report_stream(spark, _recent_source(data_dir))
    streams.run_count_log(raw, count, f"{folder}/log", f"{folder}/checkpoint", keys)
    return streams.read_count_log(spark, f"{folder}/log", keys)


def streaming_monthly_counts_job(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    return _stream_counts(spark, data_dir, "monthly_counts", state, streams.monthly_counts, ["year", "month"])


def streaming_street_day_parts_job(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    return _stream_counts(spark, data_dir, "street_day_parts", state, streams.street_day_part_counts, ["period"])


def streaming_report_first_seen_job(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    return _stream_counts(spark, data_dir, "report_first_seen", state, streams.first_seen, ["incident_id"])


def streaming_nearest_division_counts_job(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    stations = load_stations(spark, data_dir)
    count = lambda raw: streams.nearest_division_counts(raw, stations)
    return _stream_counts(spark, data_dir, "nearest_division_counts", state, count, ["division"])


def streaming_area_alerts_job(spark: SparkSession, data_dir: str, state: str | None = None, spreads: float = 3.0) -> DataFrame:
    """Count the recent export's reports per area and day as they arrive, and compare them with the historical export."""
    counts = _stream_counts(spark, data_dir, "area_alerts", state, streams.daily_area_counts, ["area_id", "day"])
    usual = streams.usual_levels(read_exports(spark, data_dir)["hist"])
    return streams.area_alerts(counts, usual, spreads)


__all__ = [n for n in dir() if n.endswith("_job")]
