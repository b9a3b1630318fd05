"""Every analysis with a DuckDB statement of its result agrees with it on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from beatlens import jobs
from beatlens.plans import audits, calendar, dayparts, disclosure, distances, income
from beatlens.sources import dimensions, exports
from beatlens.sources.duckdb_views import TYPED_INCIDENT_ROWS_DUCKDB_SQL
from beatlens.streaming import reports as streams
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "typed_incidents": (jobs.typed_incidents_job, TYPED_INCIDENT_ROWS_DUCKDB_SQL),
    "incident_stream_ingest": (jobs.incident_stream_ingest_job, streams.INGESTED_REPORTS_DUCKDB_SQL),
    "streaming_monthly_counts": (jobs.streaming_monthly_counts_job, streams.MONTHLY_COUNTS_DUCKDB_SQL),
    "streaming_street_day_parts": (jobs.streaming_street_day_parts_job, streams.STREET_DAY_PART_COUNTS_DUCKDB_SQL),
    "streaming_report_first_seen": (jobs.streaming_report_first_seen_job, streams.FIRST_SEEN_DUCKDB_SQL),
    "streaming_nearest_division_counts": (
        jobs.streaming_nearest_division_counts_job, streams.NEAREST_DIVISION_COUNTS_DUCKDB_SQL),
    "typed_stations": (jobs.typed_stations_job, dimensions.TYPED_STATIONS_DUCKDB_SQL),
    "typed_zip_income": (jobs.typed_zip_income_job, dimensions.TYPED_ZIP_INCOME_DUCKDB_SQL),
    "typed_geocodes": (jobs.typed_geocodes_job, dimensions.TYPED_GEOCODES_DUCKDB_SQL),
    "incident_profile": (jobs.incident_profile_job, audits.INCIDENT_PROFILE_DUCKDB_SQL),
    "top_months": (jobs.top_months_job, calendar.TOP_MONTHS_DUCKDB_SQL),
    "top_months_sql": (jobs.top_months_sql_job, calendar.TOP_MONTHS_DUCKDB_SQL),
    "daily_counts_filled": (jobs.daily_counts_filled_job, calendar.DAILY_COUNTS_FILLED_DUCKDB_SQL),
    "monthly_counts_by_area": (jobs.monthly_counts_by_area_job, calendar.MONTHLY_COUNTS_BY_AREA_DUCKDB_SQL),
    "rolling_area_months": (jobs.rolling_area_months_job, calendar.ROLLING_AREA_MONTHS_DUCKDB_SQL),
    "area_year_pivot": (jobs.area_year_pivot_job, calendar.AREA_YEAR_PIVOT_DUCKDB_SQL),
    "year_area_rollup": (jobs.year_area_rollup_job, calendar.YEAR_AREA_ROLLUP_DUCKDB_SQL),
    "victim_age_bands": (jobs.victim_age_bands_job, calendar.VICTIM_AGE_BANDS_DUCKDB_SQL),
    "report_delay_summary": (jobs.report_delay_summary_job, calendar.REPORT_DELAY_SUMMARY_DUCKDB_SQL),
    "weapon_share_by_year": (jobs.weapon_share_by_year_job, calendar.WEAPON_SHARE_BY_YEAR_DUCKDB_SQL),
    "top_crime_types_per_year": (jobs.top_crime_types_per_year_job, calendar.TOP_CRIME_TYPES_PER_YEAR_DUCKDB_SQL),
    "street_day_parts": (jobs.street_day_parts_job, dayparts.STREET_DAY_PARTS_DUCKDB_SQL),
    "street_day_parts_positional": (jobs.street_day_parts_positional_job, dayparts.STREET_DAY_PARTS_DUCKDB_SQL),
    "incident_day_parts": (jobs.incident_day_parts_job, dayparts.INCIDENT_DAY_PARTS_DUCKDB_SQL),
    "day_part_udf": (jobs.day_part_udf_job, dayparts.INCIDENT_DAY_PARTS_DUCKDB_SQL),
    "day_part_by_area": (jobs.day_part_by_area_job, dayparts.DAY_PART_BY_AREA_DUCKDB_SQL),
    "descent_richest_zips": (jobs.descent_richest_zips_job, income.DESCENT_RICHEST_ZIPS_DUCKDB_SQL),
    "descent_poorest_zips": (jobs.descent_poorest_zips_job, income.DESCENT_POOREST_ZIPS_DUCKDB_SQL),
    "descent_income_hinted": (jobs.descent_income_hinted_job, income.DESCENT_INCOME_HINTED_DUCKDB_SQL),
    "reverse_geocoded_victims": (jobs.reverse_geocoded_victims_job, income.REVERSE_GEOCODED_VICTIMS_DUCKDB_SQL),
    "eligible_zip_incomes": (jobs.eligible_zip_incomes_job, income.ELIGIBLE_ZIP_INCOMES_DUCKDB_SQL),
    "income_extreme_zips": (jobs.income_extreme_zips_job, income.INCOME_EXTREME_ZIPS_DUCKDB_SQL),
    "victims_by_zip_descent": (jobs.victims_by_zip_descent_job, income.VICTIMS_BY_ZIP_DESCENT_DUCKDB_SQL),
    "income_quintile_victims": (jobs.income_quintile_victims_job, income.INCOME_QUINTILE_VICTIMS_DUCKDB_SQL),
    "descent_extremes_by_year": (jobs.descent_extremes_by_year_job, income.DESCENT_EXTREMES_BY_YEAR_DUCKDB_SQL),
    "division_victim_income": (jobs.division_victim_income_job, income.DIVISION_VICTIM_INCOME_DUCKDB_SQL),
    "assigned_distance_by_year": (jobs.assigned_distance_by_year_job, distances.ASSIGNED_DISTANCE_BY_YEAR_DUCKDB_SQL),
    "assigned_distance_by_division": (
        jobs.assigned_distance_by_division_job, distances.ASSIGNED_DISTANCE_BY_DIVISION_DUCKDB_SQL),
    "assigned_distance_by_division_year": (
        jobs.assigned_distance_by_division_year_job, distances.ASSIGNED_DISTANCE_BY_DIVISION_YEAR_DUCKDB_SQL),
    "nearest_distance_by_year": (jobs.nearest_distance_by_year_job, distances.NEAREST_DISTANCE_BY_YEAR_DUCKDB_SQL),
    "nearest_distance_by_division": (
        jobs.nearest_distance_by_division_job, distances.NEAREST_DISTANCE_BY_DIVISION_DUCKDB_SQL),
    "assigned_station_per_incident": (
        jobs.assigned_station_per_incident_job, distances.ASSIGNED_STATION_PER_INCIDENT_DUCKDB_SQL),
    "haversine_udf": (jobs.haversine_udf_job, distances.ASSIGNED_STATION_PER_INCIDENT_DUCKDB_SQL),
    "nearest_station_per_incident": (
        jobs.nearest_station_per_incident_job, distances.NEAREST_STATION_PER_INCIDENT_DUCKDB_SQL),
    "incident_station_distances": (
        jobs.incident_station_distances_job, distances.INCIDENT_STATION_DISTANCES_DUCKDB_SQL),
    "assigned_vs_nearest_by_division": (
        jobs.assigned_vs_nearest_by_division_job, distances.ASSIGNED_VS_NEAREST_BY_DIVISION_DUCKDB_SQL),
    "station_nearest_workload": (jobs.station_nearest_workload_job, distances.STATION_NEAREST_WORKLOAD_DUCKDB_SQL),
    "incidents_within_radius": (jobs.incidents_within_radius_job, distances.INCIDENTS_WITHIN_RADIUS_DUCKDB_SQL),
    "key_uniqueness": (jobs.key_uniqueness_job, audits.KEY_UNIQUENESS_DUCKDB_SQL),
    "validation_summary": (jobs.validation_summary_job, audits.VALIDATION_SUMMARY_DUCKDB_SQL),
    "quarantine_bad_rows": (jobs.quarantine_bad_rows_job, audits.QUARANTINE_BAD_ROWS_DUCKDB_SQL),
    "duplicate_report_ids": (jobs.duplicate_report_ids_job, audits.DUPLICATE_REPORT_IDS_DUCKDB_SQL),
    "exact_duplicate_removal": (jobs.exact_duplicate_removal_job, audits.EXACT_DUPLICATE_REMOVAL_DUCKDB_SQL),
    "export_overlap_ids": (jobs.export_overlap_ids_job, audits.EXPORT_OVERLAP_IDS_DUCKDB_SQL),
    "area_name_conflicts": (jobs.area_name_conflicts_job, audits.AREA_NAME_CONFLICTS_DUCKDB_SQL),
    "status_outcomes_by_area": (jobs.status_outcomes_by_area_job, audits.STATUS_OUTCOMES_BY_AREA_DUCKDB_SQL),
    "mocode_frequency": (jobs.mocode_frequency_job, audits.MOCODE_FREQUENCY_DUCKDB_SQL),
    "victim_sex_descent_cube": (jobs.victim_sex_descent_cube_job, audits.VICTIM_SEX_DESCENT_CUBE_DUCKDB_SQL),
    "geocode_coverage": (jobs.geocode_coverage_job, audits.GEOCODE_COVERAGE_DUCKDB_SQL),
    "incidents_without_station": (jobs.incidents_without_station_job, audits.INCIDENTS_WITHOUT_STATION_DUCKDB_SQL),
    "victim_descent_by_area": (jobs.victim_descent_by_area_job, audits.VICTIM_DESCENT_BY_AREA_DUCKDB_SQL),
    "descent_labels": (jobs.descent_labels_job, audits.DESCENT_LABELS_DUCKDB_SQL),
    "top_premises": (jobs.top_premises_job, audits.TOP_PREMISES_DUCKDB_SQL),
    "busiest_locations": (jobs.busiest_locations_job, audits.BUSIEST_LOCATIONS_DUCKDB_SQL),
    "grid_cell_counts": (jobs.grid_cell_counts_job, audits.GRID_CELL_COUNTS_DUCKDB_SQL),
    "area_year_over_year": (jobs.area_year_over_year_job, calendar.AREA_YEAR_OVER_YEAR_DUCKDB_SQL),
    "weapon_type_by_division": (jobs.weapon_type_by_division_job, distances.WEAPON_TYPE_BY_DIVISION_DUCKDB_SQL),
    "premise_day_part_matrix": (jobs.premise_day_part_matrix_job, dayparts.PREMISE_DAY_PART_MATRIX_DUCKDB_SQL),
    "late_report_profile": (jobs.late_report_profile_job, calendar.LATE_REPORT_PROFILE_DUCKDB_SQL),
    "station_coverage_gaps": (jobs.station_coverage_gaps_job, distances.STATION_COVERAGE_GAPS_DUCKDB_SQL),
    "publishable_victim_counts": (jobs.publishable_victim_counts_job, disclosure.PUBLISHABLE_VICTIM_COUNTS_DUCKDB_SQL),
    "station_load_by_hour": (jobs.station_load_by_hour_job, distances.STATION_LOAD_BY_HOUR_DUCKDB_SQL),
}

# Results whose row order is part of what they return.
ORDERED = {"top_months", "top_months_sql", "street_day_parts", "street_day_parts_positional", "mocode_frequency",
           "daily_counts_filled", "top_premises", "busiest_locations", "descent_richest_zips",
           "descent_poorest_zips", "descent_income_hinted"}
# Means rounded to 3 places may differ by one unit in the last place between engines at an exact half.
ROUNDED = {"assigned_distance_by_year", "assigned_distance_by_division", "assigned_distance_by_division_year",
           "nearest_distance_by_year", "nearest_distance_by_division"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, folder):
    from tests.conftest import data_root

    data_dir = str(data_root() / folder)
    job, sql = CASES[name]
    got = job(spark, data_dir)
    columns, expected = duckdb_rows(sql, data_dir)
    assert got.columns == columns
    assert_same_rows(
        [tuple(r) for r in got.collect()], expected, tol=1.1e-3 if name in ROUNDED else 1e-6, ordered=name in ORDERED
    )


def test_exports_constant_names():
    assert exports.REPORT_COLUMNS[3] == "time_occ" and exports.REPORT_COLUMNS[15] == "premis_desc"
