"""Victim counts that can be published: no group so small that a person could be recognised."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlens.functions.labels import AGE_BANDS, OLDEST_BAND, UNKNOWN_AGE, age_band, descent_label, descent_label_duckdb_sql
from beatlens.operators.alike import join_alike
from beatlens.sources.exports import RAW_REPORTS_DUCKDB_SQL
from beatlens.sources.storage import new_run_folder, write_parquet

# From the detail given up last to the one given up first.
DETAILS = ("year", "area_id", "victim_descent", "age_band", "victim_sex", "crime_type")
LEAST_REPORTS = 10


def publishable_victim_counts(incidents: DataFrame, least_reports: int = LEAST_REPORTS) -> DataFrame:
    """Rows per group of victims and crimes, each group in as much detail as ``least_reports`` distinct report numbers allow.

    ``incidents`` has ``vict_sex`` and ``crm_cd_desc`` beside the typed columns. Groups that are too small give up their last
    detail together and are counted again; what is too small by year alone stays out. NULL is a value like any other, but no
    report number. Rows are summed per group and report first, so repeats cost nothing later, and each round reads only what
    the one before left over.
    """
    folder = new_run_folder(incidents.sparkSession, "publishable_counts")
    left = incidents.select(
        F.year("occurred_on").alias("year"), "area_id", descent_label("descent_code").alias("victim_descent"), age_band("victim_age").alias("age_band"),
        F.col("vict_sex").alias("victim_sex"), F.col("crm_cd_desc").alias("crime_type"), "incident_id", F.lit(1).alias("n"),
    )
    published = []
    for kept in range(len(DETAILS), 0, -1):
        details = DETAILS[:kept]
        left = write_parquet(left.groupBy(*details, "incident_id").agg(F.sum("n").alias("n")), f"{folder}/left-{kept}")
        groups = left.groupBy(*details).agg(F.count("incident_id").alias("reports"), F.sum("n").alias("incident_count"))
        large = write_parquet(groups.where(F.col("reports") >= least_reports).drop("reports"), f"{folder}/published-{kept}")
        left = join_alike(left, large.select(*details), details, "left_anti")
        published.append(large.select(F.lit(kept).alias("details_kept"), *details, "incident_count"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), published)


_BANDS = " ".join(f"WHEN age BETWEEN {low} AND {high} THEN '{name}'" for name, low, high in AGE_BANDS)


def _round_duckdb_sql(kept: int) -> str:
    """The rows that reach a round, with the number of reports in their group."""
    details = ", ".join(DETAILS[:kept])
    source = "victims" if kept == len(DETAILS) else f"round_{kept + 1} WHERE reports < {LEAST_REPORTS}"
    return f"round_{kept} AS (SELECT {', '.join(DETAILS)}, dr_no, count(DISTINCT dr_no) OVER (PARTITION BY {details}) AS reports FROM {source})"


def _published_duckdb_sql(kept: int) -> str:
    columns = ", ".join(name if k < kept else f"NULL AS {name}" for k, name in enumerate(DETAILS))
    return f"SELECT {kept} AS details_kept, {columns}, count(*) AS incident_count FROM round_{kept} WHERE reports >= {LEAST_REPORTS} GROUP BY {', '.join(DETAILS[:kept])}"


PUBLISHABLE_VICTIM_COUNTS_DUCKDB_SQL = f"""
WITH numbers AS (
  SELECT *, CASE WHEN regexp_full_match(vict_age, '-?[0-9]+') THEN TRY_CAST(vict_age AS INTEGER) END AS age
  FROM ({RAW_REPORTS_DUCKDB_SQL})
),
victims AS (
  SELECT
    year(CASE WHEN regexp_full_match(date_occ, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)')
         THEN CAST(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS DATE) END) AS year,
    CASE WHEN regexp_full_match(area, '-?[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area_id,
    {descent_label_duckdb_sql("vict_descent")} AS victim_descent,
    CASE WHEN age IS NULL OR age <= 0 THEN '{UNKNOWN_AGE}' {_BANDS} ELSE '{OLDEST_BAND}' END AS age_band,
    vict_sex AS victim_sex, crm_cd_desc AS crime_type, dr_no
  FROM numbers
),
{", ".join(_round_duckdb_sql(kept) for kept in range(len(DETAILS), 0, -1))}
{" UNION ALL ".join(_published_duckdb_sql(kept) for kept in range(len(DETAILS), 0, -1))}
"""
