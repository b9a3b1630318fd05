"""Counts over time: busiest months, daily series, rolling monthly counts, pivots and rollups.

Every plan aggregates first (partial aggregation on each task, then a shuffle
of one row per group and task), so hot keys never concentrate raw rows in one
task; windows run only over the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlens.functions.labels import AGE_BANDS, OLDEST_BAND, UNKNOWN_AGE, age_band, is_firearm
from beatlens.functions.parsing import parse_integer, parse_report_date
from beatlens.operators.ranking import top_k_with_ties
from beatlens.sources.duckdb_views import with_typed_tables

PIVOT_YEARS = tuple(range(2010, 2025))

# The top-months ranking as SQL; {incidents} is bound to the typed rows and :k to a number.
TOP_MONTHS_SQL = """
SELECT year, month, crime_total, month_rank
FROM (
  SELECT year, month, crime_total,
         CAST(RANK() OVER (PARTITION BY year ORDER BY crime_total DESC) AS INT) AS month_rank
  FROM (
    SELECT YEAR(occurred_on) AS year, MONTH(occurred_on) AS month, COUNT(*) AS crime_total
    FROM {incidents}
    GROUP BY YEAR(occurred_on), MONTH(occurred_on)
  ) AS monthly
) AS ranked
WHERE month_rank <= :k
ORDER BY year, crime_total DESC, month
"""


def top_months(incidents: DataFrame, k: int = 3) -> DataFrame:
    """Months ranked within each year by crime count, rank <= k with ties kept (NULL dates: one group)."""
    monthly = incidents.groupBy(
        F.year("occurred_on").alias("year"), F.month("occurred_on").alias("month")
    ).agg(F.count(F.lit(1)).alias("crime_total"))
    ranked = top_k_with_ties(monthly, [F.desc("crime_total")], k, "month_rank", partition_by=["year"])
    return ranked.orderBy(F.asc_nulls_first("year"), F.desc("crime_total"), F.asc_nulls_first("month"))


def top_months_sql(spark: SparkSession, incidents: DataFrame, k: int = 3) -> DataFrame:
    """The top-months ranking run as SQL; Spark binds the incidents as a view of its own, so none of the caller's is replaced."""
    return spark.sql(TOP_MONTHS_SQL, args={"k": k}, incidents=incidents)


def daily_counts_filled(incidents: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last occurrence date, 0 for days without crimes."""
    daily = (
        incidents.where(F.col("occurred_on").isNotNull())
        .groupBy(F.col("occurred_on").alias("day"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )
    # Each day fills the gap up to the next one; the window runs over one row per day.
    until = F.coalesce(F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), F.col("day"))
    filled = daily.withColumn("_until", until).withColumn(
        "_day", F.explode(F.sequence("day", "_until", F.expr("INTERVAL 1 DAY")))
    )
    count = F.when(F.col("_day") == F.col("day"), F.col("incident_count")).otherwise(0).cast("bigint")
    return filled.select(F.col("_day").alias("day"), count.alias("incident_count")).orderBy("day")


def monthly_counts_by_area(incidents: DataFrame) -> DataFrame:
    """Rows per area and calendar month of occurrence; NULL areas and dates are groups of their own."""
    return incidents.groupBy(
        "area_id", F.year("occurred_on").alias("year"), F.month("occurred_on").alias("month")
    ).agg(F.count(F.lit(1)).alias("incident_count"))


def rolling_area_months(incidents: DataFrame) -> DataFrame:
    """Monthly counts per area with the previous month's count and a trailing three-month mean.

    Months are numbered (year * 12 + month) so a range frame over that number
    treats months without rows as zero.
    """
    monthly = (
        incidents.where(F.col("area_id").isNotNull() & F.col("occurred_on").isNotNull())
        .groupBy("area_id", F.trunc("occurred_on", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .withColumn("_m", F.year("month") * 12 + F.month("month"))
    )
    by_area = Window.partitionBy("area_id").orderBy("_m")
    return monthly.select(
        "area_id",
        "month",
        "incident_count",
        F.coalesce(F.sum("incident_count").over(by_area.rangeBetween(-1, -1)), F.lit(0))
        .cast("bigint")
        .alias("prev_month_count"),
        (F.sum("incident_count").over(by_area.rangeBetween(-2, 0)) / F.lit(3.0)).alias("trailing_3m_mean"),
    )


def area_year_over_year(incidents: DataFrame) -> DataFrame:
    """Per area and year of occurrence: count, the previous calendar year's count (0 if none) and the change.

    change_ratio is (count - previous) / previous, NULL when the previous year
    has no rows. A range frame over the year reads the previous year's
    aggregated row, so a year without rows counts as 0.
    """
    yearly = (
        incidents.where(F.col("area_id").isNotNull() & F.col("occurred_on").isNotNull())
        .groupBy("area_id", F.year("occurred_on").alias("year"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )
    prev = F.coalesce(
        F.sum("incident_count").over(Window.partitionBy("area_id").orderBy("year").rangeBetween(-1, -1)), F.lit(0)
    ).cast("bigint")
    return yearly.withColumn("prev_year_count", prev).withColumn(
        "change_ratio",
        F.when(F.col("prev_year_count") > 0,
               (F.col("incident_count") - F.col("prev_year_count")) / F.col("prev_year_count")),
    )


def area_year_pivot(incidents: DataFrame, years: tuple[int, ...] = PIVOT_YEARS) -> DataFrame:
    """One row per area with a count column per year (pivot over a fixed list, so no extra pass)."""
    pivoted = (
        incidents.where(F.col("area_id").isNotNull())
        .withColumn("year", F.year("occurred_on"))
        .groupBy("area_id")
        .pivot("year", list(years))
        .agg(F.count(F.lit(1)))
    )
    return pivoted.select(
        "area_id", *[F.coalesce(F.col(str(y)), F.lit(0)).cast("bigint").alias(f"y{y}") for y in years]
    )


def year_area_rollup(incidents: DataFrame) -> DataFrame:
    """Counts by (year, area), subtotals per year and a grand total, told apart by a level column."""
    rolled = (
        incidents.withColumn("year", F.year("occurred_on"))
        .rollup("year", "area_id")
        .agg(F.count(F.lit(1)).alias("incident_count"), F.grouping_id().alias("_g"))
    )
    level = F.when(F.col("_g") == 0, "year_area").when(F.col("_g") == 1, "year").otherwise("all")
    return rolled.select(level.alias("level"), "year", "area_id", "incident_count")


def victim_age_bands(incidents: DataFrame) -> DataFrame:
    """Rows per occurrence year and victim age band (NULL or non-positive ages are 'unknown')."""
    return incidents.groupBy(
        F.year("occurred_on").alias("year"), age_band("victim_age").alias("band")
    ).agg(F.count(F.lit(1)).alias("report_count"))


def report_delay_summary(incidents: DataFrame) -> DataFrame:
    """Per occurrence year: rows, rows with both dates, and mean, max and >= 365-day count of the delay."""
    delay = F.datediff("reported_on", "occurred_on")
    dated = F.col("reported_on").isNotNull() & F.col("occurred_on").isNotNull()
    return incidents.groupBy(F.year("occurred_on").alias("year")).agg(
        F.count(F.lit(1)).alias("report_count"),
        F.count_if(dated).alias("dated_count"),
        F.avg(F.when(dated, delay)).alias("mean_delay_days"),
        F.max(F.when(dated, delay)).cast("int").alias("max_delay_days"),
        F.count_if(dated & (delay >= 365)).alias("late_count"),
    )


def weapon_share_by_year(incidents: DataFrame) -> DataFrame:
    """Per occurrence year: rows with a firearm, another weapon or none, and the firearm share."""
    armed = F.col("weapon_code").isNotNull()
    firearm = armed & is_firearm("weapon_code")
    return (
        incidents.groupBy(F.year("occurred_on").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("report_count"),
            F.count_if(firearm).alias("firearm_count"),
            F.count_if(armed & ~firearm).alias("other_weapon_count"),
            F.count_if(~armed).alias("unarmed_count"),
        )
        .withColumn("firearm_share", F.col("firearm_count") / F.col("report_count"))
    )


def late_report_profile(raw_reports: DataFrame, min_days: int = 365) -> DataFrame:
    """Reports filed ``min_days`` or more after the crime, per crime description and victim age band."""
    occurred = parse_report_date("date_occ")
    reported = parse_report_date("date_rptd")
    age = parse_integer("vict_age")
    return (
        raw_reports.where(F.datediff(reported, occurred) >= min_days)
        .groupBy("crm_cd_desc", age_band(age).alias("band"))
        .agg(F.count(F.lit(1)).alias("late_count"))
    )


def top_crime_types_per_year(raw_reports: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent crime descriptions per occurrence year, dense ranks so ties never leave gaps."""
    counts = (
        raw_reports.select(F.year(parse_report_date("date_occ")).alias("year"), "crm_cd_desc")
        .where(F.col("year").isNotNull() & F.col("crm_cd_desc").isNotNull())
        .groupBy("year", "crm_cd_desc")
        .agg(F.count(F.lit(1)).alias("report_count"))
    )
    return top_k_with_ties(counts, [F.desc("report_count")], k, "crime_rank", partition_by=["year"], dense=True)


# --- DuckDB reference SQL over views of the raw tables (compared with the plans above in the tests) ---


_AGE_BAND_DUCKDB = (
    f"CASE WHEN victim_age IS NULL OR victim_age <= 0 THEN '{UNKNOWN_AGE}' "
    + " ".join(f"WHEN victim_age BETWEEN {lo} AND {hi} THEN '{name}'" for name, lo, hi in AGE_BANDS)
    + f" ELSE '{OLDEST_BAND}' END"
)

TOP_MONTHS_DUCKDB_SQL = with_typed_tables("""
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, crime_total,
       CAST(month_rank AS INTEGER) AS month_rank
FROM (
  SELECT year, month, crime_total, rank() OVER (PARTITION BY year ORDER BY crime_total DESC) AS month_rank
  FROM (SELECT year(occurred_on) AS year, month(occurred_on) AS month, count(*) AS crime_total
        FROM typed_incidents GROUP BY 1, 2)
)
WHERE month_rank <= 3
ORDER BY year NULLS FIRST, crime_total DESC, month NULLS FIRST
""")

DAILY_COUNTS_FILLED_DUCKDB_SQL = with_typed_tables("""
SELECT CAST(d.day AS DATE) AS day, COALESCE(c.n, 0) AS incident_count
FROM (SELECT unnest(generate_series(CAST(min(occurred_on) AS TIMESTAMP), CAST(max(occurred_on) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS day
      FROM typed_incidents) AS d
LEFT JOIN (SELECT occurred_on AS day, count(*) AS n FROM typed_incidents
           WHERE occurred_on IS NOT NULL GROUP BY 1) AS c
  ON CAST(d.day AS DATE) = c.day
ORDER BY 1
""")

MONTHLY_COUNTS_BY_AREA_DUCKDB_SQL = with_typed_tables("""
SELECT area_id, CAST(year(occurred_on) AS INTEGER) AS year, CAST(month(occurred_on) AS INTEGER) AS month,
       count(*) AS incident_count
FROM typed_incidents GROUP BY 1, 2, 3
""")

ROLLING_AREA_MONTHS_DUCKDB_SQL = with_typed_tables("""
SELECT a.area_id, a.month, a.incident_count,
  COALESCE(p.incident_count, 0) AS prev_month_count,
  (a.incident_count + COALESCE(p.incident_count, 0) + COALESCE(q.incident_count, 0)) / 3.0 AS trailing_3m_mean
FROM area_months a
LEFT JOIN area_months p ON p.area_id = a.area_id AND p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
LEFT JOIN area_months q ON q.area_id = a.area_id AND q.month = CAST(a.month - INTERVAL 2 MONTH AS DATE)
""")

AREA_YEAR_PIVOT_DUCKDB_SQL = with_typed_tables(
    "SELECT area_id, "
    + ", ".join(f"count(*) FILTER (WHERE year(occurred_on) = {y}) AS y{y}" for y in PIVOT_YEARS)
    + " FROM typed_incidents WHERE area_id IS NOT NULL GROUP BY area_id"
)

YEAR_AREA_ROLLUP_DUCKDB_SQL = with_typed_tables("""
SELECT CASE grouping(year, area_id) WHEN 0 THEN 'year_area' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       CAST(year AS INTEGER) AS year, area_id, count(*) AS incident_count
FROM (SELECT year(occurred_on) AS year, area_id FROM typed_incidents)
GROUP BY ROLLUP (year, area_id)
""")

VICTIM_AGE_BANDS_DUCKDB_SQL = with_typed_tables(f"""
SELECT CAST(year(occurred_on) AS INTEGER) AS year, {_AGE_BAND_DUCKDB} AS band, count(*) AS report_count
FROM typed_incidents GROUP BY 1, 2
""")

REPORT_DELAY_SUMMARY_DUCKDB_SQL = with_typed_tables("""
SELECT CAST(year(occurred_on) AS INTEGER) AS year, count(*) AS report_count,
  count(*) FILTER (WHERE reported_on IS NOT NULL AND occurred_on IS NOT NULL) AS dated_count,
  avg(reported_on - occurred_on) AS mean_delay_days,
  CAST(max(reported_on - occurred_on) AS INTEGER) AS max_delay_days,
  count(*) FILTER (WHERE reported_on - occurred_on >= 365) AS late_count
FROM typed_incidents GROUP BY 1
""")

WEAPON_SHARE_BY_YEAR_DUCKDB_SQL = with_typed_tables("""
SELECT CAST(year(occurred_on) AS INTEGER) AS year, count(*) AS report_count,
  count(*) FILTER (WHERE starts_with(weapon_code, '1')) AS firearm_count,
  count(*) FILTER (WHERE weapon_code IS NOT NULL AND NOT starts_with(weapon_code, '1')) AS other_weapon_count,
  count(*) FILTER (WHERE weapon_code IS NULL) AS unarmed_count,
  count(*) FILTER (WHERE starts_with(weapon_code, '1')) / count(*) AS firearm_share
FROM typed_incidents GROUP BY 1
""")

TOP_CRIME_TYPES_PER_YEAR_DUCKDB_SQL = with_typed_tables(r"""
SELECT CAST(year AS INTEGER) AS year, crm_cd_desc, report_count, CAST(crime_rank AS INTEGER) AS crime_rank
FROM (
  SELECT year, crm_cd_desc, report_count,
         dense_rank() OVER (PARTITION BY year ORDER BY report_count DESC) AS crime_rank
  FROM (
    SELECT year(CASE WHEN regexp_full_match(date_occ, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
                     THEN CAST(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS DATE) END) AS year,
           crm_cd_desc, count(*) AS report_count
    FROM raw_reports GROUP BY 1, 2
  ) WHERE year IS NOT NULL AND crm_cd_desc IS NOT NULL
) WHERE crime_rank <= 5
""")

AREA_YEAR_OVER_YEAR_DUCKDB_SQL = with_typed_tables("""
SELECT a.area_id, CAST(a.year AS INTEGER) AS year, a.n AS incident_count, COALESCE(p.n, 0) AS prev_year_count,
       CASE WHEN COALESCE(p.n, 0) > 0 THEN (a.n - p.n) / p.n END AS change_ratio
FROM (SELECT area_id, year(occurred_on) AS year, count(*) AS n FROM typed_incidents
      WHERE area_id IS NOT NULL AND occurred_on IS NOT NULL GROUP BY 1, 2) a
LEFT JOIN (SELECT area_id, year(occurred_on) AS year, count(*) AS n FROM typed_incidents
           WHERE area_id IS NOT NULL AND occurred_on IS NOT NULL GROUP BY 1, 2) p
  ON p.area_id = a.area_id AND p.year = a.year - 1
""")

LATE_REPORT_PROFILE_DUCKDB_SQL = with_typed_tables(f"""
SELECT r.crm_cd_desc, {_AGE_BAND_DUCKDB} AS band, count(*) AS late_count
FROM (
  SELECT crm_cd_desc,
    CASE WHEN regexp_full_match(vict_age, '-?[0-9]+') THEN TRY_CAST(vict_age AS INTEGER) END AS victim_age,
    CASE WHEN regexp_full_match(date_rptd, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)')
         THEN CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS reported_on,
    CASE WHEN regexp_full_match(date_occ, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)')
         THEN CAST(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS occurred_on
  FROM raw_reports
) r
WHERE r.reported_on - r.occurred_on >= 365
GROUP BY 1, 2
""")
