"""Victim descent in the richest and poorest ZIP codes.

Victims (a year's incidents with a descent code) get ZIP codes by exact
coordinate match with the reverse geocodes; a coordinate with two ZIPs counts
twice. A ZIP is eligible when its community starts with a prefix, its income
parses, and at least one victim lies in it. The k richest and k poorest
eligible ZIPs are picked with an ordered take (no global sort), and the
victims in those ZIPs are counted by decoded descent.

Joins: the geocode join is left to Spark's statistics and adaptive execution
(skewed coordinates are split by the adaptive skew-join rule); the eligible ZIP
test runs against the *distinct* victim ZIPs, which partial aggregation shrinks
to one row per ZIP and task before any shuffle; the extreme-ZIP lists hold at
most 2k rows and are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatlens.functions.geo import is_located
from beatlens.functions.labels import descent_label
from beatlens.operators.ranking import first_k
from beatlens.operators.stations import attach_nearest_station
from beatlens.functions.labels import descent_label_duckdb_sql
from beatlens.sources.duckdb_views import with_typed_tables

DEFAULT_YEAR, DEFAULT_K, DEFAULT_PREFIX = 2015, 3, "Los Angeles"
TOP, BOTTOM = "top", "bottom"
# Join strategies used when a caller names none: broadcast the geocodes and the
# victim ZIP list, sort-merge the joins against the extreme ZIPs.
DEFAULT_HINTS = {"geocode": "broadcast", "eligible": "broadcast", "extremes": "merge"}


def _hinted(df: DataFrame, strategy: str | None) -> DataFrame:
    return df.hint(strategy) if strategy else df


def in_year(date_col: str, year: int):
    """Range predicate on a date (pushes down to a scan, unlike year(d) = n)."""
    return (F.col(date_col) >= F.lit(dt.date(year, 1, 1))) & (F.col(date_col) < F.lit(dt.date(year + 1, 1, 1)))


def year_victims(incidents: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Incident rows of the year with a descent code; age and coordinates are not filtered."""
    return incidents.where(in_year("occurred_on", year) & F.col("descent_code").isNotNull())


def geocode_victims(victims: DataFrame, geocodes: DataFrame, strategy: str | None = None) -> DataFrame:
    """Victim rows paired with every geocode row of equal lat and lon: the victim's columns plus zip."""
    g = _hinted(geocodes.select(F.col("lat").alias("_glat"), F.col("lon").alias("_glon"), "zip"), strategy)
    joined = victims.join(g, (victims["lat"] == g["_glat"]) & (victims["lon"] == g["_glon"]), "inner")
    return joined.drop("_glat", "_glon")


def reverse_geocoded_victims(incidents: DataFrame, geocodes: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row per victim row and matching geocode: incident_id, descent_code, zip."""
    return geocode_victims(year_victims(incidents, year), geocodes).select("incident_id", "descent_code", "zip")


def eligible_zip_incomes(
    income: DataFrame, geo_victims: DataFrame, prefix: str = DEFAULT_PREFIX, strategy: str | None = None
) -> DataFrame:
    """ZIPs with a prefixed community, a parsed income and at least one victim; highest income per ZIP."""
    candidates = income.where(F.col("community").startswith(prefix) & F.col("median_income").isNotNull())
    # Only ZIPs of the income list matter; that bounds the list by it before it may be broadcast.
    victim_zips = geo_victims.select("zip").distinct().join(candidates.select("zip"), "zip", "left_semi")
    victim_zips = _hinted(victim_zips, strategy)
    return (
        candidates.join(victim_zips, "zip", "left_semi")
        .groupBy("zip")
        .agg(F.max("median_income").alias("median_income"))
    )


def extreme_zips(eligible: DataFrame, end: str, k: int = DEFAULT_K) -> DataFrame:
    """The k highest ('top') or lowest ('bottom') income ZIPs, ties by ascending zip."""
    income_order = F.desc("median_income") if end == TOP else F.asc("median_income")
    picked = first_k(eligible.where(F.col("median_income").isNotNull()), [income_order, F.asc("zip")], k)
    return picked.withColumn("income_end", F.lit(end))


def income_extreme_zips(eligible: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Both ends with income_rank 1..k; a ZIP may appear at both ends when few are eligible."""
    both = extreme_zips(eligible, TOP, k).unionByName(extreme_zips(eligible, BOTTOM, k))
    signed = F.when(F.col("income_end") == TOP, -F.col("median_income")).otherwise(F.col("median_income"))
    rank = F.row_number().over(Window.partitionBy("income_end").orderBy(signed, "zip")).cast("int")
    return both.select("income_end", rank.alias("income_rank"), "zip", "median_income")


def victim_zip_counts(geo_victims: DataFrame, *extra_keys: str) -> DataFrame:
    """Victim rows per (extra keys, zip, descent code).

    Both the eligibility test and the final counts read this one aggregate, so
    the victim-to-geocode join runs once and its exchange is reused.
    """
    return geo_victims.groupBy(*extra_keys, "zip", "descent_code").agg(F.count(F.lit(1)).alias("_victims"))


def listed_incomes(income: DataFrame, prefix: str) -> DataFrame:
    """The highest parsed income of each ZIP whose community starts with ``prefix``."""
    candidates = income.where(F.col("community").startswith(prefix) & F.col("median_income").isNotNull())
    return candidates.groupBy("zip").agg(F.max("median_income").alias("median_income"))


def with_income_ranks(zip_counts: DataFrame, income: DataFrame, prefix: str, *groups: str) -> DataFrame:
    """The counts of eligible ZIPs with their ZIP's place by income: from the top (``_top``) and the bottom (``_bottom``).

    Equal incomes rank by ascending zip. It ranks the counts themselves (at most a row per ZIP
    and descent code of each group), so the victim-to-geocode join behind them runs once.
    """
    place = lambda order: F.dense_rank().over(Window.partitionBy(*groups).orderBy(order, F.asc("zip")))
    return zip_counts.join(listed_incomes(income, prefix), "zip").select(
        "*", place(F.desc("median_income")).alias("_top"), place(F.asc("median_income")).alias("_bottom")
    )


def descent_counts(zip_counts: DataFrame, zips: DataFrame, strategy: str | None = None) -> DataFrame:
    """Victims in the given ZIPs counted by decoded descent, from per-(zip, descent) counts."""
    chosen = _hinted(zips.select("zip").distinct(), strategy)
    return (
        zip_counts.join(chosen, "zip", "left_semi")
        .groupBy(descent_label("descent_code").alias("victim_descent"))
        .agg(F.sum("_victims").alias("victim_count"))
    )


def descent_by_income(
    incidents: DataFrame,
    geocodes: DataFrame,
    income: DataFrame,
    end: str = TOP,
    year: int = DEFAULT_YEAR,
    k: int = DEFAULT_K,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Victim descent counts, pooled over the k richest (``end='top'``) or poorest eligible ZIPs."""
    counts = victim_zip_counts(geocode_victims(year_victims(incidents, year), geocodes))
    return (
        with_income_ranks(counts, income, prefix)
        .where(F.col(f"_{end}") <= k)
        .groupBy(descent_label("descent_code").alias("victim_descent"))
        .agg(F.sum("_victims").alias("victim_count"))
        .orderBy(F.desc("victim_count"), F.asc_nulls_first("victim_descent"))
    )


def descent_income_hinted(
    incidents: DataFrame,
    geocodes: DataFrame,
    income: DataFrame,
    hints: dict[str, str | None] | None = None,
    year: int = DEFAULT_YEAR,
    k: int = DEFAULT_K,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Both ends' descent counts with caller-named join strategies per join; strategies never change rows.

    ``hints`` keys: 'geocode' (victims to geocodes), 'eligible' (incomes to
    victim ZIPs) and 'extremes' (victims to the picked ZIPs); values are Spark
    join hints such as 'broadcast', 'merge', 'shuffle_hash' or None. Strategies not
    named are those of DEFAULT_HINTS, whatever the tables' sizes; name another for a
    geocode list too long to broadcast.
    """
    h = {**DEFAULT_HINTS, **(hints or {})}
    counts = victim_zip_counts(geocode_victims(year_victims(incidents, year), geocodes, h["geocode"]))
    eligible = eligible_zip_incomes(income, counts, prefix, h["eligible"])
    ends = [
        descent_counts(counts, extreme_zips(eligible, end, k), h["extremes"]).withColumn("income_end", F.lit(end))
        for end in (TOP, BOTTOM)
    ]
    return (
        ends[0]
        .unionByName(ends[1])
        .select("income_end", "victim_descent", "victim_count")
        .orderBy("income_end", F.desc("victim_count"), F.asc_nulls_first("victim_descent"))
    )


def descent_extremes_by_year(
    incidents: DataFrame,
    geocodes: DataFrame,
    income: DataFrame,
    years: tuple[int, int] = (2010, 2024),
    k: int = DEFAULT_K,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """The richest/poorest ZIP descent counts for every year, eligibility judged within each year.

    All years run in one plan: year is a grouping key, the per-year picks come
    from a window over the counts of eligible ZIPs.
    """
    first, last = years
    victims = incidents.where(
        (F.col("occurred_on") >= F.lit(dt.date(first, 1, 1)))
        & (F.col("occurred_on") < F.lit(dt.date(last + 1, 1, 1)))
        & F.col("descent_code").isNotNull()
    ).withColumn("year", F.year("occurred_on").cast("int"))
    counts = victim_zip_counts(geocode_victims(victims, geocodes), "year")
    ends = F.array(*[F.when(F.col(f"_{end}") <= k, F.lit(end)) for end in (TOP, BOTTOM)])
    return (
        with_income_ranks(counts, income, prefix, "year")
        .withColumn("income_end", F.explode(F.array_compact(ends)))
        .groupBy("year", "income_end", descent_label("descent_code").alias("victim_descent"))
        .agg(F.sum("_victims").alias("victim_count"))
    )


def victims_by_zip_descent(incidents: DataFrame, geocodes: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Geocoded victims of the year per ZIP text and decoded descent, every ZIP."""
    return (
        geocode_victims(year_victims(incidents, year), geocodes)
        .groupBy("zip", descent_label("descent_code").alias("victim_descent"))
        .agg(F.count(F.lit(1)).alias("victim_count"))
    )


def income_quintile_victims(
    incidents: DataFrame,
    geocodes: DataFrame,
    income: DataFrame,
    year: int = DEFAULT_YEAR,
    prefix: str = DEFAULT_PREFIX,
    groups: int = 5,
) -> DataFrame:
    """Eligible ZIPs cut into income groups whose sizes differ by at most one, larger ones first; victims by descent.

    A ZIP's place from the poorest and the number of eligible ZIPs give its group, so the victims are read once.
    """
    counts = victim_zip_counts(geocode_victims(year_victims(incidents, year), geocodes))
    place, zips = F.col("_bottom"), F.max("_bottom").over(Window.partitionBy())
    size, larger = F.floor(zips / groups), zips % groups
    in_larger = larger * (size + 1)
    group = F.when(place <= in_larger, F.ceil(place / (size + 1))).otherwise(
        larger + F.ceil((place - in_larger) / F.greatest(size, F.lit(1)))
    )
    return (
        with_income_ranks(counts, income, prefix)
        .withColumn("quintile", group.cast("int"))
        .groupBy("quintile", descent_label("descent_code").alias("victim_descent"))
        .agg(F.sum("_victims").alias("victim_count"))
    )


def division_victim_income(
    incidents: DataFrame,
    geocodes: DataFrame,
    income: DataFrame,
    stations: DataFrame,
    year: int = DEFAULT_YEAR,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Per nearest-station division: located geocoded victims in eligible ZIPs and their mean ZIP income."""
    geo = geocode_victims(year_victims(incidents, year), geocodes)
    # A listed ZIP that holds one of these victims is eligible by that, so it needs no test of its own.
    located = geo.where(is_located()).join(listed_incomes(income, prefix), "zip").select("lat", "lon", "median_income")
    # Victims at one coordinate share a nearest station: match distinct points, not rows.
    points = located.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("median_income").alias("_income")
    )
    matched = attach_nearest_station(points, stations)
    return matched.groupBy("division").agg(
        F.sum("_n").alias("victim_count"), (F.sum("_income") / F.sum("_n")).alias("mean_zip_income")
    )


# --- DuckDB reference SQL over views of the raw tables (compared with the plans above in the tests) ---

_LABEL = descent_label_duckdb_sql("descent_code")


def _extreme_descent_duckdb_sql(order: str) -> str:
    return f"""
SELECT {_LABEL} AS victim_descent, count(*) AS victim_count
FROM geo_victims
WHERE zip IN (SELECT zip FROM eligible_zips ORDER BY median_income {order}, zip LIMIT 3)
GROUP BY 1 ORDER BY victim_count DESC, victim_descent
"""


DESCENT_RICHEST_ZIPS_DUCKDB_SQL = with_typed_tables(_extreme_descent_duckdb_sql("DESC"))
DESCENT_POOREST_ZIPS_DUCKDB_SQL = with_typed_tables(_extreme_descent_duckdb_sql("ASC"))

DESCENT_INCOME_HINTED_DUCKDB_SQL = with_typed_tables(f"""
SELECT * FROM (
  SELECT 'top' AS income_end, * FROM ({_extreme_descent_duckdb_sql("DESC")})
  UNION ALL
  SELECT 'bottom' AS income_end, * FROM ({_extreme_descent_duckdb_sql("ASC")})
) ORDER BY income_end, victim_count DESC, victim_descent
""")

REVERSE_GEOCODED_VICTIMS_DUCKDB_SQL = with_typed_tables("""
SELECT incident_id, descent_code, zip FROM geo_victims
""")

ELIGIBLE_ZIP_INCOMES_DUCKDB_SQL = with_typed_tables("""
SELECT zip, median_income FROM eligible_zips
""")

INCOME_EXTREME_ZIPS_DUCKDB_SQL = with_typed_tables("""
SELECT 'top' AS income_end, CAST(row_number() OVER (ORDER BY median_income DESC, zip) AS INTEGER) AS income_rank,
       zip, median_income
FROM eligible_zips QUALIFY income_rank <= 3
UNION ALL
SELECT 'bottom', CAST(row_number() OVER (ORDER BY median_income ASC, zip) AS INTEGER) AS income_rank, zip, median_income
FROM eligible_zips QUALIFY income_rank <= 3
""")

VICTIMS_BY_ZIP_DESCENT_DUCKDB_SQL = with_typed_tables(f"""
SELECT zip, {_LABEL} AS victim_descent, count(*) AS victim_count FROM geo_victims GROUP BY 1, 2
""")

INCOME_QUINTILE_VICTIMS_DUCKDB_SQL = with_typed_tables(f"""
SELECT q.quintile, {_LABEL} AS victim_descent, count(*) AS victim_count
FROM geo_victims v
JOIN (SELECT zip, CAST(ntile(5) OVER (ORDER BY median_income, zip) AS INTEGER) AS quintile FROM eligible_zips) q
  ON v.zip = q.zip
GROUP BY 1, 2
""")

DESCENT_EXTREMES_BY_YEAR_DUCKDB_SQL = with_typed_tables(f"""
SELECT CAST(v.year AS INTEGER) AS year, p.income_end, {_LABEL} AS victim_descent, count(*) AS victim_count
FROM (
  SELECT i.*, year(i.occurred_on) AS year, g.zip
  FROM typed_incidents i JOIN typed_geocodes g ON i.lat = g.lat AND i.lon = g.lon
  WHERE i.descent_code IS NOT NULL AND year(i.occurred_on) BETWEEN 2010 AND 2024
) v
JOIN (
  SELECT year, zip, 'top' AS income_end FROM (
    SELECT year, zip, row_number() OVER (PARTITION BY year ORDER BY median_income DESC, zip) AS r FROM yearly_eligible
  ) WHERE r <= 3
  UNION ALL
  SELECT year, zip, 'bottom' FROM (
    SELECT year, zip, row_number() OVER (PARTITION BY year ORDER BY median_income ASC, zip) AS r FROM yearly_eligible
  ) WHERE r <= 3
) p ON v.year = p.year AND v.zip = p.zip
GROUP BY 1, 2, 3
""").replace(
    "\nSELECT CAST(v.year AS INTEGER)",
    """,
yearly_eligible AS (
  SELECT y.year, z.zip, max(z.median_income) AS median_income
  FROM typed_zip_income z
  JOIN (SELECT DISTINCT year(i.occurred_on) AS year, g.zip
        FROM typed_incidents i JOIN typed_geocodes g ON i.lat = g.lat AND i.lon = g.lon
        WHERE i.descent_code IS NOT NULL AND year(i.occurred_on) BETWEEN 2010 AND 2024) y ON y.zip = z.zip
  WHERE starts_with(z.community, 'Los Angeles') AND z.median_income IS NOT NULL
  GROUP BY 1, 2
)
SELECT CAST(v.year AS INTEGER)""",
    1,
)

DIVISION_VICTIM_INCOME_DUCKDB_SQL = with_typed_tables("""
SELECT n.division, count(*) AS victim_count, avg(e.median_income) AS mean_zip_income
FROM geo_victims v
JOIN eligible_zips e ON v.zip = e.zip
JOIN nearest n ON n.row_key = v.row_key
GROUP BY 1
""")
