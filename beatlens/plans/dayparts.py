"""Parts of the day: street crime by period, per-row labels, and per-area period counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlens.functions.labels import day_part
from beatlens.functions.parsing import parse_integer
from beatlens.functions.udfs import default_day_part, integer_to_text_udf
from beatlens.operators.ranking import top_k_with_ties
from beatlens.functions.labels import day_part_duckdb_sql
from beatlens.sources.duckdb_views import with_typed_tables

STREET = "STREET"
# Zero-based positions of the time and premise columns in a report export.
TIME_POSITION, PREMISE_POSITION = 3, 15


def period_counts(rows: DataFrame, time_col: str = "time_hhmm") -> DataFrame:
    """Rows per part of the day, busiest first; a NULL time is its own (NULL) period."""
    return (
        rows.groupBy(day_part(time_col).alias("period"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .orderBy(F.desc("incident_count"), F.asc_nulls_first("period"))
    )


def street_day_parts(incidents: DataFrame, premise: str = STREET) -> DataFrame:
    """Street crimes per part of the day; the premise must equal the text exactly (case and spaces)."""
    return period_counts(incidents.where(F.col("premise") == premise))


def positional_time_and_premise(raw: DataFrame, time_at: int = TIME_POSITION, premise_at: int = PREMISE_POSITION) -> DataFrame:
    """Time text and premise of a raw export chosen by zero-based column position, not by name."""
    cols = raw.columns
    return raw.select(raw[cols[time_at]].alias("time_text"), raw[cols[premise_at]].alias("premise"))


def street_day_parts_positional(
    exports: list[DataFrame], premise: str = STREET, time_at: int = TIME_POSITION, premise_at: int = PREMISE_POSITION
) -> DataFrame:
    """Street crimes per part of the day from exports read separately, fields taken by position."""
    picked = [positional_time_and_premise(raw, time_at, premise_at) for raw in exports]
    stacked = picked[0]
    for p in picked[1:]:
        stacked = stacked.unionByName(p)
    typed = stacked.where(F.col("premise") == premise).select(parse_integer("time_text").alias("time_hhmm"))
    return period_counts(typed)


def incident_day_parts(incidents: DataFrame) -> DataFrame:
    """Every row with its part of the day (NULL time gives NULL)."""
    return incidents.select("incident_id", "time_hhmm", day_part("time_hhmm").alias("period"))


def day_part_by_area(incidents: DataFrame) -> DataFrame:
    """Rows per area and part of the day, all premises."""
    return incidents.groupBy("area_id", day_part("time_hhmm").alias("period")).agg(
        F.count(F.lit(1)).alias("incident_count")
    )


def premise_day_part_matrix(incidents: DataFrame, k: int = 10) -> DataFrame:
    """Rows per part of the day for the k premises with the most reports (ranks with gaps, ties kept).

    One aggregate per (premise, period); premise totals and their ranks come
    from that small result, so the reports are read and shuffled once.
    """
    cells = (
        incidents.where(F.col("premise").isNotNull())
        .groupBy("premise", day_part("time_hhmm").alias("period"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )
    totals = cells.groupBy("premise").agg(F.sum("incident_count").alias("_total"))
    top = top_k_with_ties(totals, [F.desc("_total")], k, "premise_rank")
    return cells.join(top.select("premise", "premise_rank"), "premise", "inner").select(
        "premise", "premise_rank", "period", "incident_count"
    )


def day_part_with_function(
    incidents: DataFrame, fn: Callable[[int | None], str | None] | None = None
) -> DataFrame:
    """Apply a caller-supplied Python function of the HHMM time to every row (Arrow-batched Pandas UDF)."""
    udf = integer_to_text_udf(fn or default_day_part())
    return incidents.select("incident_id", "time_hhmm", udf(F.col("time_hhmm")).alias("period"))


# --- DuckDB reference SQL over views of the raw tables (compared with the plans above in the tests) ---

_PERIOD = day_part_duckdb_sql("time_hhmm")

STREET_DAY_PARTS_DUCKDB_SQL = with_typed_tables(f"""
SELECT {_PERIOD} AS period, count(*) AS incident_count
FROM typed_incidents WHERE premise = 'STREET'
GROUP BY 1 ORDER BY incident_count DESC, period NULLS FIRST
""")

INCIDENT_DAY_PARTS_DUCKDB_SQL = with_typed_tables(f"""
SELECT incident_id, time_hhmm, {_PERIOD} AS period FROM typed_incidents
""")

DAY_PART_BY_AREA_DUCKDB_SQL = with_typed_tables(f"""
SELECT area_id, {_PERIOD} AS period, count(*) AS incident_count FROM typed_incidents GROUP BY 1, 2
""")

PREMISE_DAY_PART_MATRIX_DUCKDB_SQL = with_typed_tables(f"""
SELECT c.premise, CAST(t.premise_rank AS INTEGER) AS premise_rank, c.period, c.incident_count
FROM (SELECT premise, {_PERIOD} AS period, count(*) AS incident_count
      FROM typed_incidents WHERE premise IS NOT NULL GROUP BY 1, 2) c
JOIN (SELECT premise, rank() OVER (ORDER BY count(*) DESC) AS premise_rank
      FROM typed_incidents WHERE premise IS NOT NULL GROUP BY premise) t
  ON c.premise = t.premise
WHERE t.premise_rank <= 10
""")
