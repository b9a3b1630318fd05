"""Structured Streaming over newly published report rows.

New report files are read as a stream with the export's declared text
schema. Progress is recorded in a checkpoint under the shared folder, so a
stopped job resumes where it left off:

* ingest appends typed rows through the file sink, whose commit log makes each
  micro-batch land exactly once;
* counts are kept without streaming state: each micro-batch writes its own
  partial counts into its ``batch_id=N`` folder of a log (a replayed batch
  overwrites its own folder), and reading the log adds them up. Rows that
  occurred long before they were reported still count in their month. Totals are
  written beside the log now and then, so that a reader adds up few batches
  however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from beatlens.functions.geo import is_located
from beatlens.functions.labels import day_part
from beatlens.operators.stations import attach_nearest_station
from beatlens.functions.labels import day_part_duckdb_sql
from beatlens.sources.duckdb_views import with_typed_tables
from beatlens.sources.exports import REPORT_COLUMNS, normalize_headers, read_table, type_reports

REPORT_TEXT_SCHEMA = StructType([StructField(c, StringType(), True) for c in REPORT_COLUMNS])
# Totals of a count log are written after every so many batches.
BATCHES_PER_TOTAL = 20


def read_report_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of raw report rows from files appearing under ``source``, read as text.

    CSV columns are taken by the header of a file that is there at the start, in any order; a new file whose
    header differs from it stops the stream, so no value lands in another column.
    """
    schema = REPORT_TEXT_SCHEMA
    if fmt == "csv":
        schema = StructType([StructField(c, StringType(), True) for c in read_table(spark, source, fmt).columns])
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "csv":
        reader = (
            reader.option("header", "true")
            .option("enforceSchema", "false")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
        )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return normalize_headers(reader.load(source))


def ingest_typed_reports(
    raw_stream: DataFrame, table_path: str, checkpoint: str, export: str = "recent"
) -> StreamingQuery:
    """Append the typed rows of every new report row to the table; runs until the input is drained."""
    query = (
        type_reports(raw_stream, export)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def run_count_log(
    raw_stream: DataFrame, count: Callable[[DataFrame], DataFrame], log_path: str, checkpoint: str, keys: Sequence[str] = ()
) -> StreamingQuery:
    """Run until the input is drained, writing what ``count`` makes of each batch of raw rows to ``log_path``.

    The log begins with the counts of no rows, so that it can be read before the first file arrives. With
    ``keys``, the columns that ``count`` groups by, every ``BATCHES_PER_TOTAL``-th batch also writes the totals so far. A
    batch that is run again after a failure writes both anew from what stood before it.
    """
    spark = raw_stream.sparkSession
    none = count(spark.createDataFrame([], REPORT_TEXT_SCHEMA))
    for path in (log_path, _totals_path(log_path)):
        none.write.mode("ignore").parquet(f"{path}/batch_id=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        count(batch).write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")
        if keys and (batch_id + 1) % BATCHES_PER_TOTAL == 0:
            total = _add_up(_counts_since_total(spark, log_path, before=batch_id), keys)
            total.write.mode("overwrite").parquet(f"{_totals_path(log_path)}/batch_id={batch_id}")

    query = (
        raw_stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _totals_path(log_path: str) -> str:
    return f"{log_path}_totals"


def _counts_since_total(spark: SparkSession, log_path: str, before: int | None = None) -> DataFrame:
    """The newest totals (of a batch lower than ``before``, if given) and the counts of all batches after them."""
    totals = spark.read.parquet(_totals_path(log_path))
    if before is not None:
        totals = totals.where(F.col("batch_id") < before)
    newest = totals.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    later = spark.read.parquet(log_path).where(F.col("batch_id") > newest)
    return totals.where(F.col("batch_id") == newest).unionByName(later).drop("batch_id")


def _add_up(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    combine = lambda name, kind: (F.min if kind == "date" else F.sum)(name).alias(name)
    return counts.groupBy(*keys).agg(*[combine(name, kind) for name, kind in counts.dtypes if name not in keys])


def read_count_log(spark: SparkSession, log_path: str, keys: Sequence[str]) -> DataFrame:
    """Every group over all batches: counts are added up, of dates the earliest is taken."""
    return _add_up(_counts_since_total(spark, log_path), keys)


def _count(name: str) -> Column:
    return F.count(F.lit(1)).alias(name)


def monthly_counts(raw: DataFrame) -> DataFrame:
    typed = type_reports(raw, "recent")
    return typed.groupBy(
        F.year("occurred_on").alias("year"), F.month("occurred_on").alias("month")
    ).agg(_count("incident_count"))


def street_day_part_counts(raw: DataFrame, premise: str = "STREET") -> DataFrame:
    typed = type_reports(raw, "recent")
    return typed.where(F.col("premise") == premise).groupBy(day_part("time_hhmm").alias("period")).agg(
        _count("incident_count")
    )


def first_seen(raw: DataFrame) -> DataFrame:
    typed = type_reports(raw, "recent")
    return typed.groupBy("incident_id").agg(
        _count("row_count"), F.min("reported_on").alias("first_reported_on")
    )


def nearest_division_counts(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Armed, located rows per division of their nearest station."""
    typed = type_reports(raw, "recent")
    armed = typed.where(is_located() & F.col("weapon_code").isNotNull()).select("lat", "lon")
    return attach_nearest_station(armed, stations).groupBy("division").agg(_count("incident_count"))


def daily_area_counts(raw: DataFrame) -> DataFrame:
    """Rows per area and day of filing; rows without either are ignored."""
    typed = type_reports(raw, "recent").where(F.col("area_id").isNotNull() & F.col("reported_on").isNotNull())
    return typed.groupBy("area_id", F.col("reported_on").alias("day")).agg(_count("report_count"))


def usual_levels(raw: DataFrame) -> DataFrame:
    """Each area's mean daily reports (``usual_mean``) and their population standard deviation (``usual_spread``).

    Over every day from the first to the last on which any area has a report, those without reports counting 0.
    """
    daily = daily_area_counts(raw)
    span = daily.agg((F.datediff(F.max("day"), F.min("day")) + 1).alias("days"))
    sums = daily.groupBy("area_id").agg(F.sum("report_count").alias("total"), F.sum(F.col("report_count") ** 2).alias("squares")).join(span)
    spread = F.sqrt(F.col("days") * F.col("squares") - F.col("total") * F.col("total")) / F.col("days")
    return sums.select("area_id", (F.col("total") / F.col("days")).alias("usual_mean"), spread.alias("usual_spread"))


def area_alerts(counts: DataFrame, usual: DataFrame, spreads: float = 3.0) -> DataFrame:
    """Days on which an area's reports exceed its usual mean by more than ``spreads`` deviations; unknown areas are used to none."""
    known = counts.join(usual, "area_id", "left").withColumn("usual_mean", F.coalesce("usual_mean", F.lit(0.0)))
    level = F.col("usual_mean") + spreads * F.coalesce("usual_spread", F.lit(0.0))
    return known.where(F.col("report_count") > level).select("area_id", "day", "report_count", "usual_mean")


# --- DuckDB reference SQL: once drained, each stream equals these batch results over the recent export ---

INGESTED_REPORTS_DUCKDB_SQL = with_typed_tables("SELECT * FROM typed_incidents WHERE export = 'recent'")

MONTHLY_COUNTS_DUCKDB_SQL = with_typed_tables("""
SELECT CAST(year(occurred_on) AS INTEGER) AS year, CAST(month(occurred_on) AS INTEGER) AS month,
       count(*) AS incident_count
FROM typed_incidents WHERE export = 'recent' GROUP BY 1, 2
""")

STREET_DAY_PART_COUNTS_DUCKDB_SQL = with_typed_tables(f"""
SELECT {day_part_duckdb_sql("time_hhmm")} AS period, count(*) AS incident_count
FROM typed_incidents WHERE export = 'recent' AND premise = 'STREET' GROUP BY 1
""")

FIRST_SEEN_DUCKDB_SQL = with_typed_tables("""
SELECT incident_id, count(*) AS row_count, min(reported_on) AS first_reported_on
FROM typed_incidents WHERE export = 'recent' GROUP BY 1
""")

NEAREST_DIVISION_COUNTS_DUCKDB_SQL = with_typed_tables("""
SELECT division, count(*) AS incident_count FROM nearest
WHERE export = 'recent' AND weapon_code IS NOT NULL GROUP BY 1
""")
