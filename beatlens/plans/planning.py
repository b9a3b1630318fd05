"""Analyses for planning: officers' workload over time, and places recovered from addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatlens.functions.geo import is_located
from beatlens.plans.addresses import address_text


def officer_workload(incidents: DataFrame, stations: DataFrame, staffing: DataFrame) -> DataFrame:
    """Per station division and year: officer days, incidents on those days, and incidents per 1000 officer days.

    ``staffing`` (division, from_date, officers) states a head count from a day on, until the
    division's next entry; the highest of several for one day holds. Only days of a known head count
    within the incidents' whole time span count, for officers and for incidents. A report belongs to each division that has a
    station whose precinct is its area.
    """
    entries = staffing.groupBy("division", "from_date").agg(F.max("officers").alias("officers"))
    following = F.lead("from_date").over(Window.partitionBy("division").orderBy("from_date"))
    span = incidents.agg(F.min("occurred_on").alias("_first"), F.max("occurred_on").alias("_last")).where("_first is not null")
    terms = entries.withColumn("_next", following).join(span, how="inner").select(
        "division", "officers", F.greatest("from_date", "_first").alias("_from"),
        F.least(F.date_sub("_next", 1), "_last").alias("_to"),
    )
    days = terms.where("officers is not null and _from <= _to").select(
        "division", "officers", F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    precincts = stations.select("division", F.col("prec").alias("_prec")).distinct()
    per_area = incidents.groupBy(F.col("area_id").cast("bigint").alias("_prec"), F.col("occurred_on").alias("day")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    counts = per_area.join(precincts, "_prec").groupBy("division", "day").agg(F.sum("_n").alias("_n"))
    totals = days.join(counts, ["division", "day"], "left").groupBy("division", F.year("day").alias("year")).agg(
        F.sum("officers").alias("officer_days"), F.coalesce(F.sum("_n"), F.lit(0)).alias("incident_count")
    )
    rate = 1000.0 * F.col("incident_count") / F.nullif(F.col("officer_days"), F.lit(0))
    return totals.withColumn("incidents_per_1000_officer_days", rate)


def recovered_locations(incidents: DataFrame) -> DataFrame:
    """For every row without a place: the coordinates that most located rows of its address and area hold.

    ``incidents`` has the raw ``location`` text beside the typed columns. Addresses compare without regard to case, outer
    white space and the length of inner runs. Equal counts go to the lowest lat, then the lowest lon. Places are counted per
    address before they are joined, so a busy address is one row.
    """
    rows = incidents.select(
        "incident_id", "lat", "lon", "area_id", is_located().alias("_located"),
        address_text("location").alias("_address"),
    )
    places = rows.where(F.col("_located") & F.col("_address").isNotNull() & F.col("area_id").isNotNull())
    counts = places.groupBy("_address", "area_id", "lat", "lon").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("_address", "area_id").agg(
        F.min(F.struct((-F.col("_n")).alias("n"), "lat", "lon")).alias("_best"), F.sum("_n").alias("_rows")
    )
    return rows.where(~F.col("_located")).select("incident_id", "_address", "area_id").join(
        best, ["_address", "area_id"], "left"
    ).select(
        "incident_id", F.col("_best.lat").alias("lat"), F.col("_best.lon").alias("lon"),
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("matching_rows"),
    )
