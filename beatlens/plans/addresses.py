"""Addresses that may be misspellings of more common ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def address_text(location: Column | str) -> Column:
    """The address in lower case, without outer white space and with single inner spaces; NULL for NULL and blank texts."""
    text = F.lower(F.trim(F.regexp_replace(location, r"\s+", " ")))
    return F.when(text != "", text)


def misspelt_addresses(incidents: DataFrame) -> DataFrame:
    """Addresses of an area that are one slip away from another with more reports, and the most common of those.

    A slip is one character missing, extra or different, or two neighbours swapped. House numbers don't count as misspelt: both
    hold the same digits in the same order. Every address is filed under itself and under what is left without each of
    its characters. Two addresses one slip apart share such a text, so they meet in an equi-join and no others are compared.
    """
    counts = incidents.where("area_id is not null").groupBy("area_id", address_text("location").alias("address")).agg(F.count("*").alias("n"))
    counts = counts.where("address is not null").withColumn("digits", F.regexp_replace("address", "[^0-9]", ""))
    text, rest = F.col("address"), lambda at: F.concat(F.substring("address", F.lit(1), at - 1), F.substring("address", at + 1, F.length("address")))
    without = F.transform(
        F.sequence(F.lit(1), F.length("address")),
        lambda at: F.struct(at.alias("at"), F.substring(text, at, F.lit(1)).alias("gone"), F.xxhash64(rest(at)).alias("left")),
    )
    whole = F.array(F.struct(F.lit(0).alias("at"), F.lit("").alias("gone"), F.xxhash64("address").alias("left")))
    filed = counts.select("area_id", "digits", "address", "n", F.inline(F.concat(whole, without)))
    others = filed.select("area_id", "digits", "left", *[F.col(name).alias(f"other_{name}") for name in ("address", "n", "at", "gone")])
    longer = (F.col("at") == 0) | (F.col("other_at") == 0)
    swapped = (F.abs(F.col("at") - F.col("other_at")) == 1) & (F.col("gone") == F.col("other_gone"))
    near = filed.join(others, ["area_id", "digits", "left"]).where((F.col("other_n") > F.col("n")) & (longer | (F.col("at") == F.col("other_at")) | swapped))
    best = near.groupBy("area_id", "address", "n").agg(F.min(F.struct((-F.col("other_n")).alias("fewest"), "other_address")).alias("likely"))
    return best.select(
        "area_id", "address", F.col("n").alias("report_count"), F.col("likely.other_address").alias("likely_address"), (-F.col("likely.fewest")).alias("likely_count")
    )
