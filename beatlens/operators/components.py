"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlens.sources.storage import new_run_folder, write_parquet


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is linked to, by any path) for the nodes of ``links`` (``a``, ``b``) that aren't roots.

    Alternates two steps until no link changes: each node ties its larger
    neighbours to its smallest one, then each node ties its smaller neighbours to the
    smallest. Components turn into stars around their smallest node in a number
    of rounds that grows with the logarithm of their size. Both steps are an aggregate and
    a join, so a node with very many neighbours is combined before the shuffle
    and split by the adaptive join. Each round is written to the shared folder, which keeps plans short and
    lets a lost executor's work be read again.
    """
    folder = new_run_folder(links.sparkSession, "components")
    ordered = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, seen, step = write_parquet(ordered, f"{folder}/0"), None, 0
    fingerprint = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    while (now := tuple(state.agg(*fingerprint).first())) != seen:
        seen, step = now, step + 1
        both = state.union(state.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        small = small.select("b", "low").union(small.select("a", "low")).toDF("a", "b").filter("a <> b").distinct()
        state = write_parquet(small, f"{folder}/{step}")
    return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
