"""Keyed tables: one current row per key, and merges that update matches and insert the rest.

Choosing a row per key is an aggregate (``max`` of a struct that leads with
the row's priority), not a window, so Spark combines map-side and a key that
holds a large share of the rows never lands whole in one task. The choice is
deterministic, which makes a merge idempotent: applying the same updates to
its own output changes nothing.

A merge touches only the update side: the table's rows whose key is updated
are removed with an anti-join against the distinct update keys (broadcast by
Spark when that key list is small, so the table is not shuffled), and one row
per update key is appended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlens.sources.storage import write_parquet


def one_row_per_key(rows: DataFrame, key: Sequence[str], priority: str | None = None) -> DataFrame:
    """One row per key: the highest ``priority`` value wins, remaining ties go to the greatest row."""
    others = [c for c in rows.columns if c not in key and c != priority]
    lead = [F.col(priority).alias(priority)] if priority else []
    best = F.max(F.struct(*lead, *[F.col(c) for c in others])).alias("_best")
    picked = rows.groupBy(*key).agg(best)
    return picked.select(*key, *[F.col(f"_best.{c}").alias(c) for c in others])


def merge_by_key(current: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``current`` with matching keys replaced by ``updates`` rows; other update rows inserted.

    ``current`` must already hold one row per key. NULL keys match each other,
    as they do when the table is built.
    """
    winners = one_row_per_key(updates, key).select(*current.columns)
    # Fresh names for the update keys, so the anti-join is unambiguous even when
    # the updates were derived from the table itself.
    updated_keys = winners.select(*[F.col(k).alias(f"_update_{i}") for i, k in enumerate(key)])
    cond = [current[k].eqNullSafe(F.col(f"_update_{i}")) for i, k in enumerate(key)]
    kept = current.join(updated_keys, cond, "left_anti")
    return kept.unionByName(winners)


def write_keyed_table(rows: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    """Write one row per key as a Parquet table (hash-laid-out by key by the per-key aggregate)."""
    return write_parquet(one_row_per_key(rows, key), path)


def merge_into_table(current_path: str, updates: DataFrame, key: Sequence[str], output_path: str) -> DataFrame:
    """Apply ``updates`` to the table at ``current_path`` as an upsert, writing the new version to ``output_path``.

    Each merge writes a new version; the previous one is left in place, so a
    failed merge never damages the table it read from.
    """
    spark = updates.sparkSession
    current = spark.read.parquet(current_path)
    return write_parquet(merge_by_key(current, updates.select(*current.columns), key), output_path)
