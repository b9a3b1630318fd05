"""Ranking operators: per-group and global top-k with ties, and exact top/bottom k.

``rank``/``dense_rank`` filters over a window are planned by Spark as a
``WindowGroupLimit`` on both sides of the shuffle, so only candidate rows of
each input partition are exchanged, even for a global ranking without a
partition key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame,
    order_by: Sequence[Column],
    k: int,
    rank_name: str,
    partition_by: Sequence[str] = (),
    dense: bool = False,
) -> DataFrame:
    """Rows whose rank (gaps after ties, or no gaps when ``dense``) is at most k, with the rank column."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by) if partition_by else Window.orderBy(*order_by)
    ranker = F.dense_rank() if dense else F.rank()
    return df.withColumn(rank_name, ranker.over(w).cast("int")).where(F.col(rank_name) <= k)


def first_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Exactly the first k rows in a total order (a ``TakeOrderedAndProject``, no full sort)."""
    return df.orderBy(*order_by).limit(k)
