"""Joins on columns whose NULLs count as equal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_alike(left: DataFrame, right: DataFrame, columns: Sequence[str], how: str = "inner") -> DataFrame:
    """``left`` joined to ``right`` where all ``columns`` are equal or both NULL; they come out once."""
    renamed = right.withColumnsRenamed({c: f"_right_{c}" for c in columns})
    joined = left.join(renamed, [F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in columns], how)
    return joined.drop(*[f"_right_{c}" for c in columns])
