"""Pairs of rows that lie near each other in place and time.

Space is cut into cubes around the globe and time into slots, each four times as wide as the reach. A row stands in one
cell and is copied to those that its reach touches, on average about three for a place and five with a time, so every near
pair meets under an equal key. This works at any latitude and across the date line, and the join is an ordinary equi-join,
which adaptive execution splits where a cell is crowded.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from beatlens.functions.geo import haversine_km, on_globe_km

CELL_REACHES = 4
TASKS_A_CORE = 4
# Covers rounding between straight distances and great-circle ones, in km.
MARGIN_KM = 1e-6


def _axes(km: float, days: int | None, day: str) -> list[tuple[Column, float]]:
    """Each axis of space and time with the reach along it."""
    axes = [(axis, km + MARGIN_KM) for axis in on_globe_km("lat", "lon")]
    return axes if days is None else [*axes, (F.unix_date(F.col(day)).cast("double"), float(days))]


def _slot(value: Column, reach: float, reaches: int = CELL_REACHES) -> Column:
    return F.floor(value / (reaches * reach or 1.0))


def _touched(value: Column, reach: float, reaches: int = CELL_REACHES) -> Column:
    return F.sequence(_slot(value - reach, reach, reaches), _slot(value + reach, reach, reaches))


def neighbourhoods(
    rows: DataFrame, km: float, days: int, day: str = "occurred_on", slot_reaches: int = CELL_REACHES, cell_reaches: int = CELL_REACHES,
    on: Sequence[str] = (),
) -> GroupedData:
    """``rows`` grouped by cell, for callers that sum up near pairs instead of listing them.

    Each row is ``at_home`` in one group, which also has every row at most ``km`` and ``days`` from it that agrees in the columns ``on``.
    ``slot_reaches`` says how many times as long as ``days`` a group's time is, ``cell_reaches`` how many times as wide as ``km`` its space.
    """
    axes = [(value, reach, cell_reaches) for value, reach in _axes(km, None, day)]
    axes.append((*_axes(km, days, day)[-1], slot_reaches))
    placed = rows.select("*", *[c for k, axis in enumerate(axes) for c in (_slot(*axis).alias(f"_home{k}"), _touched(*axis).alias(f"_cells{k}"))])
    for k in range(len(axes)):
        placed = placed.withColumn(f"_cell{k}", F.explode(f"_cells{k}")).drop(f"_cells{k}")
    at_home = reduce(and_, [F.col(f"_home{k}") == F.col(f"_cell{k}") for k in range(len(axes))])
    cells = [f"_cell{k}" for k in range(len(axes))]
    # Small rows can take long to compare, so their number of tasks doesn't follow from their size alone.
    spark = rows.sparkSession
    tasks = max(TASKS_A_CORE * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return placed.select(*rows.columns, *cells, at_home.alias("at_home")).repartition(tasks, *on, *cells).groupBy(*on, *cells)


def near_pairs(
    rows: DataFrame, order: Sequence[str], km: float, days: int | None = None, on: Sequence[str] = (), day: str = "occurred_on"
) -> DataFrame:
    """Every pair of ``rows`` (with ``lat`` and ``lon``) at most ``km`` apart, and with ``days`` at most so many days apart.

    Pairs agree in the columns ``on`` (NULL agrees with nothing). Each comes once, with the columns of both
    rows as ``a_...`` and ``b_...`` and their ``distance_km``; a's columns ``order`` sort before b's, and rows alike in these
    aren't paired.
    """
    axes = _axes(km, days, day)
    named = lambda side: [F.col(name).alias(f"{side}_{name}") for name in rows.columns]
    home = rows.select(*named("a"), *on, *[_slot(value, reach).alias(f"_cell{k}") for k, (value, reach) in enumerate(axes)])
    guests = rows.select(*named("b"), *on, *[_touched(value, reach).alias(f"_cells{k}") for k, (value, reach) in enumerate(axes)])
    for k in range(len(axes)):
        guests = guests.withColumn(f"_cell{k}", F.explode(f"_cells{k}")).drop(f"_cells{k}")
    key = lambda side: F.struct(*[F.col(f"{side}_{name}") for name in order])
    pairs = home.join(guests, [*on, *[f"_cell{k}" for k in range(len(axes))]]).where(key("a") < key("b"))
    if days is not None:
        pairs = pairs.where(F.abs(F.datediff(f"a_{day}", f"b_{day}")) <= days)
    distance = haversine_km("a_lat", "a_lon", "b_lat", "b_lon")
    return pairs.select(*[f"{side}_{name}" for side in "ab" for name in rows.columns], distance.alias("distance_km")).where(F.col("distance_km") <= km)
