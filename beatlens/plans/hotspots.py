"""Places and months where crime rose far more than the city's trend and chance explain."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatlens.functions.geo import grid_cell, is_located

MONTHS_BEFORE = 12
NEGLIGIBLE = 1e-18
LEAST_CHANCE = 1e-300


def chance_of_at_least(hits: np.ndarray, trials: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """The chance of at least ``hits`` (from 1) hits in so many independent trials; 0 below 1e-300.

    Adds up the terms of the shorter tail, from the largest on, until they no longer matter.
    """
    log_factorial = np.frompyfunc(lambda n: math.lgamma(n + 1), 1, 1)
    above = hits > trials * chance
    at = np.where(above, hits, hits - 1).astype(np.float64)
    certain = chance >= 1
    odds = np.where(certain, 1.0, chance / np.where(certain, 1.0, 1 - chance))
    ways = (log_factorial(trials) - log_factorial(at) - log_factorial(trials - at)).astype(np.float64)
    term = np.exp(ways + at * np.log(np.where(certain, 0.5, chance)) + (trials - at) * np.log1p(-np.where(certain, 0.5, chance)))
    total = np.zeros(len(term))
    while (term > NEGLIGIBLE * total).any():
        total += term
        with np.errstate(divide="ignore"):
            term = term * np.where(above, (trials - at) / (at + 1) * odds, at / (trials - at + 1) / odds)
        at += np.where(above, 1, -1)
    tail = np.where(certain, 1.0, np.where(above, total, 1 - total))
    return np.where(tail < LEAST_CHANCE, 0.0, np.clip(tail, 0, 1))


def emerging_hotspots(incidents: DataFrame, level: float = 0.05) -> DataFrame:
    """For each grid cell and month with a crime: how unlikely the month's number around the cell is, given the year before.

    The crimes of a cell and its eight neighbours over thirteen months are expected to fall in the last month as the whole city's
    do. ``is_hotspot`` allows for the number of cells and months looked at: in even data, one false alarm in 1 / ``level`` runs.
    A crime is a report number, day and cell, so repeated rows change nothing. All but the first count works on counts per
    cell and month.
    """
    month = 12 * F.year("occurred_on") + F.month("occurred_on") - 1
    crimes = incidents.where(is_located() & F.col("occurred_on").isNotNull()).select(
        "incident_id", "occurred_on", grid_cell("lat").alias("cell_lat"), grid_cell("lon").alias("cell_lon")
    ).where("cell_lat is not null and cell_lon is not null").distinct()
    counts = crimes.groupBy("cell_lat", "cell_lon", month.alias("month")).agg(F.count("*").alias("n"))

    around = F.sequence(F.lit(-1), F.lit(1))
    spread = counts.select("cell_lat", F.explode(around).alias("up"), "cell_lon", "month", "n").select("*", F.explode(around).alias("right"))
    blocks = spread.groupBy((F.col("cell_lat") + F.col("up")).alias("cell_lat"), (F.col("cell_lon") + F.col("right")).alias("cell_lon"), "month").agg(
        F.sum("n").alias("observed"), F.max((F.col("up") == 0) & (F.col("right") == 0)).alias("own")
    )
    year = lambda window: window.orderBy("month").rangeBetween(-MONTHS_BEFORE, 0)
    blocks = blocks.withColumn("all", F.sum("observed").over(year(Window.partitionBy("cell_lat", "cell_lon")))).where("own")
    # Cells are counted along with crimes: a count of its own would read and type every report again.
    city = counts.groupBy("month").agg(F.sum("n").alias("n"), F.count("*").alias("cells"))
    # One row a month, so the windows without a key hold few.
    months = Window.partitionBy(F.lit(0))
    city = city.select("month", (F.col("n") / F.sum("n").over(year(months))).alias("share"), F.sum("cells").over(months).alias("tests"))

    @F.pandas_udf("double")
    def tail(hits: pd.Series, trials: pd.Series, chance: pd.Series) -> pd.Series:
        return pd.Series(chance_of_at_least(hits.to_numpy(), trials.to_numpy(), chance.to_numpy()))

    return blocks.join(city, "month").withColumn("p_value", tail("observed", "all", "share")).select(
        "cell_lat", "cell_lon", F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"), "observed",
        (F.col("all") * F.col("share")).alias("expected"), "p_value", (F.col("p_value") * F.col("tests") < level).alias("is_hotspot"),
    )
