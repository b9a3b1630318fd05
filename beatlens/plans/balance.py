"""Which station answers for which part of the city, so that none is overloaded and crimes stay close to theirs."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatlens.functions.geo import haversine_km
from beatlens.operators.stations import explode_station_distances, located_stations
from beatlens.plans.audits import grid_cell_counts
from beatlens.sources.storage import new_run_folder, write_parquet

CELLS_PER_DEGREE = 100
# Blocks of cells shared out at once. A city has fewer cells, so each is a block; cells of a larger region are put together.
MOST_BLOCKS = 10_000
UNITS_PER_KM = 1_000_000
SHARES = "block_lat int, block_lon int, fid bigint, first bigint, last bigint"


def share_out(km: np.ndarray, counts: np.ndarray, limit: int) -> np.ndarray:
    """How many of each block's ``counts`` go to each station, none above ``limit``, at the least total distance.

    ``km`` has a row per block and a column per station. All start at their nearest station. Then the surplus moves on, each
    time along the chain of stations that adds least distance, until no station is above the limit; such
    chains keep the total the least possible for the loads reached. Distances are whole millimetres, so sums are exact.
    """
    cost = np.rint(km * UNITS_PER_KM).astype(np.int64)
    blocks, stations = cost.shape
    unreachable = np.iinfo(np.int64).max // 4
    given = np.zeros((blocks, stations), np.int64)
    given[np.arange(blocks), cost.argmin(1)] = counts
    load = given.sum(0)
    # The cheapest block to hand from one station to another, and what that adds per incident.
    handed = np.zeros((stations, stations), np.int64)
    added = np.full((stations, stations), unreachable)
    stale = set(range(stations))
    while (load > limit).any():
        for station in stale:
            held = np.flatnonzero(given[:, station])
            added[station] = unreachable
            if len(held):
                extra = cost[held] - cost[held, station][:, None]
                handed[station] = held[extra.argmin(0)]
                added[station] = extra.min(0)
        reach = np.where(load > limit, 0, unreachable)
        source = np.full(stations, -1)
        while True:
            through = reach[:, None] + added
            nearer = through.min(0) < reach
            if not nearer.any():
                break
            source[nearer] = through.argmin(0)[nearer]
            reach = np.minimum(reach, through.min(0))
        end = int(np.where(load < limit, reach, unreachable).argmin())
        chain = [end]
        while source[chain[-1]] >= 0:
            chain.append(int(source[chain[-1]]))
        steps = [(start, stop, handed[start, stop]) for stop, start in zip(chain, chain[1:])]
        moved = min(load[chain[-1]] - limit, limit - load[end], *[given[block, start] for start, _, block in steps])
        for start, stop, block in steps:
            given[block, start] -= moved
            given[block, stop] += moved
        load[chain[-1]] -= moved
        load[end] += moved
        stale = set(chain)
    return given


def balanced_station_areas(incidents: DataFrame, stations: DataFrame, slack: float = 1.1) -> DataFrame:
    """Incidents of each grid cell shared out among the stations, with the km from the cell's centre.

    No station gets more than ``slack`` (1 or more) times an equal share, rounded up, and the total distance is the least
    possible, for up to ``MOST_BLOCKS`` cells; beyond that, neighbouring cells are shared out together and split in order. Only
    counts per block reach the driver. No rows come out without a station that has coordinates.
    """
    if slack < 1:
        raise ValueError("slack must be 1 or more, or the stations can't take all incidents")
    spark, folder = incidents.sparkSession, new_run_folder(incidents.sparkSession, "balanced_areas")
    cells = write_parquet(grid_cell_counts(incidents, CELLS_PER_DEGREE).dropna(), f"{folder}/cells")
    centre = lambda cell: (F.col(cell) + 0.5) / CELLS_PER_DEGREE
    cells = cells.withColumns({"lat": centre("cell_lat"), "lon": centre("cell_lon")})
    side = 1
    block = lambda: [F.floor(F.col(cell) / side).cast("int").alias(name) for cell, name in (("cell_lat", "block_lat"), ("cell_lon", "block_lon"))]
    while cells.select(*block()).distinct().count() > MOST_BLOCKS:
        side *= 2
    mean = lambda place: (F.sum(F.col(place) * F.col("incident_count")) / F.sum("incident_count")).alias(place)
    blocks = cells.groupBy(*block()).agg(mean("lat"), mean("lon"), F.sum("incident_count").alias("n"))
    located = located_stations(stations)
    found = explode_station_distances(blocks, located).toPandas()
    shares: list[tuple] = []
    if len(found):
        km = found.pivot(index=["block_lat", "block_lon", "n"], columns="fid", values="distance_km")
        counts = km.index.get_level_values("n").to_numpy()
        limit = math.ceil(Fraction(str(slack)) * int(counts.sum()) / len(km.columns))
        given = share_out(km.to_numpy(), counts, limit)
        last = given.cumsum(1)
        for row, column in zip(*given.nonzero()):
            lat, lon, _ = km.index[row]
            shares.append((int(lat), int(lon), int(km.columns[column]), int(last[row, column] - given[row, column]), int(last[row, column])))
    # A block's incidents are numbered cell by cell, and each station takes a run of them.
    upto = F.sum("incident_count").over(Window.partitionBy("block_lat", "block_lon").orderBy("cell_lat", "cell_lon"))
    numbered = cells.select("*", *block()).withColumn("upto", upto)
    taken = F.least("upto", "last") - F.greatest(F.col("upto") - F.col("incident_count"), "first")
    split = numbered.join(spark.createDataFrame(shares, SHARES), ["block_lat", "block_lon"]).withColumn("taken", taken).where("taken > 0")
    places = located.select("fid", F.col("lat").alias("station_lat"), F.col("lon").alias("station_lon"))
    return split.join(places, "fid").select(
        "cell_lat", "cell_lon", "fid", F.col("taken").alias("incident_count"), haversine_km("station_lat", "station_lon", "lat", "lon").alias("distance_km")
    )
