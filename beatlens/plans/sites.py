"""Where further police stations would bring crimes nearest to a station."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.functions.geo import EARTH_RADIUS_KM, grid_cell, haversine_km, is_located, on_globe_km
from beatlens.operators.stations import with_nearest_station
from beatlens.sources.storage import new_run_folder, write_parquet

# Farther than any two places on the globe: the distance where there is no station yet.
FARTHEST_KM = math.ceil(math.pi * EARTH_RADIUS_KM) + 1.0
CELLS_PER_DEGREE = 100
# Candidates measured first in each later step; their best rules out most of the others.
LIKELY_SITES = 32
MEAN_DECIMALS = 9
CHOSEN = "step int, cell_lat int, cell_lon int, mean_km double, incidents_gained bigint"


def _gains(places: DataFrame, sites: DataFrame) -> DataFrame:
    """``sites`` with ``gain``, the km that they would save all incidents together, and ``gained``, the incidents nearer to them.

    ``places`` has ``km``, the distance to the nearest station so far. Only nearer sites matter, so a place meets those of
    the cubes around it, which are as large as its distance asks for: sizes go up in powers of two.
    """
    levels = F.sequence(F.lit(0), F.lit(math.ceil(math.log2(FARTHEST_KM))))
    cube = lambda value, level: F.floor(value / (4 * F.pow(F.lit(2.0), level)))
    level = F.greatest(F.ceil(F.log2("km")), F.lit(0)).cast("int")
    homes = places.where("km > 0").withColumn("_level", level)
    guests = sites.withColumn("_level", F.explode(levels))
    for axis, (home, guest) in enumerate(zip(on_globe_km("lat", "lon"), on_globe_km("site_lat", "site_lon"))):
        reach = F.pow(F.lit(2.0), F.col("_level"))
        homes = homes.withColumn(f"_cube{axis}", cube(home, F.col("_level")))
        guests = guests.withColumn(f"_cube{axis}", F.explode(F.sequence(cube(guest - reach, F.col("_level")), cube(guest + reach, F.col("_level")))))
    met = homes.join(guests, ["_level", "_cube0", "_cube1", "_cube2"]).withColumn("_to_site", haversine_km("lat", "lon", "site_lat", "site_lon"))
    sums = met.where("_to_site < km").groupBy("cell_lat", "cell_lon").agg(F.sum(F.col("n") * (F.col("km") - F.col("_to_site"))).alias("gain"), F.sum("n").alias("gained"))
    found = sites.select("cell_lat", "cell_lon", "site_lat", "site_lon").join(sums, ["cell_lat", "cell_lon"], "left")
    return found.withColumns({"gain": F.coalesce("gain", F.lit(0.0)), "gained": F.coalesce("gained", F.lit(0))})


def new_station_sites(incidents: DataFrame, stations: DataFrame, k: int = 3) -> DataFrame:
    """``k`` grid cells for further stations, chosen one after another, each bringing the mean distance down most.

    A site is its cell's centre; every cell with an incident is a candidate. Means equal to nine decimals go to the lowest cell.
    A site never saves more in a later step than in the first, so what it saved there bounds what it can save now:
    later steps measure the likeliest sites, and then only those whose bound could still beat the best of them. Incidents
    are counted by place first. Fewer rows come out only where candidates run out.
    """
    spark, folder = incidents.sparkSession, new_run_folder(incidents.sparkSession, "station_sites")
    counted = incidents.where(is_located()).groupBy("lat", "lon").agg(F.count("*").alias("n"))
    placed = with_nearest_station(counted, stations)
    places = write_parquet(placed.select("lat", "lon", "n", F.coalesce("nearest.distance_km", F.lit(FARTHEST_KM)).alias("km")), f"{folder}/places-0")
    centre = lambda cell: (F.col(cell) + 0.5) / CELLS_PER_DEGREE
    cells = places.select(grid_cell("lat", CELLS_PER_DEGREE).alias("cell_lat"), grid_cell("lon", CELLS_PER_DEGREE).alias("cell_lon")).dropna().distinct()
    cells = cells.withColumns({"site_lat": centre("cell_lat"), "site_lon": centre("cell_lon")})
    left = write_parquet(_gains(places, cells), f"{folder}/sites")
    chosen: list[tuple] = []
    for step in range(1, k + 1):
        count, total = places.agg(F.sum("n"), F.sum(F.col("n") * F.col("km"))).first()
        mean: Column = (F.lit(total) - F.col("gain")) / F.lit(count)
        order = [F.round(mean, MEAN_DECIMALS), "cell_lat", "cell_lon"]
        measured = left
        if step > 1:
            likely = write_parquet(_gains(places, left.orderBy(F.desc("gain"), "cell_lat", "cell_lon").limit(LIKELY_SITES)), f"{folder}/likely-{step}")
            least = likely.agg(F.min(order[0])).first()[0]
            others = left.where(order[0] <= F.lit(least)).join(likely.select("cell_lat", "cell_lon"), ["cell_lat", "cell_lon"], "left_anti")
            measured = likely.unionByName(_gains(places, others))
        best = measured.withColumn("mean_km", mean).orderBy(*order).first()
        if best is None:
            break
        chosen.append((step, best.cell_lat, best.cell_lon, best.mean_km, best.gained))
        to_site = haversine_km(F.col("lat"), F.col("lon"), F.lit(best.site_lat), F.lit(best.site_lon))
        places = write_parquet(places.withColumn("km", F.least("km", to_site)), f"{folder}/places-{step}")
        left = left.where((F.col("cell_lat") != best.cell_lat) | (F.col("cell_lon") != best.cell_lon))
    return spark.createDataFrame(chosen, CHOSEN)
