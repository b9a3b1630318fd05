"""Crimes that belong together: series of like crimes, and burglaries that follow others nearby."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlens.functions.geo import EARTH_RADIUS_KM, is_located
from beatlens.functions.labels import method_codes
from beatlens.operators.components import connected_components
from beatlens.operators.nearby import neighbourhoods
from beatlens.sources.storage import new_run_folder, write_parquet

BURGLARY = "310"
DISTANCE_BANDS_METRES = (100, 200, 400)
# Days between two crimes, by the last day of each band.
TIME_BANDS_DAYS = (7, 14, 28)
# Places compared at a time, and how many times the longest time band a group of days spans.
PLACE_BLOCK = 1000
SLOT_REACHES = 13
# For series: how many times as wide as a link a cell is, groups of crime codes, and pairs of rows held at a time.
SERIES_CELL_REACHES = 8
CRIME_GROUPS = 16
PAIRS_AT_A_TIME = 2_000_000


def _great_circle_km(lat: np.ndarray, lon: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Great-circle km between places given in radians."""
    a = np.sin((lat2 - lat) / 2) ** 2 + np.cos(lat) * np.cos(lat2) * np.sin((lon2 - lon) / 2) ** 2
    a = np.minimum(a, 1.0)
    return EARTH_RADIUS_KM * 2 * np.arctan2(np.sqrt(a), np.sqrt(1 - a))


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of ``a`` and ``b``, where each member's ``root`` is the lowest of its group."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (further := root[root]).tobytes() != root.tobytes():
            root[:] = further


def _link_cell(cell: pa.Table, km: float, days: int) -> pa.Table:
    """The linked reports of a cell, the lowest one that links within the cell lead to, and how many each is linked with directly.

    Only rows at home in the cell are counted for. Those of ``scattered`` reports may be at home in other cells too, so these reports
    get a row for each ``partner`` instead of a number.
    """
    names, codes = cell["incident_id"].combine_chunks().dictionary_encode(), cell["codes"].combine_chunks()
    order = pc.sort_indices(names.dictionary).to_numpy()
    reports, number = names.dictionary.take(order), np.argsort(order)[names.indices.to_numpy()]
    crime, code = (x.dictionary_encode().indices.to_numpy().astype(np.int64) for x in (cell["crm_cd"].combine_chunks(), codes.flatten()))
    phi, lam, day = np.radians(cell["lat"].to_numpy()), np.radians(cell["lon"].to_numpy()), cell["occurred_on"].cast(pa.int32()).to_numpy()
    home, scattered = cell["at_home"].to_numpy(), cell["scattered"].to_numpy()

    # One entry for each row and code; those that may be linked stand together, by day.
    row = pc.list_parent_indices(codes).to_numpy()
    span = int(day.max()) - int(day.min()) + 2 * days + 1
    when = (crime[row] * (code.max() + 1) + code) * span + (day[row] - int(day.min()) + days)
    by_time = np.argsort(when, kind="stable")
    row, when = row[by_time], when[by_time]
    own = np.flatnonzero(home[row])
    own = own[np.argsort(number[row[own]], kind="stable")]
    first, last = np.searchsorted(when, when[own] - days), np.searchsorted(when, when[own] + days, "right")

    root, links, seen = np.arange(len(reports)), np.zeros(len(reports), np.int64), np.zeros(len(reports), bool)
    listed = [np.zeros((2, 0), np.int64)]
    # All entries of a report stay in one batch, so that a link found by several codes or rows counts once.
    until, ends = np.cumsum(last - first), np.flatnonzero(np.diff(number[row[own]], append=-1)) + 1
    start = 0
    while start < len(own):
        done = until[start - 1] if start else 0
        stop = ends[max(np.searchsorted(until[ends - 1], done + PAIRS_AT_A_TIME, "right") - 1, np.searchsorted(ends, start, "right"))]
        times = last[start:stop] - first[start:stop]
        a = np.repeat(row[own[start:stop]], times)
        b = row[np.arange(times.sum()) + np.repeat(first[start:stop] - np.cumsum(times) + times, times)]
        other = number[a] != number[b]
        a, b = a[other], b[other]
        near = _great_circle_km(phi[a], lam[a], phi[b], lam[b]) <= km
        a, b = np.divmod(np.unique(number[a[near]] * len(reports) + number[b[near]]), len(reports))
        _merge(root, a, b)
        seen[a] = seen[b] = True
        links += np.bincount(a, minlength=len(reports))
        listed.append(np.stack([a, b])[:, np.isin(a, number[scattered])])
        start = stop
    a, b = np.concatenate(listed, axis=1)
    links[a] = 0
    linked = np.flatnonzero(seen)
    who, partner = np.r_[linked, a], pa.concat_arrays([pa.nulls(len(linked), pa.string()), reports.take(b)])
    return pa.table({"incident_id": reports.take(who), "lowest": reports.take(root[who]), "links": links[who], "partner": partner})


def linked_crime_series(reports: DataFrame, km: float = 1.0, days: int = 30) -> DataFrame:
    """Report numbers linked with others, the series that links form, and how many reports each is linked with directly.

    ``reports`` has ``crm_cd`` and ``mocodes`` beside the typed columns. Two report numbers are linked if rows of theirs have the
    same crime code, a method code in common, and lie within ``km`` and ``days`` of each other. A series is named by its lowest
    report number. Rows without a place, a day, a crime code or a method code link nothing; repeated rows change nothing.

    Links are counted and followed cell by cell and not listed, since their number grows with the square of the reports in a place.
    """
    known = F.col("incident_id").isNotNull() & F.col("occurred_on").isNotNull() & F.col("crm_cd").isNotNull()
    rows = reports.where(is_located() & known).select(
        "incident_id", "crm_cd", method_codes("mocodes").alias("codes"), "occurred_on", "lat", "lon"
    ).where(F.size("codes") > 0)
    seat, report = F.struct("crm_cd", "occurred_on", "lat", "lon"), Window.partitionBy("incident_id")
    rows = rows.withColumn("scattered", F.min(seat).over(report) != F.max(seat).over(report))
    # Crime codes share a few groups, as most have few reports in a cell.
    rows = rows.withColumn("crimes", F.pmod(F.hash("crm_cd"), F.lit(CRIME_GROUPS)))
    cells = neighbourhoods(rows, km, days, slot_reaches=SLOT_REACHES, cell_reaches=SERIES_CELL_REACHES, on=["crimes"])
    found = cells.applyInArrow(lambda cell: _link_cell(cell, km, days), "incident_id string, lowest string, links bigint, partner string")
    linked = found.groupBy("incident_id").agg(
        F.min("lowest").alias("lowest"), F.collect_set("lowest").alias("joined"), (F.sum("links") + F.countDistinct("partner")).alias("direct_links")
    )
    linked = write_parquet(linked, new_run_folder(reports.sparkSession, "crime_links"))
    # Cells that share a report continue each other's series.
    roots = connected_components(linked.where(F.size("joined") > 1).select(F.explode("joined").alias("a"), F.col("lowest").alias("b")))
    roots = roots.select(F.col("node").alias("lowest"), F.col("root").alias("series_id"))
    series = linked.join(roots, "lowest", "left").select("incident_id", F.coalesce("series_id", "lowest").alias("series_id"), "direct_links")
    sizes = series.groupBy("series_id").agg(F.count("*").alias("series_size"))
    return series.join(sizes, "series_id").select("incident_id", "series_id", "series_size", "direct_links")


def _band(value: Column, ends: Sequence[int]) -> Column:
    """The upper end of the band that holds the value, NULL beyond the last."""
    band = F.lit(None).cast("int")
    for end in reversed(ends):
        band = F.when(value <= end, F.lit(end)).otherwise(band)
    return band


def _metres(lat: np.ndarray, lon: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Great-circle metres between all places of one list and all of another, given in radians."""
    return 1000 * _great_circle_km(lat[:, None], lon[:, None], lat2, lon2)


def _count_near_repeats(cell: pa.Table) -> pa.Table:
    """For each band of distance and time, how many crimes lie so from each crime at home in the cell, itself included.

    Places are compared once, whatever their days: with a row of daily counts for each place, the sums over all days of all pairs of
    places are a matrix product.
    """
    lat, lon, n, home = (cell[name].to_numpy() for name in ("lat", "lon", "n", "at_home"))
    day = cell["occurred_on"].cast(pa.int32()).to_numpy()
    found = np.zeros((len(TIME_BANDS_DAYS), len(DISTANCE_BANDS_METRES) + 1))
    if home.any():
        order = np.lexsort((lon, lat))
        lat, lon, n, home, day = lat[order], lon[order], n[order].astype(float), home[order], day[order] - day.min()
        first = np.r_[True, (np.diff(lat) != 0) | (np.diff(lon) != 0)]
        place, phi, lam = np.cumsum(first) - 1, np.radians(lat[first]), np.radians(lon[first])
        longest, width = TIME_BANDS_DAYS[-1], int(day.max()) + 1
        starts = range(0, len(phi), PLACE_BLOCK)

        def daily(start: int, rows: np.ndarray) -> np.ndarray:
            table = np.zeros((min(PLACE_BLOCK, len(phi) - start), width))
            table[place[rows] - start, day[rows]] = n[rows]
            return table

        for a in starts:
            in_a = np.arange(*np.searchsorted(place, [a, a + PLACE_BLOCK]))
            if not home[in_a].any():
                continue
            own = daily(a, in_a[home[in_a]])
            for b in starts:
                band = np.searchsorted(DISTANCE_BANDS_METRES, _metres(*(x[k : k + PLACE_BLOCK] for k in (a, b) for x in (phi, lam))))
                if band.min() == len(DISTANCE_BANDS_METRES):
                    continue
                others = daily(b, np.arange(*np.searchsorted(place, [b, b + PLACE_BLOCK])))
                until = np.cumsum(np.pad(others, ((0, 0), (longest + 1, longest))), axis=1)
                for k, days in enumerate(TIME_BANDS_DAYS):
                    around = until[:, longest + 1 + days :][:, :width] - until[:, longest - days :][:, :width]
                    found[k] += np.bincount(band.ravel(), (own @ around.T).ravel(), found.shape[1])
    found = np.diff(found[:, :-1], axis=0, prepend=0).astype(np.int64)
    metres, days = np.tile(DISTANCE_BANDS_METRES, len(found)), np.repeat(TIME_BANDS_DAYS, found.shape[1])
    return pa.table({"max_metres": pa.array(metres, pa.int32()), "max_days": pa.array(days, pa.int32()), "times": found.ravel()})


def near_repeats(reports: DataFrame, crime_code: str = BURGLARY) -> DataFrame:
    """Pairs of crimes of one code by distance and days apart, against the number expected if the two were unrelated.

    ``reports`` has ``crm_cd`` beside the typed columns. Always a row for each band of distance and of time. Crimes are counted by
    place and day before they are paired, and pairs of places or of days alone follow from such counts too: a place or a day
    with very many crimes is one row. Pairs near in both are summed up cell by cell and never listed.
    """
    crimes = reports.where(is_located() & F.col("occurred_on").isNotNull() & (F.col("crm_cd") == crime_code))
    crimes = crimes.select("incident_id", "occurred_on", "lat", "lon").distinct()
    counts = write_parquet(
        crimes.groupBy("lat", "lon", "occurred_on").agg(F.count("*").alias("n")), new_run_folder(reports.sparkSession, "near_repeats")
    )
    within = lambda rows: rows.select((F.col("n") * (F.col("n") - 1) / 2).cast("bigint").alias("pairs"))
    total = lambda rows, *keys: rows.groupBy(*keys).agg(F.sum("pairs").alias("pairs"))
    nearest, soonest = F.lit(DISTANCE_BANDS_METRES[0]).alias("max_metres"), F.lit(TIME_BANDS_DAYS[0]).alias("max_days")

    def near_in_both(rows: DataFrame) -> DataFrame:
        cells = neighbourhoods(rows, DISTANCE_BANDS_METRES[-1] / 1000, TIME_BANDS_DAYS[-1], slot_reaches=SLOT_REACHES)
        found = cells.applyInArrow(_count_near_repeats, "max_metres int, max_days int, times bigint")
        # Each pair is found from both of its crimes, and each crime finds itself.
        found = found.union(rows.select(nearest, soonest, -F.col("n")))
        return found.groupBy("max_metres", "max_days").agg(F.expr("sum(times) div 2").alias("pairs"))

    # Whatever their days: as if all crimes were of one day.
    places = counts.groupBy("lat", "lon").agg(F.sum("n").alias("n")).withColumn("occurred_on", F.date_from_unix_date(F.lit(0)))
    by_distance = near_in_both(places).where(F.col("max_days") == TIME_BANDS_DAYS[0]).select("max_metres", F.col("pairs").alias("near"))

    dates = counts.groupBy("occurred_on").agg(F.sum("n").alias("n"))
    later = dates.select(F.explode(F.sequence(F.lit(1), F.lit(TIME_BANDS_DAYS[-1]))).alias("apart"), "occurred_on", F.col("n").alias("m"))
    later = later.select("apart", "m", F.date_sub("occurred_on", F.col("apart")).alias("occurred_on"))
    by_time = within(dates).select(soonest, "pairs").union(
        dates.join(later, "occurred_on").select(_band(F.col("apart"), TIME_BANDS_DAYS).alias("max_days"), (F.col("n") * F.col("m")).alias("pairs"))
    )
    by_time = total(by_time, "max_days").withColumnRenamed("pairs", "soon")

    both = near_in_both(counts)

    bands = F.array(*[F.struct(F.lit(m).alias("max_metres"), F.lit(d).alias("max_days")) for m in DISTANCE_BANDS_METRES for d in TIME_BANDS_DAYS])
    crowd = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("double").alias("n")).select((F.col("n") * (F.col("n") - 1) / 2).alias("all"), F.inline(bands))
    known = lambda name: F.coalesce(name, F.lit(0))
    expected = known("near").cast("double") * known("soon") / F.nullif("all", F.lit(0.0))
    joined = crowd.join(by_distance, "max_metres", "left").join(by_time, "max_days", "left").join(both, ["max_metres", "max_days"], "left")
    return joined.select("max_metres", "max_days", known("pairs").alias("pair_count"), expected.alias("expected_pairs")).withColumn(
        "ratio", F.col("pair_count") / F.nullif("expected_pairs", F.lit(0.0))
    )
