"""Geographic expressions: great-circle distance and location checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used by the distance reports.
EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_chord(p1: Column, l1: Column, cos1: Column, p2: Column, l2: Column, cos2: Column) -> Column:
    """Half the straight line between two points of a globe of radius 1, given as for ``central_angle_km``.

    It grows with the great-circle distance and costs less, so it tells which of many points are near. NULL counts as the far side.
    """
    return F.sqrt(_half_chord_squared(p1, l1, cos1, p2, l2, cos2))


def _half_chord_squared(p1: Column, l1: Column, cos1: Column, p2: Column, l2: Column, cos2: Column) -> Column:
    a = F.pow(F.sin((p2 - p1) / 2), 2) + cos1 * cos2 * F.pow(F.sin((l2 - l1) / 2), 2)
    return F.least(a, F.lit(1.0))


def central_angle_km(p1: Column, l1: Column, cos1: Column, p2: Column, l2: Column, cos2: Column) -> Column:
    """Great-circle distance in km from latitudes and longitudes in radians and the latitudes' cosines, for callers that have them."""
    a = _half_chord_squared(p1, l1, cos1, p2, l2, cos2)
    return F.lit(EARTH_RADIUS_KM) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def haversine_km(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str, nullable: bool = True
) -> Column:
    """Great-circle distance in km between two points given in degrees.

    a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2), capped at 1 so that
    rounding near antipodes cannot produce NaN; km = R * 2 * atan2(sqrt(a), sqrt(1 - a)).
    Any NULL coordinate gives NULL.

    The cap is ``least(a, 1)``, which names ``a`` once: a CASE cap would let the
    optimiser copy the trigonometry into each branch and evaluate it four
    times. ``least`` skips NULLs, so NULL inputs are caught by a guard around
    the whole expression instead. Callers whose coordinates are known to be
    present pass ``nullable=False`` to drop the guard, which keeps the shared
    terms (radians and cosine of the report's latitude) eligible for
    common-subexpression elimination across many stations.
    """
    c1, o1, c2, o2 = _col(lat1), _col(lon1), _col(lat2), _col(lon2)
    p1, l1, p2, l2 = F.radians(c1), F.radians(o1), F.radians(c2), F.radians(o2)
    km = central_angle_km(p1, l1, F.cos(p1), p2, l2, F.cos(p2))
    if not nullable:
        return km
    return F.when(c1.isNotNull() & o1.isNotNull() & c2.isNotNull() & o2.isNotNull(), km)


def on_globe_km(lat: Column | str, lon: Column | str) -> tuple[Column, Column, Column]:
    """A point's place in space, as km from the Earth's centre along three axes.

    The straight line between two points is never longer than their great-circle distance.
    """
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    axes = F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)
    return tuple(F.lit(EARTH_RADIUS_KM) * axis for axis in axes)


def is_located(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """A report is located when both coordinates are present and non-zero (0 marks an unknown place)."""
    la, lo = _col(lat), _col(lon)
    return F.coalesce(la.isNotNull() & lo.isNotNull() & (la != 0) & (lo != 0), F.lit(False))


def grid_cell(degrees: Column | str, cells_per_degree: int = 100) -> Column:
    """Grid cell index of a coordinate: floor(cells_per_degree * value), on the decimal value.

    Doubles are converted to decimal through their shortest text form, so a
    coordinate written '33.91' lands in cell 3391 rather than 3390, and one written
    '33.91999999999' too. A number too large for any cell gives NULL.
    """
    exact = _col(degrees).try_cast("decimal(28,16)")
    return F.floor(exact * F.lit(cells_per_degree).cast("decimal(6,0)")).try_cast("int")


def haversine_km_duckdb_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """The same distance as DuckDB SQL text over the four named columns (for reference queries)."""
    a = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    capped = f"(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)"
    return f"(6371.0 * 2 * atan2(sqrt({capped}), sqrt(1 - {capped})))"
