"""Caller-supplied per-row functions applied as Arrow-batched Pandas UDFs.

The analyses compute day parts and distances with native Column expressions.
These wrappers exist for callers who want to plug in their own per-row Python
function; they run it over Arrow batches (one Python call per value, but no
row-at-a-time serialisation). The default functions reproduce the native rules
exactly, which the tests check.

The functions are built inside factories so that cloudpickle ships them by
value: Python workers need not have this package on their path.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from beatlens.functions.labels import DAY_PARTS, NIGHT


def default_day_part() -> Callable[[int | None], str | None]:
    """The day-part rule as a plain Python function of an HHMM integer."""

    parts, night = DAY_PARTS, NIGHT

    def day_part(t: int | None) -> str | None:
        return None if t is None else next((name for name, low, high in parts if low <= t < high), night)

    return day_part


def default_haversine() -> Callable[[float | None, float | None, float | None, float | None], float | None]:
    """Great-circle km as a plain Python function, with the same cap on ``a`` as the native expression."""
    import math

    def haversine(lat1, lon1, lat2, lon2):
        if lat1 is None or lon1 is None or lat2 is None or lon2 is None:
            return None
        p1, l1, p2, l2 = map(math.radians, (lat1, lon1, lat2, lon2))
        a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
        a = min(a, 1.0)
        return 6371.0 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a))

    return haversine


def _as_python_ints(s: pd.Series) -> list:
    return [None if pd.isna(v) else int(v) for v in s]


def _as_python_floats(s: pd.Series) -> list:
    return [None if pd.isna(v) else float(v) for v in s]


def integer_to_text_udf(fn: Callable[[int | None], str | None]) -> Callable[[Column], Column]:
    """Wrap a Python function of one integer (or None) returning text as a Pandas UDF."""

    @F.pandas_udf("string")
    def apply(values: pd.Series) -> pd.Series:
        return pd.Series([fn(v) for v in _as_python_ints(values)], dtype=object)

    return apply


def four_doubles_udf(fn: Callable[..., float | None]) -> Callable[[Column, Column, Column, Column], Column]:
    """Wrap a Python function of four doubles (or None) returning a double as a Pandas UDF."""

    @F.pandas_udf("double")
    def apply(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.Series:
        rows = zip(_as_python_floats(a), _as_python_floats(b), _as_python_floats(c), _as_python_floats(d))
        return pd.Series([fn(*r) for r in rows], dtype="float64")

    return apply
