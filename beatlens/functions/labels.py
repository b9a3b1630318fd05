"""Labelling rules: victim descent, part of the day, victim age band, weapon class."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Victim descent codes of the crime report exports and their labels.
DESCENT_LABELS = {
    "A": "Other Asian",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latin/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "X": "Unknown",
    "Z": "Asian Indian",
}

# Parts of the day as half-open HHMM ranges; every other integer is Night.
DAY_PARTS = (("Morning", 500, 1200), ("Afternoon", 1200, 1700), ("Evening", 1700, 2100))
NIGHT = "Night"

# Victim age bands, inclusive bounds; NULL or non-positive ages are 'unknown'.
AGE_BANDS = (("1-17", 1, 17), ("18-29", 18, 29), ("30-44", 30, 44), ("45-64", 45, 64))
OLDEST_BAND = "65+"
UNKNOWN_AGE = "unknown"

# Report statuses that mean an arrest was made (adult and juvenile arrest).
ARREST_STATUSES = ("AA", "JA")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def descent_label(code: Column | str) -> Column:
    """Label of a one-letter descent code, case-sensitive; other codes pass through, NULL stays NULL."""
    c = _col(code)
    lookup = F.create_map(*[F.lit(v) for v in chain.from_iterable(DESCENT_LABELS.items())])
    return F.coalesce(F.try_element_at(lookup, c), c)


def day_part(hhmm: Column | str) -> Column:
    """Part of the day of an HHMM integer; NULL time gives NULL, any other integer outside the ranges is Night."""
    t = _col(hhmm)
    label = F.when(t.isNull(), F.lit(None).cast("string"))
    for name, low, high in DAY_PARTS:
        label = label.when((t >= low) & (t < high), F.lit(name))
    return label.otherwise(F.lit(NIGHT))


def age_band(age: Column | str) -> Column:
    """Victim age band: 'unknown' for NULL or age <= 0, then 1-17, 18-29, 30-44, 45-64, 65+."""
    a = _col(age)
    band = F.when(a.isNull() | (a <= 0), F.lit(UNKNOWN_AGE))
    for name, low, high in AGE_BANDS:
        band = band.when((a >= low) & (a <= high), F.lit(name))
    return band.otherwise(F.lit(OLDEST_BAND))


def method_codes(text: Column | str) -> Column:
    """The distinct modus operandi codes of a text that separates them by white space; NULL text gives NULL."""
    return F.array_distinct(F.filter(F.split(_col(text), r"\s+"), lambda code: code != ""))


def is_firearm(weapon_code: Column | str) -> Column:
    """Firearm weapon codes start with '1' (a text prefix, not a numeric range); NULL for a NULL code.

    Left NULL-propagating so that, used as a filter, it reaches a Parquet scan as StringStartsWith.
    """
    return _col(weapon_code).startswith("1")


def is_arrest(status: Column | str) -> Column:
    return F.coalesce(_col(status).isin(*ARREST_STATUSES), F.lit(False))


def descent_label_duckdb_sql(code: str) -> str:
    """The descent decoding as DuckDB SQL text (for reference queries)."""
    branches = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in DESCENT_LABELS.items())
    return f"(CASE {code} {branches} ELSE {code} END)"


def day_part_duckdb_sql(t: str) -> str:
    """The day-part rule as DuckDB SQL text (for reference queries)."""
    branches = " ".join(f"WHEN {t} >= {lo} AND {t} < {hi} THEN '{name}'" for name, lo, hi in DAY_PARTS)
    return f"(CASE WHEN {t} IS NULL THEN NULL {branches} ELSE '{NIGHT}' END)"
