"""Column expressions shared by every analysis."""

from beatlens.functions.geo import EARTH_RADIUS_KM, grid_cell, haversine_km, is_located
from beatlens.functions.labels import (
    DESCENT_LABELS,
    age_band,
    day_part,
    descent_label,
    is_arrest,
    is_firearm,
)
from beatlens.functions.parsing import (
    fails_to_parse,
    parse_decimal,
    parse_integer,
    parse_money,
    parse_report_date,
)

__all__ = [
    "DESCENT_LABELS",
    "EARTH_RADIUS_KM",
    "age_band",
    "day_part",
    "descent_label",
    "fails_to_parse",
    "grid_cell",
    "haversine_km",
    "is_arrest",
    "is_firearm",
    "is_located",
    "parse_decimal",
    "parse_integer",
    "parse_money",
    "parse_report_date",
]
