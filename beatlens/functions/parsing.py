"""Text-to-value parsing for the raw report exports.

Every raw column arrives as text. These expressions turn text into typed
values with one strict rule each and give NULL for anything else, so malformed
rows never fail a job and never depend on the session's ANSI setting. Each is a
plain Catalyst expression (regex guard plus ``try_`` conversion), so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z, the very end of the text; $ would also match before a final line break.
# The report date layout MM/dd/yyyy hh:mm:ss AM (e.g. "03/01/2015 12:00:00 AM") as a
# pattern: month 01-12, day 01-31, a four-digit year other than 0000, a 12-hour clock
# (hour 01-12, minutes and seconds 00-59), upper-case AM or PM.
REPORT_DATE_SHAPE = (
    r"^(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/(?!0000)[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)\z"
)
# An optional minus followed by digits only.
INTEGER_SHAPE = r"^-?[0-9]+\z"
# Plain decimal text: optional minus, digits, optional fraction.
DECIMAL_SHAPE = r"^-?[0-9]+(\.[0-9]+)?\z"
# What is left of a money amount once everything but digits and dots is removed:
# at least one digit and at most one dot.
MONEY_DIGITS_SHAPE = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_report_date(text: Column | str) -> Column:
    """Date of a ``MM/dd/yyyy hh:mm:ss AM`` text; NULL for any other text or an impossible date.

    Once the pattern has checked the layout, the date fields are reassembled as
    ISO text and cast, which uses Spark's hand-written date parser instead of a
    pattern formatter (about a third faster); the cast rejects impossible days
    such as 02/30.
    """
    t = _col(text)
    iso = F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 1, 2), F.lit("-"), F.substring(t, 4, 2))
    return F.when(t.rlike(REPORT_DATE_SHAPE), iso.try_cast("date"))


def parse_integer(text: Column | str) -> Column:
    """32-bit integer written as an optional minus and digits ('0830' is 830); else NULL."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_SHAPE), t.try_cast("int"))


def parse_decimal(text: Column | str) -> Column:
    """Double written as plain decimal text ('33.9180' and '33.918' are equal); else NULL."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_SHAPE), t.try_cast("double"))


def parse_money(text: Column | str) -> Column:
    """Amount in a money text after dropping all but digits and dots.

    '$1,234,567.50' is 1234567.5 and '-$500' is 500.0 (the sign is dropped with
    the other characters); text without digits or with two dots gives NULL.
    """
    digits = F.regexp_replace(_col(text), r"[^0-9.]", "")
    return F.when(digits.rlike(MONEY_DIGITS_SHAPE), digits.try_cast("double"))


def fails_to_parse(raw: Column, parsed: Column) -> Column:
    """True when the raw text is present but its parsed value is NULL."""
    return raw.isNotNull() & parsed.isNull()
