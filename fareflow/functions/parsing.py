"""Lenient typing of ride text fields.

Ride history arrives as CSV text and feed timestamps as free text.  These
expressions turn a text value into a typed one when it is well formed and
into null otherwise, so a bad field never stops a job.  All of them run in
the JVM (regular expressions and ``try_cast``), inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point with fraction,
# optional exponent.  Decimal commas, currency signs and words do not match.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# A whole number: optional sign and digits ('123.0' does not match).
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# yyyy-MM-dd, optionally a space or 'T' and HH:mm[:ss[.fraction]], optionally
# 'Z' or a +HH:mm / -HH:mm offset.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


# White space removed around values: space, tab, LF, VT, FF, CR.
BLANKS = " \t\n\u000b\f\r"

# The canonical ride time, yyyy-MM-dd HH:mm:ss (or with 'T'), parsed directly.
CANONICAL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF)."""
    return F.trim(text, F.lit(BLANKS))


def parse_number(text: Column) -> Column:
    """Double value of a well-formed finite decimal text, else null."""
    t = strip_blanks(text)
    value = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value)


def parse_driver(text: Column) -> Column:
    """32-bit driver number from a whole-number text, else null."""
    t = strip_blanks(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_event_time(text: Column) -> Column:
    """Event time of an ISO-like text, read as UTC unless it carries an offset.

    A date alone means midnight; a missing seconds field means ``:00``.
    Anything that is not a valid calendar time gives null.  The text is
    rewritten with an explicit zone before the cast, so the result does not
    depend on the session time zone.
    """
    t = strip_blanks(text)
    canonical = F.concat(t, F.lit("Z")).try_cast("timestamp")
    date = F.regexp_extract(t, TIMESTAMP_PATTERN, 1)
    hm = F.regexp_extract(t, TIMESTAMP_PATTERN, 2)
    sec = F.regexp_extract(t, TIMESTAMP_PATTERN, 3)
    zone = F.regexp_extract(t, TIMESTAMP_PATTERN, 4)
    iso = F.concat(
        date,
        F.lit("T"),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.when(sec == "", F.lit(":00")).otherwise(sec),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.when(t.rlike(CANONICAL_TIME_PATTERN), canonical).when(
        t.rlike(TIMESTAMP_PATTERN), iso.try_cast("timestamp")
    )
