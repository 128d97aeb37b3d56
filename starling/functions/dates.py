"""Timestamp parsing without a time zone.

Timestamps are built with ``try_make_timestamp_ntz`` from the parts a pattern
captures, so a parse never depends on the session time zone (no daylight-saving
gap can move a wall-clock time) and an impossible date such as 02/30 gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source format, M/d/yyyy h:mm:ss AM|PM, with one or two digits for month,
# day and hour and either letter case for the marker.
SOURCE_FORMAT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2}) ([AaPp][Mm])\z"
# M/d/yyyy H:mm:ss, 24-hour clock.
US_24H = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})\z"
# yyyy-MM-dd HH:mm:ss
ISO_TIMESTAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
# M/d/yyyy
US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
# yyyy-MM-dd
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"

LENIENT_FORMS = ("source", "us_24h", "iso_timestamp", "us_date", "iso_date")


def _part(c: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(c, pattern, i).try_cast("int")


def _make(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    # Spark would read second 60 as the next minute.
    return F.when(s.between(0, 59), F.try_make_timestamp_ntz(y, mo, d, h, mi, s.cast("decimal(16,6)")))


def _source_form(c: Column) -> Column:
    h12 = _part(c, SOURCE_FORMAT, 4)
    pm = F.upper(F.regexp_extract(c, SOURCE_FORMAT, 7)) == "PM"
    hour = F.pmod(h12, F.lit(12)) + F.when(pm, 12).otherwise(0)
    ts = _make(_part(c, SOURCE_FORMAT, 3), _part(c, SOURCE_FORMAT, 1), _part(c, SOURCE_FORMAT, 2),
               hour, _part(c, SOURCE_FORMAT, 5), _part(c, SOURCE_FORMAT, 6))
    return F.when(c.rlike(SOURCE_FORMAT) & h12.between(1, 12), ts)


def _us_24h(c: Column) -> Column:
    ts = _make(_part(c, US_24H, 3), _part(c, US_24H, 1), _part(c, US_24H, 2),
               _part(c, US_24H, 4), _part(c, US_24H, 5), _part(c, US_24H, 6))
    return F.when(c.rlike(US_24H), ts)


def _iso_timestamp(c: Column) -> Column:
    ts = _make(_part(c, ISO_TIMESTAMP, 1), _part(c, ISO_TIMESTAMP, 2), _part(c, ISO_TIMESTAMP, 3),
               _part(c, ISO_TIMESTAMP, 4), _part(c, ISO_TIMESTAMP, 5), _part(c, ISO_TIMESTAMP, 6))
    return F.when(c.rlike(ISO_TIMESTAMP), ts)


def _us_date(c: Column) -> Column:
    zero = F.lit(0)
    ts = _make(_part(c, US_DATE, 3), _part(c, US_DATE, 1), _part(c, US_DATE, 2), zero, zero, zero)
    return F.when(c.rlike(US_DATE), ts)


def _iso_date(c: Column) -> Column:
    zero = F.lit(0)
    ts = _make(_part(c, ISO_DATE, 1), _part(c, ISO_DATE, 2), _part(c, ISO_DATE, 3), zero, zero, zero)
    return F.when(c.rlike(ISO_DATE), ts)


_FORMS = {
    "source": _source_form,
    "us_24h": _us_24h,
    "iso_timestamp": _iso_timestamp,
    "us_date": _us_date,
    "iso_date": _iso_date,
}


def parse_timestamp_lenient(c: Column | str, forms=LENIENT_FORMS) -> Column:
    """Lenient parse: edge spaces trimmed, the first form that gives a valid
    timestamp wins; anything else, including impossible dates, is null."""
    c = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.coalesce(*[_FORMS[f](c) for f in forms], F.lit(None).cast("timestamp_ntz"))


def is_source_format(c: Column | str) -> Column:
    """True only for text exactly in the source format (no other spaces) that
    names a real date and time; false otherwise, including for null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(_source_form(c).isNotNull(), F.lit(False))


def parse_timestamp_source_format(c: Column | str, strict: bool = True) -> Column:
    """Parse text in the exact source format. With ``strict`` any non-null text
    that does not parse raises an error; otherwise it becomes null."""
    c = F.col(c) if isinstance(c, str) else c
    ts = _source_form(c)
    if not strict:
        return ts
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).when(ts.isNotNull(), ts).otherwise(
        F.raise_error(F.concat(F.lit("timestamp not in source format: "), c)).cast("timestamp_ntz"))
