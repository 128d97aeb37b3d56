"""Numeric coercion of text and doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text_to_double(c: Column | str) -> Column:
    """The number a text spells after trimming edge spaces (``2``, ``2.0``,
    `` 1.5``), else null. Words such as ``NaN`` or ``5d`` are not numbers here."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def whole_number_to_long(d: Column | str) -> Column:
    """A double that is a whole number, as a long; null for fractions, NaN and null."""
    d = _col(d)
    return F.when(~F.isnan(d) & (d == F.floor(d)) & (F.abs(d) < 9.2e18), d.cast("long"))


def whole_number_to_int(d: Column | str) -> Column:
    """As ``whole_number_to_long``, but null also for what an int can't hold."""
    return whole_number_to_long(d).try_cast("int")


def coerce_int(c: Column | str) -> Column:
    """Lenient integer reading of text: ``25`` and ``25.0`` give 25; junk and
    fractions give null."""
    return whole_number_to_long(decimal_text_to_double(c))


def cast_int_strict(d: Column | str, name: str = "value") -> Column:
    """Cast a double holding whole numbers to long; a fraction raises an error."""
    d = _col(d)
    return (F.when(d.isNull() | F.isnan(d), F.lit(None).cast("long"))
            .when(d == F.floor(d), d.cast("long"))
            .otherwise(F.raise_error(F.concat(F.lit(f"{name} is not a whole number: "), d.cast("string"))).cast("long")))


def nan_to_null(d: Column | str) -> Column:
    """Floating-point NaN becomes null."""
    d = _col(d)
    return F.when(~F.isnan(d), d)
