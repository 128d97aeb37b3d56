"""Column expressions. Every function takes and returns ``pyspark.sql.Column``
objects built only from Spark's own functions, so they stay inside whole-stage
code generation."""

from starling.functions.text import strip_edges, normalize_text, MISSING_TOKENS, null_if_missing_token
from starling.functions.money import parse_money_range
from starling.functions.dates import parse_timestamp_lenient, parse_timestamp_source_format, is_source_format
from starling.functions.numbers import decimal_text_to_double, whole_number_to_long, coerce_int, cast_int_strict, nan_to_null

__all__ = [
    "strip_edges", "normalize_text", "MISSING_TOKENS", "null_if_missing_token",
    "parse_money_range",
    "parse_timestamp_lenient", "parse_timestamp_source_format", "is_source_format",
    "decimal_text_to_double", "whole_number_to_long", "coerce_int", "cast_int_strict", "nan_to_null",
]
