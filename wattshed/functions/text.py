"""Strict parsers for numeric and timestamp strings. Invalid input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattshed.functions.numbers import finite_or_null

# Spark's casts also accept "1d", "0x1p3", "inf" and date-only strings, so validate the format first.
_INTEGER = r"^ *+[+-]?\d++ *+\z"
_DECIMAL = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_TIME = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign. Surrounding spaces are allowed."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent. Surrounding spaces are allowed."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` with up to six fractional digits as a timestamp without a time zone."""
    return F.when(text.rlike(_TIME), text.try_cast("timestamp_ntz"))
