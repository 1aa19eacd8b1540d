"""Helpers for UTC ``TIMESTAMP_NTZ`` values, the timestamp format used by topics and logs.

Unlike casts between ``TIMESTAMP`` and ``TIMESTAMP_NTZ``, these functions do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_utc(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP`` to a UTC ``TIMESTAMP_NTZ``."""
    return from_epoch_micros(F.unix_micros(timestamp))


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a UTC ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def epoch_micros(utc_timestamp: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to microseconds since the Unix epoch.

    ``timestamp_diff`` would shift timestamps that fall in the session time zone's daylight saving gap.
    """
    return F.call_function(
        "div", utc_timestamp - _epoch(), F.expr("INTERVAL 1 MICROSECOND")
    )


def utc_now() -> Column:
    """Return the query start time as a UTC ``TIMESTAMP_NTZ``."""
    return as_utc(F.current_timestamp())


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
