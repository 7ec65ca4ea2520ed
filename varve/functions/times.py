"""Date and time expressions that are independent of the session time zone.

Spark's ``date_format`` and ``date_trunc`` convert wall-clock times through the session time zone, which shifts
times that fall in a daylight saving gap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_literal(value: dt.date | None) -> Column:
    """Return a date literal. Unlike ``lit``, this bypasses Java's hybrid calendar, which omits some dates."""
    return F.lit(value and value.isoformat()).cast("date")


def timestamp_ntz_literal(value: dt.date | dt.datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp in UTC as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    micros = F.unix_micros(timestamp)
    utc_time = (
        timestamp_ntz_literal(dt.date(1970, 1, 1))
        + F.expr("INTERVAL 1 MICROSECOND") * micros
    )
    fraction = F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0")
    return F.concat(
        F.substring_index(utc_time.cast("string"), ".", 1), F.lit("."), fraction
    )


def truncate_to_hour(time: Column) -> Column:
    return F.make_timestamp_ntz(
        F.year(time), F.month(time), F.day(time), F.hour(time), F.lit(0), F.lit(0)
    )


def format_compact_timestamp(time: Column) -> Column:
    """Format a wall-clock time as ``yyyyMMdd_HHmmss``."""
    return F.translate(F.substring_index(time.cast("string"), ".", 1), " -:", "_")
