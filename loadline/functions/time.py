"""Zone-free arithmetic on ``timestamp_ntz`` values.

Casting a zone-less timestamp to an instant would route it through the session
time zone and shift wall-clock times that fall in a daylight-saving gap. These
helpers use interval arithmetic on the wall clock instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` as decimal seconds with microsecond fraction."""
    return (end - start).cast("interval second").cast("decimal(20,6)")


def timestamp_to_micros(c: Column) -> Column:
    """Microseconds of a zone-less timestamp since 1970-01-01 00:00:00."""
    return (seconds_between(F.expr(_EPOCH), c) * F.lit(1_000_000)).cast("bigint")


def micros_to_timestamp(c: Column) -> Column:
    """Inverse of :func:`timestamp_to_micros`; fractional input is rounded."""
    secs = F.round(c.cast("double")).cast("decimal(20,0)") / F.lit(1_000_000)
    return F.expr(_EPOCH) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))
