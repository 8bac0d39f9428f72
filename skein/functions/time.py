"""Time labels computed from epoch arithmetic, so they do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _floor_div(x: Column, d: int) -> Column:
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(_floor_div(micros, MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour 0-23 of a timestamp."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.pmod(_floor_div(micros, MICROS_PER_HOUR), F.lit(24)).cast("int")


def day_label(ts: Column | str) -> Column:
    """``yyyy-MM-dd`` of the UTC date."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def hour_label(ts: Column | str) -> Column:
    """Two-digit UTC hour, ``00`` to ``23``."""
    return F.lpad(utc_hour(ts).cast("string"), 2, "0")


def utc_midnight(day: str) -> Column:
    """The instant at which a ``yyyy-MM-dd`` UTC day starts, as a timestamp literal."""
    return F.timestamp_seconds(F.unix_date(F.to_date(F.lit(day))).cast("long") * F.lit(86_400))


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Fractional epoch seconds to a timestamp, rounded to the nearest microsecond."""
    return F.timestamp_micros(F.round(seconds * F.lit(1_000_000)).cast("long"))
