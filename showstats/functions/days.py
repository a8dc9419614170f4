"""Day arithmetic on columns.

Source timestamps are ``timestamp_ntz`` wall-clock readings in business time,
so their calendar day is simply ``to_date``. ``to_date`` keeps a day filter
pushable to the Parquet scan as a range; ``date_trunc`` would not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from showstats.spec import DEFAULT_OFFSET_SECONDS

SECONDS_PER_DAY = 86400


def day_of(ts: Column | str) -> Column:
    """Calendar day of a wall-clock timestamp, no shift."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def shifted_day(ts: Column | str, hours: int) -> Column:
    """Calendar day of a wall-clock timestamp moved ``hours`` ahead."""
    col = F.col(ts) if isinstance(ts, str) else ts
    if hours == 0:
        return F.to_date(col)
    return F.to_date(col + F.make_dt_interval(F.lit(0), F.lit(hours)))


def wall_micros(ts: str) -> Column:
    """Microseconds of a wall-clock timestamp since 1970-01-01 00:00, whatever the session's time zone."""
    minutes = (F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), F.col(ts)) * 1_000_000).cast("long")


def epoch_to_day(epoch_seconds: Column | str, offset_seconds: int = DEFAULT_OFFSET_SECONDS) -> Column:
    """Business day of an epoch-second instant: floor((s + offset) / 86400) days after 1970-01-01.

    Integer arithmetic with ``pmod`` floors negative instants correctly.
    """
    col = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    local = col + F.lit(offset_seconds)
    days = (local - F.pmod(local, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def day_key(day: Column | str, offset_seconds: int = DEFAULT_OFFSET_SECONDS) -> Column:
    """Epoch seconds of the day's midnight at the business offset, in 64 bits."""
    col = F.col(day) if isinstance(day, str) else day
    return F.unix_date(col).cast("long") * F.lit(SECONDS_PER_DAY) - F.lit(offset_seconds)


def epoch_day_bounds(day, offset_seconds: int = DEFAULT_OFFSET_SECONDS) -> tuple[int, int]:
    """Half-open epoch-second range [lo, hi) of a business day, for range filters."""
    import datetime as _dt

    lo = (day - _dt.date(1970, 1, 1)).days * SECONDS_PER_DAY - offset_seconds
    return lo, lo + SECONDS_PER_DAY
