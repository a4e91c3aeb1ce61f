"""UTC calendar arithmetic on epoch-second columns, independent of the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
_EPOCH = _dt.date(1970, 1, 1)


def utc_day(seconds: Column) -> Column:
    """UTC date of an epoch-seconds column."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def midnight_epoch(day: str | _dt.date) -> int:
    """Epoch seconds of 00:00 UTC on ``day`` (``YYYY-MM-DD`` or a date)."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return (day - _EPOCH).days * SECONDS_PER_DAY
