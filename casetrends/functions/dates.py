"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever ``spark.sql.session.timeZone`` is."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_start(d: str | Column) -> Column:
    """First day of the date's month, as a date."""
    d = F.col(d) if isinstance(d, str) else d
    return F.trunc(d, "month")


def day_number(d: str | Column) -> Column:
    """Days since 1970-01-01; an integer that orders like the date."""
    d = F.col(d) if isinstance(d, str) else d
    return F.unix_date(d)
