"""Run dates and timestamps, and conversion of the tables' timezone-naive timestamps to instants."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.schemas import TIMESTAMP

_EPOCH = datetime(1970, 1, 1)


def date_or_today(day: date | None) -> Column:
    """Return `day` as a literal column, defaulting to the current date."""
    return F.current_date() if day is None else F.lit(day)


def time_or_now(timestamp: datetime | None) -> Column:
    """Return `timestamp` as a timezone-naive column, defaulting to the current local time."""
    return (
        F.localtimestamp()
        if timestamp is None
        else F.lit(timestamp.isoformat()).cast(TIMESTAMP)
    )


def as_utc_instant(timestamp_ntz: Column) -> Column:
    """Interpret a timezone-naive timestamp as UTC, regardless of the session time zone."""
    return F.timestamp_seconds(
        (timestamp_ntz - time_or_now(_EPOCH)).cast("decimal(18,6)")
    )
