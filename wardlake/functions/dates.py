"""Date and time helpers. Hospital timestamps are naive, so the session time zone is never used."""

import os
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Set this environment variable (e.g. to '2025-01-31 18:00') to run every job as of that time.
NOW_ENV_VAR = "WARDLAKE_NOW"

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def resolve_now(now: datetime | None) -> datetime:
    """Return ``now`` if given, otherwise the ``WARDLAKE_NOW`` override or the system time."""
    env_override = os.environ.get(NOW_ENV_VAR)
    return now or (
        datetime.fromisoformat(env_override) if env_override else datetime.now()
    )


def timestamp_literal(dt: datetime) -> Column:
    """Return a datetime as a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{dt.replace(tzinfo=None).isoformat(' ')}'")


def to_epoch_micros(column: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to microseconds since the Unix epoch."""
    return (
        (F.col(column) - timestamp_literal(EPOCH)).cast("decimal(20, 6)") * 1_000_000
    ).cast("bigint")


def from_epoch_micros(column: str) -> Column:
    return F.timestamp_add("MICROSECOND", F.col(column), timestamp_literal(EPOCH))


def date_literal(dt: datetime) -> Column:
    """Return the date part of a datetime as a DATE literal."""
    return F.expr(f"DATE '{dt.date().isoformat()}'")


def month_start(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.expr(f"trunc(CAST({column} AS date), 'month')")


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour, avoiding the time zone conversion in ``date_trunc``."""
    parts = ", ".join(f"{part}({column})" for part in ("year", "month", "day", "hour"))
    return F.expr(f"make_timestamp_ntz({parts}, 0, 0)")


def second_of_day(timestamp: Column) -> Column:
    """Return the number of whole seconds since midnight."""
    return F.hour(timestamp) * 3600 + F.minute(timestamp) * 60 + F.second(timestamp)


def is_unexpired(last_day: Column, now: datetime) -> Column:
    """Check whether a period is open-ended or ends today or later. Never returns null."""
    return F.coalesce(last_day >= date_literal(now), F.lit(True))
