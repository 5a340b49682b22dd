"""Date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event time texts: a calendar date, or an ISO-8601 date-time with
# seconds, an optional fraction and a Z or +hh:mm / -hh:mm offset.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)

_MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def floor_instant(ts: Column | str, seconds: int) -> Column:
    """Round an instant down to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * 1_000_000
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(step)) * F.lit(step))


def iso_instant(text: Column | str) -> Column:
    """Instant of an ISO-8601 date-time with offset; NULL for anything else."""
    t = _c(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), t.try_cast("timestamp"))


def iso_text_to_utc_date(text: Column | str) -> Column:
    """Event day of a timestamp text.

    ``yyyy-MM-dd`` gives that date; a date-time with offset gives the calendar
    date of the instant in UTC (``2024-01-05T23:30:00-08:00`` gives
    2024-01-06); anything else, impossible dates included, gives NULL.
    """
    t = _c(text)
    return (
        F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))
        .otherwise(utc_date(iso_instant(t)))
    )


def week_start(date: Column | str) -> Column:
    """Monday on or before a date."""
    d = _c(date)
    # dayofweek: Sunday = 1 ... Saturday = 7, so Monday is 2.
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def month_start(date: Column | str) -> Column:
    """First day of a date's month."""
    return F.trunc(_c(date), "month")
