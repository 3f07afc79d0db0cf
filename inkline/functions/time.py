"""Column expressions for time: fixed-width buckets and local-time parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkline.functions.text import col_of

# Documents are collected in 20-minute buckets counted from this origin.
BUCKET_ORIGIN = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
BUCKET_WIDTH = dt.timedelta(minutes=20)


def _micros(value: dt.datetime | dt.timedelta) -> int:
    if isinstance(value, dt.timedelta):
        return (value.days * 86_400 + value.seconds) * 1_000_000 + value.microseconds
    return _micros(value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))


def bucket_no(ts: Column | str, origin: dt.datetime = BUCKET_ORIGIN,
              width: dt.timedelta = BUCKET_WIDTH) -> Column:
    """1 + floor((ts - origin) / width), independent of the session time zone."""
    diff = F.unix_micros(col_of(ts)) - F.lit(_micros(origin))
    return (F.floor(diff / F.lit(_micros(width))) + 1).cast("long")


def bucket_start(batch: Column | str, origin: dt.datetime = BUCKET_ORIGIN,
                 width: dt.timedelta = BUCKET_WIDTH) -> Column:
    return F.timestamp_micros(F.lit(_micros(origin)) + (col_of(batch) - 1) * F.lit(_micros(width)))


def bucket_end(batch: Column | str, origin: dt.datetime = BUCKET_ORIGIN,
               width: dt.timedelta = BUCKET_WIDTH) -> Column:
    return F.timestamp_micros(F.lit(_micros(origin)) + col_of(batch) * F.lit(_micros(width)))


def parse_local_time(s: Column | str, tz: str) -> Column:
    """Read 'year-month-day hour:minute:second' (fields may be unpadded) as local time in ``tz``.

    The zone is parsed with the text, so the result does not depend on the
    session time zone.  Invalid text gives NULL.
    """
    text = F.concat(col_of(s), F.lit(" " + tz))
    return F.try_to_timestamp(text, F.lit("y-M-d H:m:s VV"))


def date_label(ts: Column | str) -> Column:
    return F.date_format(col_of(ts), "yyyy-MM-dd")
