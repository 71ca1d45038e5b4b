"""Time expressions: literals, trading sessions, bucket starts and the weekday calendar.

Candle times are exchange wall-clock times without a zone (``TIMESTAMP_NTZ``). Columns
named ``*_at`` are instants (``TIMESTAMP``); helpers that need their UTC wall clock use
the session zone explicitly, so results do not depend on where the job runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Market hours: 09:31:00 up to, but not including, 16:00:00 (seconds of the day).
MARKET_OPEN_SECOND = 9 * 3600 + 31 * 60
MARKET_CLOSE_SECOND = 16 * 3600
# A trading date counts as complete from this time of day on, per session.
SESSION_CLOSE = {"eh": dt.time(20, 0), "mh": dt.time(16, 0)}
SESSIONS = ("eh", "mh")


def parse_session(session: str) -> str:
    s = str(session).strip().lower()
    if s not in SESSIONS:
        raise ValueError(f"unknown session {session!r}; expected 'eh' or 'mh'")
    return s


def as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def ntz(value) -> Column:
    """A zoneless timestamp literal, independent of the session zone."""
    text = as_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp_ntz(F.lit(text))


def date_lit(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def utc_instant(value) -> Column:
    """A ``TIMESTAMP`` literal for a UTC wall-clock time."""
    t = as_datetime(value)
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(t.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def utc_wall_clock(instant: Column) -> Column:
    """The UTC wall-clock time of an instant, as ``TIMESTAMP_NTZ``."""
    start = F.lit("1970-01-01").cast("timestamp_ntz")  # no step through the session's zone, where an hour can repeat
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), start)


def zone_wall_clock(instant: Column, zone: str) -> Column:
    """The wall-clock time of an instant in ``zone``, as ``TIMESTAMP_NTZ``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(instant))


def second_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def in_market_hours(ts: Column) -> Column:
    """True for candles timed from 09:31:00 up to, not including, 16:00:00."""
    sod = second_of_day(ts)
    return (sod >= MARKET_OPEN_SECOND) & (sod < MARKET_CLOSE_SECOND)


def session_filter(ts: Column, session: str) -> Column:
    return in_market_hours(ts) if parse_session(session) == "mh" else F.lit(True)


def last_complete_date(as_of, session: str) -> dt.date:
    """The newest date whose session has closed at ``as_of``."""
    t = as_datetime(as_of)
    close = SESSION_CLOSE[parse_session(session)]
    return t.date() if t.time() >= close else t.date() - dt.timedelta(days=1)


def previous_weekday(day) -> dt.date:
    """The closest earlier Monday-to-Friday date; holidays are not known."""
    d = as_date(day)
    step = {0: 3, 6: 2}.get(d.weekday(), 1)
    return d - dt.timedelta(days=step)


def previous_weekday_col(date: Column) -> Column:
    """Column form of :func:`previous_weekday` (``dayofweek``: Sunday is 1)."""
    dow = F.dayofweek(date)
    return F.date_sub(date, F.when(dow == 2, 3).when(dow == 1, 2).otherwise(1))


def week_start(date: Column) -> Column:
    """The Monday of the week holding ``date`` (weeks run Monday to Sunday)."""
    return F.date_sub(date, (F.dayofweek(date) + 5) % 7)


def minute_bucket_start(ts: Column, minutes: int, anchor_minute: int = 9 * 60 + 30) -> Column:
    """Start of the intraday bucket of ``minutes`` length aligned to ``anchor_minute``."""
    mod = F.hour(ts) * 60 + F.minute(ts)
    start = F.lit(anchor_minute) + F.floor((mod - anchor_minute) / minutes).cast("int") * minutes
    day = F.to_date(ts).cast("timestamp_ntz")
    return day + F.make_dt_interval(F.lit(0), (start / 60).cast("int"), start % 60, F.lit(0))
