"""OHLCV bars rolled up from minute candles, and in-place refresh of stored bars.

Bars are labelled by their start. Intraday buckets are aligned to the 09:30 open
(hourly: 09:30, 10:30, ..., 15:30; four-hourly: 09:30 and 13:30); daily buckets start
at midnight and weekly ones on Monday. Only buckets with candles produce a bar.

open and close come from the earliest and latest candle of the bucket, kept even when
NULL or NaN; high and low skip NULLs (Spark orders NaN above every number); volume sums
the non-NULL volumes. The aggregate is partial, so each task shrinks its candles to one
row per (symbol, bucket) before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import (
    as_datetime,
    minute_bucket_start,
    ntz,
    session_filter,
    week_start,
)
from ..sources.tables import BAR_COLUMNS

TIMEFRAMES = ("1h", "4h", "1d", "1w")


def _timeframe(timeframe: str) -> str:
    tf = str(timeframe).strip().lower()
    if tf not in TIMEFRAMES:
        raise ValueError(f"unknown timeframe {timeframe!r}; expected one of {TIMEFRAMES}")
    return tf


def bucket_start(ts: Column, timeframe: str) -> Column:
    """The start of the bar that holds candle time ``ts``."""
    tf = _timeframe(timeframe)
    if tf == "1h":
        return minute_bucket_start(ts, 60)
    if tf == "4h":
        return minute_bucket_start(ts, 240)
    if tf == "1d":
        return F.to_date(ts).cast("timestamp_ntz")
    return week_start(F.to_date(ts)).cast("timestamp_ntz")


def resample_bars(candles: DataFrame, timeframe: str, session: str = "mh") -> DataFrame:
    """Roll candles up into bars of ``timeframe`` (``1h``, ``4h``, ``1d`` or ``1w``)."""
    ts = F.col("timestamp")
    picked = candles.where(session_filter(ts, session))
    return (
        picked.groupBy("symbol", bucket_start(ts, timeframe).alias("bucket"))
        .agg(
            F.min_by("open", "timestamp").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "timestamp").alias("close"),
            F.sum("volume").alias("volume"),
        )
        .select(*BAR_COLUMNS)
    )


def bucket_range(timeframe: str, start, end) -> tuple[dt.datetime, dt.datetime]:
    """Widen [start, end] to whole buckets: [first bucket start, end of last bucket)."""
    tf = _timeframe(timeframe)
    s, e = as_datetime(start), as_datetime(end)

    def floor(t: dt.datetime) -> dt.datetime:
        day = dt.datetime.combine(t.date(), dt.time())
        if tf == "1d":
            return day
        if tf == "1w":
            return day - dt.timedelta(days=t.weekday())
        size = 60 if tf == "1h" else 240
        minute = t.hour * 60 + t.minute
        start_minute = 570 + ((minute - 570) // size) * size
        return day + dt.timedelta(minutes=start_minute)

    length = {"1h": dt.timedelta(hours=1), "4h": dt.timedelta(hours=4),
              "1d": dt.timedelta(days=1), "1w": dt.timedelta(days=7)}[tf]
    return floor(s), floor(e) + length


def bars_in_range(candles: DataFrame, timeframe: str, start, end, session: str = "mh") -> DataFrame:
    """Bars of the buckets touched by [start, end], from the candles in those buckets only.

    The candle filter is a literal range on ``timestamp`` and reaches the Parquet scan.
    For four-hour bars the last bucket of a day may end after the range end; it is
    recomputed whole.
    """
    lo, hi = bucket_range(timeframe, start, end)
    ts = F.col("timestamp")
    window = candles.where((ts >= ntz(lo)) & (ts < ntz(hi)))
    bars = resample_bars(window, timeframe, session)
    return bars.where((F.col("bucket") >= ntz(lo)) & (F.col("bucket") < ntz(hi)))
