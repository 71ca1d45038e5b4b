"""Screens: look-back windows, sustained MACD trends, price bands and opening gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import finite, is_number
from ..functions.times import as_date, date_lit, ntz

LOOKBACK_UNITS = {"days": 1, "day": 1, "weeks": 7, "week": 7, "months": 30, "month": 30}
DIRECTIONS = ("up", "down", "both")


def lookback_window(as_of, n: int = 3, unit: str = "days") -> tuple[dt.date, dt.date]:
    """[as_of - n units, as_of] on dates; a week is 7 days and a month 30."""
    key = str(unit).strip().lower()
    if key not in LOOKBACK_UNITS:
        raise ValueError(f"unknown look-back unit {unit!r}")
    end = as_date(as_of)
    return end - dt.timedelta(days=n * LOOKBACK_UNITS[key]), end


def filter_lookback(indicators: DataFrame, as_of, n: int = 3, unit: str = "days") -> DataFrame:
    """Rows whose bucket date lies in the look-back window, both ends included."""
    lo, hi = lookback_window(as_of, n, unit)
    day = F.to_date("bucket")
    return indicators.where((day >= date_lit(lo)) & (day <= date_lit(hi)))


def _trend_conditions():
    macd, sig = F.col("macd"), F.col("macd_signal")
    valid = is_number(macd) & is_number(sig)
    holds_up = valid & (sig < macd) & (macd < 0)
    holds_down = valid & (macd > 0) & (macd < sig)
    return holds_up, holds_down


def _sustained(rows: DataFrame, *keys: str) -> DataFrame:
    """(keys, cross_trend) of the groups whose first cross holds to their end."""
    holds_up, holds_down = _trend_conditions()
    bucket = F.col("bucket")
    stats = rows.groupBy(*keys).agg(
        F.min(F.when(F.col("uptrend_cross") == 1, bucket)).alias("first_up"),
        F.max(F.when(~holds_up, bucket)).alias("last_fail_up"),
        F.min(F.when(F.col("downtrend_cross") == 1, bucket)).alias("first_down"),
        F.max(F.when(~holds_down, bucket)).alias("last_fail_down"),
    )
    is_up = F.col("first_up").isNotNull() & (
        F.col("last_fail_up").isNull() | (F.col("last_fail_up") < F.col("first_up"))
    )
    is_down = F.col("first_down").isNotNull() & (
        F.col("last_fail_down").isNull() | (F.col("last_fail_down") < F.col("first_down"))
    )
    trend = F.when(is_up, F.lit("up")).when(is_down, F.lit("down"))
    return stats.select(*keys, trend.alias("cross_trend")).where(F.col("cross_trend").isNotNull())


def detect_trend(
    indicators: DataFrame, direction: str, as_of, n: int = 3, unit: str = "days"
) -> DataFrame:
    """Symbols whose first cross of a direction in the look-back holds to its end.

    Within the window, the first row flagged for a direction starts the test; every row
    from it to the symbol's last row must hold (up: ``macd_signal < macd < 0``; down:
    ``0 < macd < macd_signal``; both values present and not NaN). A later cross does not
    rescue a failed first one. One aggregate per symbol decides it: the first cross must
    come after the last failing row. Output: (symbol, cross_trend).
    """
    d = str(direction).strip().lower()
    if d not in DIRECTIONS:
        raise ValueError(f"unknown direction {direction!r}; expected up, down or both")
    rows = filter_lookback(indicators, as_of, n, unit)
    found = _sustained(rows, "symbol")
    if d != "both":
        found = found.where(F.col("cross_trend") == d)
    return found


def trends_by_date(bars: DataFrame, flags: DataFrame, band: tuple[float, float], days: int) -> DataFrame:
    """The trend screen as of every date of ``bars``: (date, symbol, cross_trend).

    For each date D it finds what :func:`detect_trend` finds in the ``days`` before D among
    symbols whose latest close up to D lies in ``band``. ``flags`` are the crossover flags
    of ``bars``; MACD looks only backwards, so one pass over the history serves every date.
    A bar counts for the dates from its own to ``days`` later, a fixed number of copies,
    and one aggregate per (date, symbol) decides.
    """
    day = F.to_date("bucket")
    calendar = bars.select(day.alias("date")).distinct()
    latest = Window.partitionBy("symbol").orderBy("bucket")
    next_day = F.to_date(F.lead("bucket").over(latest))
    # Bars without a close have no flags but still decide the band until the next bar.
    closes = bars.select("symbol", "bucket", F.col("close").alias("_close"), next_day.alias("_next"))
    reach = F.explode(F.sequence(day, F.date_add(day, days))).alias("date")
    held = F.least(F.date_add(day, days), F.date_sub(F.coalesce("_next", F.date_add(day, days + 1)), 1))
    low, high = (F.lit(float(b)) for b in band)
    passing = closes.where(is_number(F.col("_close")) & F.col("_close").between(low, high) & (held >= day))
    passing = passing.select("symbol", F.explode(F.sequence(day, held)).alias("date"))
    found = _sustained(flags.select("*", reach), "date", "symbol")
    # The calendar holds one row per date.
    return found.join(F.broadcast(calendar), "date", "left_semi").join(passing, ["date", "symbol"], "left_semi")


def close_price_filter(
    bars: DataFrame, min_price=None, max_price=None, at: str = "earliest"
) -> DataFrame:
    """All bars of the symbols whose earliest (or latest) close lies in [min, max].

    The deciding bar is the symbol's first (or last) bucket; a NULL or NaN close there
    fails any bound. Without bounds every symbol passes. The decision is a window
    aggregate over each symbol's bars, so the bars are not joined back to themselves.
    """
    where = str(at).strip().lower()
    if where not in ("earliest", "latest"):
        raise ValueError(f"at must be 'earliest' or 'latest', not {at!r}")
    pick = F.min_by if where == "earliest" else F.max_by
    marked = bars.withColumn("_deciding", pick("close", "bucket").over(Window.partitionBy("symbol")))
    deciding = F.col("_deciding")
    ok = F.lit(True)
    if min_price is not None or max_price is not None:
        ok = is_number(deciding)
        if min_price is not None:
            ok = ok & (deciding >= F.lit(float(min_price)))
        if max_price is not None:
            ok = ok & (deciding <= F.lit(float(max_price)))
    return marked.where(F.coalesce(ok, F.lit(False))).drop("_deciding")


def _gaps(days: DataFrame, min_pct: float) -> DataFrame:
    """The rows (symbol, date, open, prev_date, prev_close) that open at least ``min_pct``
    above the previous close.

    The test runs in decimals on prices rounded to 8 places, so an exact 5% gap passes:
    ``open > prev_close > 0`` and ``(open - prev_close) * 100 >= min_pct * prev_close``.
    """
    def rounded(c):
        return F.when(is_number(c), F.round(c, 8).try_cast("decimal(30,8)"))

    o = rounded(F.col("open"))
    p = rounded(F.col("prev_close"))
    pct = F.lit(min_pct).cast("decimal(20,8)")
    gap = (
        is_number(F.col("open")) & is_number(F.col("prev_close"))
        & (o > p) & (p > 0) & ((o - p) * 100 >= pct * p)
    )
    return days.where(F.coalesce(gap, F.lit(False))).select(
        "symbol", "date", "prev_date", "prev_close", "open",
        ((F.col("open") - F.col("prev_close")) * 100 / F.col("prev_close")).alias("gap_pct"),
    )


def gap_up_bars(bars: DataFrame, min_pct: float = 5) -> DataFrame:
    """Daily bars whose open beats the symbol's previous close by at least ``min_pct``."""
    w = Window.partitionBy("symbol").orderBy("bucket")
    days = bars.select(
        "symbol", F.to_date("bucket").alias("date"), "open",
        F.to_date(F.lag("bucket").over(w)).alias("prev_date"),
        F.lag("close").over(w).alias("prev_close"),
    )
    return _gaps(days, min_pct)


def gap_up(candles: DataFrame, min_pct: float = 5, date=None) -> DataFrame:
    """Days whose first open beats the previous date's last close by at least ``min_pct``.

    All hours count. With ``date``, only that day is tested, by one aggregate per symbol.
    """
    ts = F.col("timestamp")
    day = F.to_date(ts)
    if date is None:
        daily = candles.groupBy("symbol", day.alias("date")).agg(
            F.min_by("open", "timestamp").alias("open"),
            F.max_by("close", "timestamp").alias("close"),
        )
        return gap_up_bars(daily.withColumnRenamed("date", "bucket"), min_pct)
    end = dt.datetime.combine(as_date(date) + dt.timedelta(days=1), dt.time())
    today, before = F.when(day == date_lit(date), ts), F.when(day < date_lit(date), ts)
    one = candles.where(ts < ntz(end)).groupBy("symbol").agg(
        F.min_by("open", today).alias("open"),
        F.to_date(F.max(before)).alias("prev_date"),
        F.max_by("close", before).alias("prev_close"),
    )
    return _gaps(one.withColumn("date", date_lit(date)), min_pct)


def low_distance(bars: DataFrame) -> DataFrame:
    """Each symbol's latest finite close against its least finite low, in percent.

    ``low_date`` is the latest bar with that low. The two may come from different bars; a
    symbol lacking either gives no row, and a low of 0 or less gives no percentage.
    """
    bucket = F.col("bucket")
    close, low = finite(F.col("close")), finite(F.col("low"))
    found = bars.groupBy("symbol").agg(
        F.max_by(F.struct("bucket", "close"), F.when(close.isNotNull(), bucket)).alias("_close"),
        F.max(F.when(low.isNotNull(), F.struct((-low).alias("down"), "bucket"))).alias("_low"),
    ).where(F.col("_close").isNotNull() & F.col("_low").isNotNull())
    figures = found.select(
        "symbol", F.to_date("_close.bucket").alias("close_date"), F.col("_close.close").alias("close"),
        F.to_date("_low.bucket").alias("low_date"), (-F.col("_low.down")).alias("low_52w"),
    )
    gain = (F.col("close") - F.col("low_52w")) * 100 / F.col("low_52w")
    return figures.withColumn("distance_pct", F.when(F.col("low_52w") > 0, gain))
