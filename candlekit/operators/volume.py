"""Volume analytics over minute candles: daily, total, average and relative volume.

Every function works on all symbols at once. The plan shape is the same throughout:

1. one partial aggregate from candles to one row per (symbol, date), which shrinks a
   day of minute candles to a single row before anything is shuffled;
2. per-symbol work over those daily rows only (a rank window and one conditional
   aggregate), so no per-symbol step ever sees raw candles and a busy symbol costs no
   more than a quiet one.

``as_of`` is a timestamp on the candles' own clock; later candles are ignored. A date
counts as completed for the average from 20:00 (``eh``) or 16:00 (``mh``) on.
Averages are rounded to 5 places and ratios to 7, ties to even, computed exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import mean_units, units_to_double, with_scaled_ratio
from ..functions.times import (
    as_date,
    in_market_hours,
    last_complete_date,
    ntz,
    parse_session,
)
from ..sources.partitioned import stage

AVG_PLACES = 5
RVOL_PLACES = 7


def _until(candles: DataFrame, as_of) -> DataFrame:
    return candles if as_of is None else candles.where(F.col("timestamp") <= ntz(as_of))


def _through_date(candles: DataFrame, day) -> DataFrame:
    end = dt.datetime.combine(as_date(day) + dt.timedelta(days=1), dt.time())
    return candles.where(F.col("timestamp") < ntz(end))


def session_daily(candles: DataFrame) -> DataFrame:
    """One row per (symbol, date) with any candle: all-hours and market-hours volume.

    ``volume_eh`` sums all non-NULL volumes; ``volume_mh`` those timed 09:31 to before
    16:00 and is NULL when the date has no such volume.
    """
    ts = F.col("timestamp")
    return candles.groupBy("symbol", F.to_date(ts).alias("date")).agg(
        F.sum("volume").alias("volume_eh"),
        F.sum(F.when(in_market_hours(ts), F.col("volume"))).alias("volume_mh"),
    )


def daily_volume(candles: DataFrame, session: str = "eh") -> DataFrame:
    """Sum of volume per symbol and calendar date, for the given session.

    Every (symbol, date) with a candle at any hour gets a row; for ``mh`` its volume is
    NULL when the date has no market-hours volume.
    """
    s = parse_session(session)
    return session_daily(candles).select("symbol", "date", F.col(f"volume_{s}").alias("volume"))


def _last_n_flag(cutoff: dt.date, n: int, name: str) -> Column:
    """Marks each daily row that is one of its symbol's ``n`` latest dates <= ``cutoff``."""
    day = F.col("date")
    counted = day <= F.lit(cutoff.isoformat()).cast("date")
    w = Window.partitionBy("symbol").orderBy(counted.desc(), day.desc())
    return (counted & (F.row_number().over(w) <= n)).alias(name)


def _average(value: Column, flag: Column) -> tuple[Column, Column]:
    """Sum and count of the non-NULL values on flagged rows, as aggregate expressions."""
    picked = F.when(flag, value)
    return F.sum(picked), F.count(picked)


def _with_avg_units(df: DataFrame, total: str, days: str, out: str) -> DataFrame:
    """Add the mean as a count of 1e-5 units, 0 when no day contributes."""
    units = mean_units(F.col(total), F.col(days), AVG_PLACES)
    return df.withColumn(out, F.coalesce(units, F.lit(0).cast("bigint")))


def _with_rvol(df: DataFrame, total: str, avg_units: str, out: str) -> DataFrame:
    """Add total / (avg_units * 1e-5) rounded to 7 places; NULL for a zero average."""
    scaled = F.col(total).cast("decimal(38,0)") * F.lit(10**AVG_PLACES).cast("decimal(38,0)")
    df = with_scaled_ratio(df, scaled, F.col(avg_units), RVOL_PLACES, out)
    return df.withColumn(out, units_to_double(F.col(out), RVOL_PLACES))


def _volume_stats(candles: DataFrame, n: int, as_of, sessions: tuple[str, ...]) -> DataFrame:
    """Per symbol and session: latest-date total, the rounded last-n completed average
    (``avg_units_*``, in 1e-5 units) and the relative volume (``rvol_*``)."""
    daily = session_daily(_until(candles, as_of))
    flags = [_last_n_flag(last_complete_date(as_of, s), n, f"in_{s}") for s in sessions]
    ranked = daily.select("*", *flags)
    aggs = []
    for s in sessions:
        vol = F.col(f"volume_{s}")
        total, days = _average(vol, F.col(f"in_{s}"))
        aggs += [
            F.coalesce(F.max_by(vol, "date"), F.lit(0).cast("bigint")).alias(f"total_{s}"),
            total.alias(f"sum_{s}"),
            days.alias(f"days_{s}"),
        ]
    stats = ranked.groupBy("symbol").agg(*aggs)
    for s in sessions:
        stats = _with_avg_units(stats, f"sum_{s}", f"days_{s}", f"avg_units_{s}")
        stats = _with_rvol(stats, f"total_{s}", f"avg_units_{s}", f"rvol_{s}")
    return stats


def total_volume(candles: DataFrame, session: str = "eh", as_of=None) -> DataFrame:
    """Each symbol's session volume on its own latest date (0 when none).

    The latest date comes from all candles at or before ``as_of``; for ``mh`` a latest
    date without market-hours volume gives 0, never an earlier date.
    """
    s = parse_session(session)
    daily = session_daily(_until(candles, as_of))
    vol = F.col(f"volume_{s}")
    return daily.groupBy("symbol").agg(
        F.coalesce(F.max_by(vol, "date"), F.lit(0).cast("bigint")).alias("total_volume")
    )


def average_daily_volume(candles: DataFrame, n: int, as_of, session: str = "mh") -> DataFrame:
    """Mean daily volume over each symbol's ``n`` latest completed dates with data.

    Dates are chosen among dates with any candle; for ``mh`` a chosen date without
    market-hours volume uses a slot but is left out of the mean. 0 when nothing counts.
    """
    s = parse_session(session)
    stats = _volume_stats(candles, n, as_of, (s,))
    return stats.select("symbol", units_to_double(F.col(f"avg_units_{s}"), AVG_PLACES).alias("avg_volume"))


def relative_volume(candles: DataFrame, n: int, as_of, session: str = "eh") -> DataFrame:
    """Latest-date volume divided by the rounded ``n``-day average (NULL for a zero average)."""
    s = parse_session(session)
    stats = _volume_stats(candles, n, as_of, (s,))
    return stats.select(
        "symbol",
        F.col(f"total_{s}").alias("total_volume"),
        units_to_double(F.col(f"avg_units_{s}"), AVG_PLACES).alias("avg_volume"),
        F.col(f"rvol_{s}").alias("rvol"),
    )


def daily_rvol(candles: DataFrame, n: int) -> DataFrame:
    """(symbol, date, rvol): all-hours relative volume as of the end of every date with candles,
    that date among its ``n`` averaged ones."""
    last = Window.partitionBy("symbol").orderBy("date").rowsBetween(1 - n, 0)
    volume = F.col("volume")
    days = daily_volume(candles).select(
        "symbol", "date", F.coalesce(volume, F.lit(0)).alias("total"), F.sum(volume).over(last).alias("s"), F.count(volume).over(last).alias("k")
    )
    return _with_rvol(_with_avg_units(days, "s", "k", "units"), "total", "units", "rvol").select("symbol", "date", "rvol")


def recent_averages(stored: DataFrame, n: int = 3) -> DataFrame:
    """(symbol, since, until, units): the average volume of the symbol's ``n`` latest dates in
    ``stored``, for the dates after ``since`` up to ``until``, or all later ones if that is NULL.

    A date whose volumes are all NULL uses one of the ``n`` places. Averages of 0 are left out.
    """
    last = Window.partitionBy("symbol").orderBy("date")
    recent = last.rowsBetween(1 - n, 0)
    daily = daily_volume(stored).select(
        "symbol", F.col("date").alias("since"), F.lead("date").over(last).alias("until"),
        F.sum("volume").over(recent).alias("s"), F.count("volume").over(recent).alias("k"),
    )
    return _with_avg_units(daily, "s", "k", "units").where("units > 0").select("symbol", "since", "until", "units")


def volume_alerts(candles: DataFrame, average: DataFrame, factor: int = 3) -> DataFrame:
    """(symbol, date, alert_time, volume, avg_volume): where a day's volume passes ``factor``
    times its ``average``, as :func:`recent_averages` gives it.

    ``volume`` is the running sum at that candle. Without an average there is no alert.
    """
    order = Window.partitionBy("symbol", "date").orderBy("timestamp")
    dated = candles.select("symbol", "timestamp", F.to_date("timestamp").alias("date"), "volume")
    # The average of a date is the one since the latest stored date before it.
    days = dated.select("symbol", "date").distinct().join(average, "symbol")
    days = days.where("date > since AND (until IS NULL OR date <= until)").select("symbol", "date", "units")
    running = dated.withColumn("volume", F.sum("volume").over(order)).join(days, ["symbol", "date"])
    passed = running.where(F.col("volume") * 10**AVG_PLACES > factor * F.col("units"))
    return passed.groupBy("symbol", "date").agg(
        F.min("timestamp").alias("alert_time"), F.min_by("volume", "timestamp").alias("volume"),
        units_to_double(F.max("units"), AVG_PLACES).alias("avg_volume"),
    )


def relative_volume_screen(
    candles: DataFrame, n: int, as_of, session: str = "eh", threshold: float = 3
) -> DataFrame:
    """Symbols whose relative volume is strictly above ``threshold``."""
    return relative_volume(candles, n, as_of, session).where(F.col("rvol") > F.lit(threshold))


def volume_profile(candles: DataFrame, n: int, as_of) -> DataFrame:
    """Total, average and relative volume for both sessions, one row per symbol."""
    stats = _volume_stats(candles, n, as_of, ("eh", "mh"))
    cols = [F.col("symbol")]
    for s in ("eh", "mh"):
        cols += [
            F.col(f"total_{s}"),
            units_to_double(F.col(f"avg_units_{s}"), AVG_PLACES).alias(f"avg_{s}"),
            F.col(f"rvol_{s}"),
        ]
    return stats.select(*cols)


def total_volume_on_dates(candles: DataFrame, n: int, date, session: str = "eh") -> DataFrame:
    """Sum of session volume over each symbol's ``n`` latest dates with data up to ``date``.

    There is no clock cut-off: ``date`` counts in full. NULL when every volume is NULL.
    """
    s = parse_session(session)
    daily = session_daily(_through_date(candles, date))
    ranked = daily.select("*", _last_n_flag(as_date(date), n, "picked"))
    return ranked.groupBy("symbol").agg(
        F.sum(F.when(F.col("picked"), F.col(f"volume_{s}"))).alias("total_volume")
    )


def average_volume_on_dates(candles: DataFrame, n: int, date, session: str = "mh") -> DataFrame:
    """Mean daily session volume over each symbol's ``n`` latest dates up to ``date``."""
    s = parse_session(session)
    daily = session_daily(_through_date(candles, date))
    ranked = daily.select("*", _last_n_flag(as_date(date), n, "picked"))
    total, days = _average(F.col(f"volume_{s}"), F.col("picked"))
    stats = _with_avg_units(ranked.groupBy("symbol").agg(total.alias("s"), days.alias("k")), "s", "k", "units")
    return stats.select("symbol", units_to_double(F.col("units"), AVG_PLACES).alias("avg_volume"))


def last_n_days(candles: DataFrame, n: int) -> DataFrame:
    """The candles on each symbol's ``n`` latest dates that have data.

    The rank runs over distinct (symbol, date) pairs only. They are stored first, so that
    the semi-join knows their real size and leaves the candles where they are whenever
    the pairs can be broadcast; otherwise the join spreads a busy symbol over its dates.
    """
    dated = candles.withColumn("_date", F.to_date("timestamp"))
    days = dated.select("symbol", "_date").distinct()
    w = Window.partitionBy("symbol").orderBy(F.col("_date").desc())
    keep = days.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")
    keep, _ = stage(keep, "latest-days")
    return dated.join(keep, ["symbol", "_date"], "left_semi").select(*candles.columns)


def volume_between(candles: DataFrame, start, end, on_date, by_symbol: bool = True) -> DataFrame:
    """Volume inside the inclusive range [start, end] on ``on_date``.

    ``by_symbol`` gives one row per symbol with a candle in range; otherwise a single
    row with the total over all symbols (NULL when there is no volume).
    """
    ts = F.col("timestamp")
    day_start = dt.datetime.combine(as_date(on_date), dt.time())
    day_end = day_start + dt.timedelta(days=1)
    picked = candles.where(
        (ts >= ntz(start)) & (ts <= ntz(end)) & (ts >= ntz(day_start)) & (ts < ntz(day_end))
    )
    if by_symbol:
        return picked.groupBy("symbol").agg(F.sum("volume").alias("volume"))
    return picked.agg(F.sum("volume").alias("volume"))


def latest_timestamps(candles: DataFrame) -> DataFrame:
    """Each symbol's newest candle time and date, with its 0-based rank newest first."""
    from .ranking import with_global_position

    latest = candles.groupBy("symbol").agg(F.max("timestamp").alias("latest_timestamp"))
    latest = latest.withColumn("latest_date", F.to_date("latest_timestamp"))
    return with_global_position(
        latest, [F.col("latest_timestamp").desc(), F.col("symbol").asc()], "position"
    ).select("symbol", "latest_timestamp", "latest_date", "position")


def for_symbols(figures: DataFrame, symbols: DataFrame) -> DataFrame:
    """``figures`` (one row per symbol) for exactly the distinct ``symbols``: totals and
    averages are 0 for a symbol without candles, ratios NULL."""
    zeros = {c: 0 for c in figures.columns if c.startswith(("total", "avg"))}
    return symbols.select("symbol").distinct().join(figures, "symbol", "left").fillna(zeros)
