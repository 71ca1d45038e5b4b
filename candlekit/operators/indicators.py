"""MACD indicator lines and their crossover flags, per symbol in bucket order.

An exponential moving average is recursive: each value depends on every earlier bar. Each
step is a linear map of the value before, and such maps compose, so blocks of bars are
averaged apart, as weighted running sums, and then joined: a block adds what the one before
ended with. Blocks are so long that a value from before these two weighs less than a
double's rounding. All of it is window functions over one shuffle by symbol, whose
partitions the calendar and the timeframe bound: a busy symbol has no more bars than a
quiet one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import is_number

#: A value's weight halves so many times within a block.
HALVINGS = 64


def _block_sizes(periods: Iterable[int]) -> dict[int, int]:
    """The bars in a block for each period above 1. Similar periods get the longest of their
    blocks, as averages with the same blocks need one sort; no weight leaves a double's range."""
    own = {p: math.ceil(HALVINGS * math.log(2) / -math.log(1 - 2 / (p + 1))) for p in periods if p > 1}
    return {p: max(size for size in own.values() if size <= 8 * own[p]) for p in own}


def with_emas(bars: DataFrame, averages: Sequence[tuple[str, str, int, int]]) -> DataFrame:
    """Add the EMA of each (value, name, period, first) with ``a = 2 / (period + 1)`` as ``name``.

    ``bars`` has each bar's ``place`` among those of its symbol, from 0. ``value`` is
    defined from place ``first`` on. The average begins with the mean of the first
    ``period`` values, at the last of them, and is NULL before.
    """
    sizes, place = _block_sizes([period for _, _, period, _ in averages]), F.col("place")
    found = bars.withColumns({name: F.col(value) for value, name, period, _ in averages if period == 1})
    for size in sorted(set(sizes.values())):
        inside = place % size
        symbol = Window.partitionBy("symbol").orderBy("_block", "place")
        running, before = symbol.rowsBetween(Window.unboundedPreceding, 0), symbol.rowsBetween(Window.unboundedPreceding, -1)
        within = Window.partitionBy("symbol", "_block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
        means, own, joined = {}, {}, {}
        for value, name, period, first in averages:
            if sizes.get(period) != size:
                continue
            keep, begin = 1 - 2 / (period + 1), first + period - 1
            means[f"_mean_{name}"] = F.avg(value).over(running)
            term = F.when(place == begin, F.col(f"_mean_{name}")).when(place > begin, (1 - keep) * F.col(value))
            own[f"_own_{name}"] = F.sum(term * F.pow(F.lit(keep), -inside)).over(within) * F.pow(F.lit(keep), inside)
            ended = F.last(F.when(inside == size - 1, F.col(f"_own_{name}")), ignorenulls=True).over(before)
            whole = F.col(f"_own_{name}") + F.coalesce(ended * F.pow(F.lit(keep), inside + 1), F.lit(0.0))
            joined[name] = F.when(place >= begin, F.coalesce(whole, F.lit(0.0)))
        found = found.withColumn("_block", F.floor(place / size)).withColumns(means).withColumns(own).withColumns(joined)
        found = found.drop("_block", *means, *own)
    return found


def numbered_closes(bars: DataFrame) -> DataFrame:
    """(symbol, bucket, close, place, change) of the bars whose close is a number.

    ``change`` is the close less the symbol's first one. Averages of it differ from those of
    the close by a constant, and a price that never moves gives exact zeros.
    """
    order = Window.partitionBy("symbol").orderBy("bucket")
    clean = bars.where(is_number(F.col("close"))).select("symbol", "bucket", "close")
    change = F.col("close") - F.first("close").over(order)
    return clean.select("*", (F.row_number().over(order) - 1).alias("place"), change.alias("change"))


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """MACD = EMA(fast) - EMA(slow) of close, and its EMA(signal) line, per symbol.

    Bars with a NULL or NaN close are dropped first. Undefined values are NULL: the MACD
    line starts at bar ``slow`` and the signal line at bar ``slow + signal - 1``.
    """
    both = with_emas(with_emas(numbered_closes(bars), [("change", "fast", fast, 0)]), [("change", "slow", slow, 0)])
    line = both.withColumn("macd", F.col("fast") - F.col("slow"))
    return with_emas(line, [("macd", "macd_signal", signal, max(fast, slow) - 1)]).select(
        "symbol", "bucket", "close", "macd", "macd_signal"
    )


def cross_flags(indicators: DataFrame) -> DataFrame:
    """Flag bars where MACD crosses its signal line.

    With ``d = macd - macd_signal``: up when ``d > 0`` and the previous bar's
    ``d <= 0``; down when ``d < 0`` and the previous ``d >= 0``; 0 otherwise, including
    a NULL on either bar and each symbol's first bar.
    """
    up, down = crosses(Window.partitionBy("symbol").orderBy("bucket"))
    return indicators.select(
        "symbol", "bucket", "macd", "macd_signal",
        up.cast("int").alias("uptrend_cross"),
        down.cast("int").alias("downtrend_cross"),
    )


def crosses(order, macd: str = "macd", signal: str = "macd_signal"):
    """Whether MACD crosses its signal line upward and downward, by the bar before in ``order``."""
    d = F.col(macd) - F.col(signal)
    prev = F.lag(d).over(order)
    return F.coalesce((d > 0) & (prev <= 0), F.lit(False)), F.coalesce((d < 0) & (prev >= 0), F.lit(False))


def search_settings(
    bars: DataFrame, fast: Sequence[int] = (8, 12, 16), slow: Sequence[int] = (20, 26, 32), signal: Sequence[int] = (6, 9, 12)
) -> DataFrame:
    """How trading each symbol's crossovers would have gone, for all combinations of periods.

    A symbol that isn't held is bought at the close of an upward cross and sold at that of
    the next downward one. One row per (fast, slow, signal): completed trades, ``wins`` with
    a gain, and the mean gain in percent, NULL without trades. Closes must be above 0.
    """
    settings = [(a, b, c) for a in fast for b in slow for c in signal]
    # All lines stand beside each other, so that a bar stays one row until it has its crosses.
    lines = with_emas(numbered_closes(bars), [("change", f"ema_{p}", p, 0) for p in sorted({*fast, *slow})])
    lines = lines.withColumns({f"macd_{a}_{b}": F.col(f"ema_{a}") - F.col(f"ema_{b}") for a in fast for b in slow})
    lines = with_emas(lines, [(f"macd_{a}_{b}", f"signal_{a}_{b}_{c}", c, max(a, b) - 1) for a, b, c in settings])
    order = Window.partitionBy("symbol").orderBy("bucket")
    flags = {}
    for a, b, c in settings:
        flags[f"up_{a}_{b}_{c}"], flags[f"down_{a}_{b}_{c}"] = crosses(order, f"macd_{a}_{b}", f"signal_{a}_{b}_{c}")
    flagged = lines.select("symbol", "bucket", "close", *[flag.alias(name) for name, flag in flags.items()])
    # A downward cross ends a stretch, in which the first upward one is the purchase.
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    options = [
        F.struct(
            F.lit(a).alias("fast"), F.lit(b).alias("slow"), F.lit(c).alias("signal"),
            F.col(f"up_{a}_{b}_{c}").alias("up"), F.col(f"down_{a}_{b}_{c}").alias("down"), F.col(f"sold_{a}_{b}_{c}").alias("stretch"),
        )
        for a, b, c in settings
    ]
    sold = {f"sold_{a}_{b}_{c}": F.count(F.when(F.col(f"down_{a}_{b}_{c}"), 1)).over(before) for a, b, c in settings}
    each = flagged.withColumns(sold).select("symbol", "bucket", "close", F.explode(F.array(*options)).alias("own"))
    trades = each.select("symbol", "bucket", "close", "own.*").where("up OR down").groupBy("symbol", "fast", "slow", "signal", "stretch").agg(
        F.min_by("close", F.when(F.col("up"), F.col("bucket"))).alias("bought"), F.max(F.when(F.col("down"), F.col("close"))).alias("sold")
    )
    gain = (F.col("sold") - F.col("bought")) * 100 / F.col("bought")
    found = trades.groupBy("fast", "slow", "signal").agg(
        F.count(gain).alias("trades"), F.count(F.when(gain > 0, 1)).alias("wins"), F.avg(gain).alias("avg_return_pct")
    )
    every = bars.sparkSession.createDataFrame(settings, "fast int, slow int, signal int")
    return every.join(found, ["fast", "slow", "signal"], "left").fillna(0, ["trades", "wins"])
