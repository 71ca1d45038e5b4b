"""Sums of candles over any time range, without reading the candles inside it.

Whole dates are summed in blocks of 1, 2, 4, ... days, so that a range of any length is
covered by a few blocks and the parts of its first and last date. A changed candle touches
one block of each length.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import as_datetime, ntz

#: Block lengths, as powers of two days; the longest is about 22 years.
LEVELS = 14
EPOCH = dt.date(1970, 1, 1)


def day_blocks(candles: DataFrame) -> DataFrame:
    """(level, block, symbol, candles, volume): the sums of each block of ``2 ** level`` days.

    ``block`` counts blocks from 1970. ``volume`` is NULL when all of a block's volumes are.
    """
    day = F.unix_date(F.to_date("timestamp"))
    daily = candles.groupBy("symbol", day.alias("day")).agg(F.count(F.lit(1)).alias("candles"), F.sum("volume").alias("volume"))
    levels = daily.select("*", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level"))
    block = F.floor(F.col("day") / F.pow(F.lit(2), F.col("level"))).cast("int")
    return levels.groupBy("level", block.alias("block"), "symbol").agg(F.sum("candles").alias("candles"), F.sum("volume").alias("volume"))


def covering_blocks(first: dt.date, last: dt.date) -> list[tuple[int, int]]:
    """The fewest (level, block) that cover the dates from ``first`` to ``last`` exactly."""
    at, end, found = (first - EPOCH).days, (last - EPOCH).days + 1, []
    while at < end:
        level = 0
        while level < LEVELS and at % (2 << level) == 0 and at + (2 << level) <= end:
            level += 1
        found.append((level, at >> level))
        at += 1 << level
    return found


def volume_in_range(candles: DataFrame, blocks: DataFrame, start, end) -> DataFrame:
    """(symbol, volume) of the candles from ``start`` to ``end``, both included.

    Whole dates come from ``blocks``; of ``candles``, only the range's other dates are read.
    """
    start, end = as_datetime(start), as_datetime(end)
    day, midnight = dt.timedelta(days=1), dt.time()
    first = start.date() if start.time() == midnight else start.date() + day
    last = end.date() - day  # a candle may be dated at the last moment of ``end``'s date
    time = F.col("timestamp")
    if first > last:
        parts = candles.where(time.between(ntz(start), ntz(end)))
    else:
        edges = (time >= ntz(start)) & (time < ntz(dt.datetime.combine(first, midnight)))
        edges |= (time >= ntz(dt.datetime.combine(last + day, midnight))) & (time <= ntz(end))
        whole = [(F.col("level") == level) & (F.col("block") == block) for level, block in covering_blocks(first, last)]
        parts = candles.where(edges).select("symbol", "volume")
        parts = parts.unionByName(blocks.where(reduce(Column.__or__, whole)).select("symbol", "volume"))
    return parts.groupBy("symbol").agg(F.sum("volume").alias("volume"))


def reconcile_batches(feed: DataFrame, candles: DataFrame) -> DataFrame:
    """What each (batch_id, symbol) of ``feed`` holds beside the stored ``candles`` of the same range.

    ``candles`` and ``volume`` count a minute once, with its greatest volume;
    ``stored_candles`` and ``stored_volume`` are those of the stored candles from
    ``first_time`` to ``last_time``, both included, as the difference of two running sums.
    These run within each symbol's dates, and then over its dates, so however many batches
    overlap, each candle is summed once.
    """
    minutes = feed.groupBy("batch_id", "symbol", "timestamp").agg(F.max("volume").alias("volume"))
    batches = minutes.groupBy("batch_id", "symbol").agg(
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        F.count(F.lit(1)).alias("candles"), F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"),
    )
    ends = F.explode(F.array(*[
        F.struct(F.col(name).alias("timestamp"), F.lit(order).alias("order"), F.lit(sign).alias("sign"))
        for name, order, sign in (("first_time", 0, -1), ("last_time", 2, 1))
    ]))
    # A range begins before the candles of its first minute and ends after those of its last.
    marks = batches.select("batch_id", "symbol", ends.alias("end")).select("batch_id", "symbol", "end.*")
    stored = candles.select("symbol", "timestamp", "volume", F.lit(1).alias("order"), F.lit(1).alias("one"))
    every = stored.unionByName(marks, allowMissingColumns=True).withColumn("date", F.to_date("timestamp"))
    sums = {"stored_candles": "one", "stored_volume": "volume"}
    own = Window.partitionBy("symbol", "date").orderBy("timestamp", "order").rowsBetween(Window.unboundedPreceding, 0)
    running = every.select("*", *[F.coalesce(F.sum(c).over(own), F.lit(0)).alias(name) for name, c in sums.items()])
    before = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = every.groupBy("symbol", "date").agg(*[F.sum(c).alias(c) for c in sums.values()])
    days = days.select("symbol", "date", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"earlier_{c}") for c in sums.values()])
    at_ends = running.where("sign IS NOT NULL").join(days, ["symbol", "date"])
    totals = at_ends.groupBy("batch_id", "symbol").agg(
        *[F.sum(F.col("sign") * (F.col(name) + F.col(f"earlier_{c}"))).alias(name) for name, c in sums.items()]
    )
    return batches.join(totals, ["batch_id", "symbol"])
