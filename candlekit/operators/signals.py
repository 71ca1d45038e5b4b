"""Screener signals: first hit per symbol of a run, and the stored signal history.

A run is one (strategy_id, run_date). The first hit of a symbol is its hit with the
smallest ``hit_id``; later hits of the same symbol are dropped even when their trend
differs. ``min_by`` inside a partial aggregate picks it, so no run is sorted whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import finite
from ..functions.times import date_lit
from .volume import daily_rvol

HIT_COLUMNS = ["hit_id", "strategy_id", "run_date", "symbol", "cross_trend", "detected_at"]


def first_per_symbol(hits: DataFrame, order_by: str = "hit_id") -> DataFrame:
    """One row per (strategy_id, run_date, symbol): the first hit, all columns unchanged."""
    cols = hits.columns
    first = hits.groupBy("strategy_id", "run_date", "symbol").agg(
        F.min_by(F.struct(*cols), F.col(order_by)).alias("_h")
    )
    return first.select(*[F.col(f"_h.{c}").alias(c) for c in cols])


def run_slices(hits: DataFrame) -> DataFrame:
    """The signal rows the runs in ``hits`` store: (strategy_id, date, symbol, cross_trend)."""
    return first_per_symbol(hits).select(
        "strategy_id", F.col("run_date").alias("date"), "symbol", "cross_trend"
    )


def signals_of_day(history: DataFrame, strategy_id: int, day) -> DataFrame:
    """The symbols one strategy signalled on one day (a partition-pruned read)."""
    return history.where(
        (F.col("strategy_id") == strategy_id) & (F.col("date") == date_lit(day))
    ).select("symbol")


def scorecard(history: DataFrame, bars: DataFrame, bars_held: int = 5) -> DataFrame:
    """Per (strategy_id, cross_trend): signals, those with a price ``bars_held`` bars after
    the signal's date, wins (the price went the signalled way) and the mean return in percent.

    Bars without a finite close above 0 are left out. Entry and exit are found once per
    symbol and date, before signals are joined.
    """
    w = Window.partitionBy("symbol").orderBy("bucket")
    priced = bars.where(finite(F.col("close")) > 0).select(
        "symbol", "bucket", "close", F.lead("close", bars_held).over(w).alias("_exit")
    )
    change = (F.col("_exit") - F.col("close")) * 100 / F.col("close")
    returns = priced.groupBy("symbol", F.to_date("bucket").alias("date")).agg(
        F.max_by(change, "bucket").alias("_return")
    )
    gain = F.col("_return")
    won = ((F.col("cross_trend") == "up") & (gain > 0)) | ((F.col("cross_trend") == "down") & (gain < 0))
    return history.join(returns, ["symbol", "date"], "left").groupBy("strategy_id", "cross_trend").agg(
        F.count(F.lit(1)).alias("signals"),
        F.count(gain).alias("priced"),
        F.count(F.when(won, 1)).alias("wins"),
        F.avg(gain).alias("avg_return_pct"),
    )


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns the signals ``old`` into ``new``, one row per signal added, changed or withdrawn:
    (strategy_id, date, symbol, change, old_trend, new_trend)."""
    keys = ["strategy_id", "date", "symbol"]
    before = old.select(*keys, F.struct(F.col("cross_trend").alias("trend")).alias("old"))
    after = new.select(*keys, F.struct(F.col("cross_trend").alias("trend")).alias("new"))
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "withdrawn")
        .when(~F.col("old.trend").eqNullSafe(F.col("new.trend")), "changed")
    )
    found = before.join(after, keys, "full_outer").withColumn("change", change).where("change IS NOT NULL")
    return found.select(*keys, "change", F.col("old.trend").alias("old_trend"), F.col("new.trend").alias("new_trend"))


def context(history: DataFrame, bars: DataFrame, candles: DataFrame, holdings: DataFrame, days: int = 364) -> DataFrame:
    """Every signal with what was known of its symbol at the end of its date.

    Bars, daily volumes, ownership figures and signals become one row per symbol and date,
    and windows over these look back from each: to the latest finite close and the least
    finite low of the last ``days``, the latest relative volume over three dates and the
    latest ownership figures. Without any of a kind, its columns are NULL.
    """
    day = F.to_date("date").alias("day")
    figures = F.struct("date", "p_insider", "p_inst", "n_inst")
    kinds = [
        bars.groupBy("symbol", F.to_date("bucket").alias("day")).agg(
            F.max_by(finite(F.col("close")), "bucket").alias("close"), F.min(finite(F.col("low"))).alias("low")),
        daily_rvol(candles, 3).select("symbol", F.col("date").alias("day"), F.struct("rvol").alias("volume")),
        holdings.groupBy("symbol", day).agg(F.max_by(figures, F.struct("date", "strategy_id")).alias("owners")),
        history.groupBy("symbol", day).agg(F.collect_list(F.struct("strategy_id", "cross_trend")).alias("signals")),
    ]
    every = kinds[0]
    for kind in kinds[1:]:
        every = every.unionByName(kind, allowMissingColumns=True)
    merged = every.groupBy("symbol", "day").agg(*[F.max(c).alias(c) for c in ("close", "low", "volume", "owners", "signals")])
    symbol = Window.partitionBy("symbol").orderBy(F.unix_date("day"))
    year, past = symbol.rangeBetween(-days, 0), symbol.rangeBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when(F.col("close").isNotNull(), F.struct("day", "close")), ignorenulls=True).over(year)
    known = merged.select(
        "symbol", "day", "signals", latest.alias("price"), F.min("low").over(year).alias("low_52w"),
        F.last("volume", ignorenulls=True).over(past).alias("volume"), F.last("owners", ignorenulls=True).over(past).alias("owners"),
    ).where("signals IS NOT NULL")
    both = F.col("price").isNotNull() & F.col("low_52w").isNotNull()
    close, low = F.when(both, F.col("price.close")), F.when(both, F.col("low_52w"))
    return known.select("*", F.explode("signals").alias("signal")).select(
        "signal.strategy_id", F.col("day").alias("date"), "symbol", "signal.cross_trend",
        F.when(both, F.col("price.day")).alias("close_date"), close.alias("close"), low.alias("low_52w"),
        F.when(low > 0, (close - low) * 100 / low).alias("distance_pct"), F.col("volume.rvol").alias("rvol_eh"),
        F.col("owners.date").alias("snapshot_at"), "owners.p_insider", "owners.p_inst", "owners.n_inst",
    )


def equity_curve(history: DataFrame, bars: DataFrame, bars_held: int = 5) -> DataFrame:
    """Each strategy's account, day by day: (strategy_id, date, positions, day_return, equity, drawdown).

    A signal with ``bars_held`` bars after its date is held on each of them, short for
    ``down``; the day's return is the mean over all positions. Bars without a finite close
    above 0 are left out.
    """
    order = Window.partitionBy("symbol").orderBy("bucket")
    closes = bars.where(finite(F.col("close")) > 0).select("symbol", "bucket", "close")
    moves = closes.withColumn("move", F.struct(F.to_date("bucket").alias("date"), (F.col("close") / F.lag("close").over(order) - 1).alias("change")))
    held = F.array(*[F.lead("move", i).over(order) for i in range(1, bars_held + 1)])
    paths = moves.select("symbol", F.to_date("bucket").alias("date"), "bucket", held.alias("held"))
    paths = paths.groupBy("symbol", "date").agg(F.max_by("held", "bucket").alias("held")).where(F.get("held", F.lit(bars_held - 1)).isNotNull())
    sign = F.when(F.col("cross_trend") == "up", 1).when(F.col("cross_trend") == "down", -1)
    positions = history.withColumn("sign", sign).where("sign IS NOT NULL").join(paths, ["symbol", "date"])
    days = positions.select("strategy_id", "sign", F.explode("held").alias("day")).groupBy("strategy_id", F.col("day.date").alias("date")).agg(
        F.count(F.lit(1)).alias("positions"), F.avg(F.col("sign") * F.col("day.change")).alias("day_return")
    )
    account = Window.partitionBy("strategy_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    grown = days.withColumn("equity", F.product(1 + F.col("day_return")).over(account))
    peak = F.greatest(F.max("equity").over(account), F.lit(1.0))
    return grown.withColumn("drawdown", 1 - F.col("equity") / peak)
