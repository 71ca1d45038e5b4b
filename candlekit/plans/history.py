"""Jobs over the daily history: the archived bars extended with those of the candles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import finite
from ..functions.times import as_date, date_lit
from ..operators import bars as bars_ops
from ..operators import indicators, screens, signals
from ..operators.rows import write_rows
from ..sources.partitioned import stage
from ..sources.tables import read_table

YEAR = dt.timedelta(days=364)


def _history(spark: SparkSession, folder: str, first=None, last=None) -> DataFrame:
    """Archived bars and the candles' daily bars, which replace archived ones; optionally
    only those dated from ``first`` to ``last``."""
    archive = read_table(spark, folder, "bar_archive")
    candles = read_table(spark, folder, "candle_store")
    if first is not None:
        archive = archive.where(F.to_date("bucket").between(date_lit(first), date_lit(last)))
        candles = candles.where(F.to_date("timestamp").between(date_lit(first), date_lit(last)))
    return write_rows(archive, bars_ops.resample_bars(candles, "1d"), ["symbol", "bucket"], "upsert")


def daily_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the archived bars extended with the current ones as one table; read it back."""
    return stage(_history(spark, folder), "daily-history")[0]


def week_low_distance(spark: SparkSession, folder: str, as_of="2025-03-12") -> DataFrame:
    """How far each symbol's latest close lies above its lowest low of the last 52 weeks."""
    day = as_date(as_of)
    return screens.low_distance(_history(spark, folder, day - YEAR, day))


def strategy_scorecard(spark: SparkSession, folder: str, bars_held: int = 5) -> DataFrame:
    """Each strategy's signals scored by the price ``bars_held`` daily bars later."""
    return signals.scorecard(read_table(spark, folder, "signal_history"), _history(spark, folder), bars_held)


def macd_settings_search(spark: SparkSession, folder: str) -> DataFrame:
    """Which MACD periods would have traded best over the whole daily history."""
    return indicators.search_settings(_history(spark, folder).where(finite(F.col("close")) > 0))


def signal_context(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored signal with what was known of its symbol that evening."""
    return signals.context(
        read_table(spark, folder, "signal_history"), _history(spark, folder),
        read_table(spark, folder, "candle_store"), read_table(spark, folder, "holdings"),
    )


def strategy_equity_curve(spark: SparkSession, folder: str, bars_held: int = 5) -> DataFrame:
    """Each strategy's account value if every stored signal were traded for ``bars_held`` bars."""
    return signals.equity_curve(read_table(spark, folder, "signal_history"), _history(spark, folder), bars_held)
