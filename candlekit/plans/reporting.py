"""Report jobs over a folder of stored tables, and the SQL passthrough."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bars as bars_ops
from ..functions.times import as_date
from ..operators import reports, volume
from ..sources import listing
from ..sources.tables import read_table


def trading_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trading_calendar(read_table(spark, folder, "candle_store"))


def localize_times(spark: SparkSession, folder: str, zone: str = "Asia/Kolkata") -> DataFrame:
    pages = read_table(spark, folder, "holder_pages").select("page_id", "fetched_at")
    return reports.localize_times(pages, "fetched_at", zone)


def coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.coverage_report(read_table(spark, folder, "candle_store"))


def fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor requests that would fill the candle gaps of the listed universe."""
    universe = listing.filter_universe(read_table(spark, folder, "listings"))
    return reports.fetch_plan(universe, read_table(spark, folder, "candle_store"))


def month_slice(spark: SparkSession, folder: str, as_of="2025-02-14 10:00:00") -> DataFrame:
    return reports.month_slice(read_table(spark, folder, "candle_store"), as_of)


def approx_distinct_symbols_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_symbols_per_day(read_table(spark, folder, "candle_feed"))


def approx_daily_volume_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    daily = volume.daily_volume(read_table(spark, folder, "candle_store"), "eh")
    return reports.approx_daily_volume_quantiles(daily)


def register_views(spark: SparkSession, folder: str) -> None:
    """Register ``candles``, ``bars`` (daily, market hours) and ``signals`` as views."""
    candles = read_table(spark, folder, "candle_store")
    candles.createOrReplaceTempView("candles")
    bars_ops.resample_bars(candles, "1d").createOrReplaceTempView("bars")
    read_table(spark, folder, "signal_history").createOrReplaceTempView("signals")


def run_caller_sql(spark: SparkSession, query: str, params: dict | None = None) -> DataFrame:
    """Run a caller's parameterised SQL (named ``:markers``) over the registered views."""
    return spark.sql(query, args=dict(params or {}))


# An example of caller SQL: each signalled symbol's daily bar on its signal date.
SIGNAL_BARS_SQL = """
SELECT s.strategy_id, s.date, s.symbol, s.cross_trend, b.close, b.volume
FROM signals s
JOIN bars b ON b.symbol = s.symbol AND CAST(b.bucket AS DATE) = s.date
WHERE s.date >= :since
"""


def run_sql(spark: SparkSession, folder: str, since: str = "2025-03-01") -> DataFrame:
    """The passthrough applied to one caller query over the registered views."""
    register_views(spark, folder)
    return run_caller_sql(spark, SIGNAL_BARS_SQL, {"since": as_date(since)})
