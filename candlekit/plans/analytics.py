"""Analysis jobs over a folder of stored tables.

Each function takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame. Parameters default to the
screener's standard run (as of the close of 2025-03-12) and can be overridden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bars as bars_ops
from ..operators import indicators, ranges, screens, volume
from ..session import new_work_dir
from ..sources import listing
from ..sources.tables import read_table

AS_OF = "2025-03-12 15:00:00"
SCREEN_DATE = "2025-03-12"
DAYS = 3


def candles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "candle_store")


# Volume ---------------------------------------------------------------------------


def daily_volume_eh(spark: SparkSession, folder: str) -> DataFrame:
    return volume.daily_volume(candles(spark, folder), "eh")


def daily_volume_mh(spark: SparkSession, folder: str) -> DataFrame:
    return volume.daily_volume(candles(spark, folder), "mh")


def total_volume_eh(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return volume.total_volume(candles(spark, folder), "eh", as_of)


def total_volume_mh(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return volume.total_volume(candles(spark, folder), "mh", as_of)


def average_daily_volume_eh(spark: SparkSession, folder: str, n=DAYS, as_of=AS_OF) -> DataFrame:
    return volume.average_daily_volume(candles(spark, folder), n, as_of, "eh")


def average_daily_volume_mh(spark: SparkSession, folder: str, n=DAYS, as_of=AS_OF) -> DataFrame:
    return volume.average_daily_volume(candles(spark, folder), n, as_of, "mh")


def relative_volume_eh(spark: SparkSession, folder: str, n=DAYS, as_of=AS_OF) -> DataFrame:
    return volume.relative_volume(candles(spark, folder), n, as_of, "eh")


def relative_volume_mh(spark: SparkSession, folder: str, n=DAYS, as_of=AS_OF) -> DataFrame:
    return volume.relative_volume(candles(spark, folder), n, as_of, "mh")


def unusual_volume_screen(
    spark: SparkSession, folder: str, n=DAYS, as_of=AS_OF, threshold=3
) -> DataFrame:
    return volume.relative_volume_screen(candles(spark, folder), n, as_of, "eh", threshold)


def volume_profile(spark: SparkSession, folder: str, n=DAYS, as_of=AS_OF) -> DataFrame:
    return volume.volume_profile(candles(spark, folder), n, as_of)


def watchlist_volume(spark: SparkSession, folder: str, n=DAYS, as_of=AS_OF) -> DataFrame:
    """The volume profile of every symbol of the listed universe, zeros where it has no candles."""
    universe = listing.filter_universe(read_table(spark, folder, "listings"))
    return volume.for_symbols(volume_profile(spark, folder, n, as_of), universe)


def last_n_days(spark: SparkSession, folder: str, n=DAYS) -> DataFrame:
    return volume.last_n_days(candles(spark, folder), n)


def latest_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return volume.latest_timestamps(candles(spark, folder))


RANGE_DATE = "2025-03-10"
RANGE_START = "2025-03-10 09:30:00"
RANGE_END = "2025-03-10 10:30:00"


def volume_between(spark: SparkSession, folder: str, start=RANGE_START, end=RANGE_END, on_date=RANGE_DATE) -> DataFrame:
    return volume.volume_between(candles(spark, folder), start, end, on_date, by_symbol=True)


def volume_between_total(spark: SparkSession, folder: str, start=RANGE_START, end=RANGE_END, on_date=RANGE_DATE) -> DataFrame:
    return volume.volume_between(candles(spark, folder), start, end, on_date, by_symbol=False)


def volume_over_range(
    spark: SparkSession, folder: str, start="2025-01-15 11:00:00", end="2025-03-11 14:30:00", work_dir: str | None = None
) -> DataFrame:
    """Each symbol's volume over weeks, from stored sums of whole days and the candles of the
    range's first and last date."""
    path = f"{work_dir or new_work_dir(spark, 'day-blocks')}/blocks"
    ranges.day_blocks(candles(spark, folder)).write.partitionBy("level").parquet(path)
    return ranges.volume_in_range(candles(spark, folder), spark.read.parquet(path), start, end)


DATED = "2025-03-07"


def total_volume_on_dates(spark: SparkSession, folder: str, n=DAYS, date=DATED) -> DataFrame:
    return volume.total_volume_on_dates(candles(spark, folder), n, date, "eh")


def average_volume_on_dates(spark: SparkSession, folder: str, n=DAYS, date=DATED) -> DataFrame:
    return volume.average_volume_on_dates(candles(spark, folder), n, date, "mh")


# Bars and screens -------------------------------------------------------------------


def resample_bars_1h(spark: SparkSession, folder: str) -> DataFrame:
    return bars_ops.resample_bars(candles(spark, folder), "1h")


def resample_bars_4h(spark: SparkSession, folder: str) -> DataFrame:
    return bars_ops.resample_bars(candles(spark, folder), "4h")


def resample_bars_1d(spark: SparkSession, folder: str) -> DataFrame:
    return bars_ops.resample_bars(candles(spark, folder), "1d")


def resample_bars_1w(spark: SparkSession, folder: str) -> DataFrame:
    return bars_ops.resample_bars(candles(spark, folder), "1w")


BAND = (10, 50)


def close_price_filter_earliest(spark: SparkSession, folder: str, band=BAND) -> DataFrame:
    daily = bars_ops.resample_bars(candles(spark, folder), "1d")
    return screens.close_price_filter(daily, band[0], band[1], "earliest")


def close_price_filter_latest(spark: SparkSession, folder: str, band=BAND) -> DataFrame:
    daily = bars_ops.resample_bars(candles(spark, folder), "1d")
    return screens.close_price_filter(daily, band[0], band[1], "latest")


def macd(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.macd(bars_ops.resample_bars(candles(spark, folder), "1d"))


def cross_flags(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.cross_flags(macd(spark, folder))


LOOKBACK = (2, "weeks")


def filter_lookback(spark: SparkSession, folder: str, as_of=SCREEN_DATE, lookback=LOOKBACK) -> DataFrame:
    return screens.filter_lookback(cross_flags(spark, folder), as_of, *lookback)


def _trend(spark, folder, direction, as_of, lookback):
    return screens.detect_trend(cross_flags(spark, folder), direction, as_of, *lookback)


def detect_trend_up(spark: SparkSession, folder: str, as_of=SCREEN_DATE, lookback=LOOKBACK) -> DataFrame:
    return _trend(spark, folder, "up", as_of, lookback)


def detect_trend_down(spark: SparkSession, folder: str, as_of=SCREEN_DATE, lookback=LOOKBACK) -> DataFrame:
    return _trend(spark, folder, "down", as_of, lookback)


def detect_trend_both(spark: SparkSession, folder: str, as_of=SCREEN_DATE, lookback=LOOKBACK) -> DataFrame:
    return _trend(spark, folder, "both", as_of, lookback)


def gap_up(spark: SparkSession, folder: str, min_pct=5) -> DataFrame:
    return screens.gap_up(candles(spark, folder), min_pct)


def gap_up_mh(spark: SparkSession, folder: str, min_pct=5) -> DataFrame:
    """Opening gaps between market-hours bars."""
    return screens.gap_up_bars(bars_ops.resample_bars(candles(spark, folder), "1d"), min_pct)


def trend_screen_hourly(spark: SparkSession, folder: str, as_of=SCREEN_DATE, days=DAYS) -> DataFrame:
    """Sustained MACD trends on hourly market-hours bars over the last ``days`` days."""
    hourly = bars_ops.resample_bars(candles(spark, folder), "1h")
    end = F.to_timestamp_ntz(F.lit(f"{str(as_of)[:10]} 23:59:59.999999"))
    hourly = hourly.where(F.col("bucket") <= end)
    flags = indicators.cross_flags(indicators.macd(hourly))
    return screens.detect_trend(flags, "both", as_of, days, "days")


def unusual_volume_screen_mh(
    spark: SparkSession, folder: str, n=DAYS, as_of=AS_OF, threshold=3
) -> DataFrame:
    """Symbols whose market-hours relative volume is strictly above ``threshold``."""
    return volume.relative_volume_screen(candles(spark, folder), n, as_of, "mh", threshold)
