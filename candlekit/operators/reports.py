"""Reports over candles and the feed: calendars, coverage, zone conversion, month
slices, feed quality and approximate statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import is_number
from ..functions.times import as_datetime, ntz, previous_weekday_col, zone_wall_clock
from ..sources.tables import CANDLE_VALUES

WALL_FORMAT = "yyyy-MM-dd HH:mm:ss"


def trading_calendar(candles: DataFrame) -> DataFrame:
    """Each date with candles and the weekday before it (holidays are not known)."""
    days = candles.select(F.to_date("timestamp").alias("date")).distinct()
    return days.select("date", previous_weekday_col(F.col("date")).alias("last_trading_day"))


def localize_times(df: DataFrame, column: str, zone: str = "Asia/Kolkata") -> DataFrame:
    """Add ``local_time`` (the zoneless wall clock of instant ``column`` in ``zone``) and
    ``local_text`` (that time as ``yyyy-MM-dd HH:mm:ss``, fraction dropped)."""
    local = zone_wall_clock(F.col(column), zone)
    return df.withColumn("local_time", local).withColumn("local_text", F.date_format(local, WALL_FORMAT))


def _span_label(seconds):
    """'<n> seconds' under a minute; else minutes under an hour, else hours. Whole
    quotients have no decimals; others one decimal, rounded half-even on the exact
    binary value of the double quotient (``format_number`` with pattern ``0.0``).
    ``seconds`` must be the column ``span_seconds``."""
    s = seconds
    return (
        F.when(s < 60, F.concat(s.cast("string"), F.lit(" seconds")))
        .when(
            s < 3600,
            F.concat(
                F.when(s % 60 == 0, (s / 60).cast("bigint").cast("string")).otherwise(F.expr("format_number(span_seconds / 60.0D, '0.0')")),
                F.lit(" minutes"),
            ),
        )
        .otherwise(
            F.concat(
                F.when(s % 3600 == 0, (s / 3600).cast("bigint").cast("string")).otherwise(F.expr("format_number(span_seconds / 3600.0D, '0.0')")),
                F.lit(" hours"),
            )
        )
    )


def coverage_report(candles: DataFrame) -> DataFrame:
    """Per symbol-day: first and last candle time and a readable span between them."""
    daily = candles.groupBy("symbol", F.to_date("timestamp").alias("date")).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
    span = F.expr("timestampdiff(SECOND, first_ts, last_ts)").cast("bigint")
    return daily.withColumn("span_seconds", span).withColumn("span_label", _span_label(F.col("span_seconds")))


def fetch_plan(symbols: DataFrame, candles: DataFrame) -> DataFrame:
    """The (symbol, month) requests that would fill the trading dates ``symbols`` miss.

    Trading dates are the weekdays on which any symbol has a candle. Each symbol's dates
    form one array, bounded by the calendar, and are taken from the calendar's array.
    """
    day = F.to_date("timestamp")
    weekday = ~F.dayofweek(day).isin(1, 7)
    calendar = candles.where(weekday).agg(F.collect_set(day)).scalar()
    held = candles.groupBy("symbol").agg(F.collect_set(day).alias("_held"))
    wanted = symbols.select("symbol").distinct().join(held, "symbol", "left")
    none = F.array().cast("array<date>")
    missed = wanted.select("symbol", F.explode(F.array_except(calendar, F.coalesce("_held", none))).alias("_day"))
    return missed.groupBy("symbol", F.date_format("_day", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("missing_days"),
        F.min("_day").alias("first_missing"),
        F.max("_day").alias("last_missing"),
    )


def month_slice(candles: DataFrame, as_of) -> DataFrame:
    """The candles of the calendar month of ``as_of``, labelled ``yyyy-MM``.

    The month is a literal timestamp range, so the filter reaches the Parquet scan.
    """
    t = as_datetime(as_of)
    start = dt.datetime(t.year, t.month, 1)
    end = dt.datetime(t.year + (t.month == 12), t.month % 12 + 1, 1)
    ts = F.col("timestamp")
    return candles.where((ts >= ntz(start)) & (ts < ntz(end))).withColumn(
        "month", F.lit(f"{t.year:04d}-{t.month:02d}")
    )


def feed_quality_summary(feed: DataFrame) -> DataFrame:
    """Per fetched batch: rows, distinct keys, exact repeats, and rows with NULLs, NaN
    prices, high below low, or a weekend time.

    Three partial aggregates, each shrinking the data: whole rows, then keys, then
    batches. Row-level flags are counted with each distinct row's multiplicity.
    """
    cols = feed.columns
    prices = ["open", "high", "low", "close"]
    any_null = F.lit(False)
    for c in CANDLE_VALUES:
        any_null = any_null | F.col(c).isNull()
    any_nan = F.lit(False)
    for c in prices:
        any_nan = any_nan | F.coalesce(F.isnan(c), F.lit(False))
    inverted = is_number(F.col("high")) & is_number(F.col("low")) & (F.col("high") < F.col("low"))
    weekend = F.dayofweek("timestamp").isin(1, 7)
    # One shuffle on the key serves both the row and the key aggregate.
    rows = feed.repartition("batch_id", "symbol", "timestamp").groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    rows = rows.select(
        "batch_id", "symbol", "timestamp", "received_at", "n",
        (F.col("n") * any_null.cast("int")).alias("null_n"),
        (F.col("n") * any_nan.cast("int")).alias("nan_n"),
        (F.col("n") * F.coalesce(inverted, F.lit(False)).cast("int")).alias("inv_n"),
        (F.col("n") * weekend.cast("int")).alias("wk_n"),
    )
    keys = rows.groupBy("batch_id", "symbol", "timestamp").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("null_n").alias("null_n"), F.sum("nan_n").alias("nan_n"),
        F.sum("inv_n").alias("inv_n"), F.sum("wk_n").alias("wk_n"),
        F.max("received_at").alias("received_at"),
    )
    return keys.groupBy("batch_id").agg(
        F.max("received_at").alias("received_at"),
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        (F.sum("n") - F.sum("distinct_rows")).cast("bigint").alias("repeats"),
        F.sum("null_n").cast("bigint").alias("null_rows"),
        F.sum("nan_n").cast("bigint").alias("nan_rows"),
        F.sum("inv_n").cast("bigint").alias("inverted_rows"),
        F.sum("wk_n").cast("bigint").alias("weekend_rows"),
    )


def approx_distinct_symbols_per_day(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per candle date: an HyperLogLog++ estimate of distinct symbols and the exact row
    count. The sketch is a partial aggregate with a fixed-size buffer per date."""
    return feed.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.approx_count_distinct("symbol", rsd).cast("bigint").alias("symbols"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def approx_daily_volume_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per symbol: number of days with a volume and approximate median and 90th
    percentile of daily volume (rank error at most n / ``accuracy``)."""
    known = daily.where(F.col("volume").isNotNull())
    return known.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.percentile_approx("volume", 0.5, accuracy).cast("bigint").alias("p50"),
        F.percentile_approx("volume", 0.9, accuracy).cast("bigint").alias("p90"),
    )
