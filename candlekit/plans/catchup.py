"""Catching up after missed evenings: candles, daily bars, signals, messages, checkpoint.

The stored tables lie below one folder. The checkpoint is saved last and marks the evenings that
are done, so a run that stops anywhere is made good by starting it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import date_lit
from ..operators import bars as bars_ops
from ..operators import indicators, screens
from ..operators.rows import write_rows
from ..session import new_work_dir
from ..sources import candle_table, checkpoint, outbox, partitioned
from ..sources.tables import SIGNALS, read_table
from .history import daily_history
from .maintenance import BAR_PARTS, create_bar_table, read_bar_table
from .snapshots import SIGNAL_PARTS, create_signal_table, read_signal_table


def _refresh_dates(spark: SparkSession, root: str, dates: list[dt.date]) -> None:
    """Recompute the daily bars of ``dates``, reading only their candles and bars."""
    candles = candle_table.read_versioned(spark, f"{root}/candles").where(F.col("date").isin(dates))
    stored = read_bar_table(spark, f"{root}/bars", min(dates), max(dates)).where(F.to_date("bucket").isin(dates))
    rows = write_rows(stored, bars_ops.resample_bars(candles, "1d"), ["symbol", "bucket"], "upsert")
    partitioned.replace_partitions(rows.withColumn("bucket_date", F.to_date("bucket")), f"{root}/bars", BAR_PARTS, label="bars")


def _store_and_publish(
    spark: SparkSession, root: str, done: dt.date | None, strategy_id: int, band: tuple[float, float], days: int
) -> list[dt.date]:
    """Store and publish the signals of every date with bars after ``done``; returns these dates."""
    table, day = f"{root}/signal_history", F.to_date("bucket")
    bars = read_bar_table(spark, f"{root}/bars")
    later = bars if done is None else bars.where(day > date_lit(done))
    missed = sorted(row[0] for row in later.select(day).distinct().collect())  # bounded by the calendar
    if not missed:
        return []
    partitioned.finish_changes(spark, table)
    recent = day >= date_lit(missed[0] - dt.timedelta(days=days))
    flags = indicators.cross_flags(indicators.macd(bars)).where(recent)
    found = screens.trends_by_date(bars.where(recent), flags, band, days).where(F.col("date").isin(missed))
    new = found.withColumn("strategy_id", F.lit(int(strategy_id))).select(*SIGNALS.fieldNames())
    touched = [{"strategy_id": int(strategy_id), "date": date} for date in missed]
    change = partitioned.prepare_change(new, SIGNAL_PARTS, touched, "signals", spread=True)
    others = read_signal_table(spark, table).where(F.col("date").isin(missed) & (F.col("strategy_id") != strategy_id))
    told = spark.read.schema(new.schema).parquet(change.staged).unionByName(others)
    messages = told.select("strategy_id", "symbol", "date", "cross_trend")
    change.sent = outbox.staged_messages(messages, f"{root}/outbox", f"evenings-after-{done}")
    partitioned.commit_change(spark, table, change)
    return missed


def catch_up(
    spark: SparkSession, root: str, waiting: DataFrame, strategy_id: int = 1, band=(5, 500), days: int = 14
) -> list[dt.date]:
    """Bring the tables below ``root`` up to date with the ``waiting`` candles.

    These are upserted and the daily bars of their dates recomputed, corrections to older candles
    included. Every date with bars after the checkpoint's newest candle is then screened as if it
    were the last one; the trends found replace the strategy's signals of that date, and all
    signals of these dates are published, in one folder of messages for each catch-up. Returns
    the dates. With nothing new, no table changes.
    """
    saved = checkpoint.read_checkpoint(spark, f"{root}/checkpoint")
    done = saved.agg(F.to_date(F.max("timestamp"))).first()[0]
    dates = candle_table.apply_batch(spark, f"{root}/candles", waiting)
    if dates:
        _refresh_dates(spark, root, dates)
    missed = _store_and_publish(spark, root, done, strategy_id, band, days)
    checkpoint.write_checkpoint(candle_table.read(spark, f"{root}/candles"), f"{root}/checkpoint")
    return missed


def create_tables(spark: SparkSession, root: str, tables: str) -> None:
    """Set up the stored tables below ``root`` as the last evening left them, from a folder of tables."""
    candles = read_table(spark, tables, "candle_store")
    candle_table.create(candles, f"{root}/candles")
    create_bar_table(daily_history(spark, tables), f"{root}/bars")
    create_signal_table(read_table(spark, tables, "signal_history"), f"{root}/signal_history")
    checkpoint.write_checkpoint(candles, f"{root}/checkpoint")


def missed_evenings_run(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Load the candle feed that waited while evenings were missed, and make up for each of
    them; returns the whole signal history."""
    root = work_dir or new_work_dir(spark, "missed-evenings")
    create_tables(spark, root, folder)
    catch_up(spark, root, read_table(spark, folder, "candle_feed"))
    return read_signal_table(spark, f"{root}/signal_history")
