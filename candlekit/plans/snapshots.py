"""Daily snapshot jobs: screener signals into the signal history, ownership figures for
the signalled symbols, and the signal outbox.

The signal history is stored partitioned by (strategy_id, date) and the holdings by
(strategy_id, snapshot_date), so replacing one day of one strategy rewrites exactly one
partition. New slices are computed and staged before the old ones are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import as_date, date_lit
from ..operators import bars as bars_ops
from ..operators import holdings as holding_ops
from ..operators import indicators, screens, signals
from ..session import new_work_dir
from ..sources import outbox, partitioned
from ..sources.pages import extract_holder_pairs as pairs_of_pages
from ..sources.tables import HOLDINGS, SIGNALS, read_table
from .history import daily_history

SIGNAL_PARTS = ["strategy_id", "date"]
HOLDING_PARTS = ["strategy_id", "snapshot_date"]
RUN_DATE = "2025-03-12"
RUN_TS = "2025-03-12 23:00:00"


def _work(spark, work_dir, label):
    return work_dir or new_work_dir(spark, label)


# Signal history -------------------------------------------------------------------


def create_signal_table(history: DataFrame, table: str) -> None:
    partitioned.write_table(history.select(*SIGNALS.fieldNames()), table, SIGNAL_PARTS, spread=True)


def read_signal_table(spark: SparkSession, table: str) -> DataFrame:
    return partitioned.read_table(spark, table, SIGNALS).select(*SIGNALS.fieldNames())


def replace_signal_slice(table: str, new_rows: DataFrame, strategy_id: int, day) -> None:
    """Make ``new_rows`` (symbol, cross_trend) the whole (strategy_id, day) slice.

    An empty ``new_rows`` clears the slice. The first row per symbol is kept when the
    input holds several, in the order given by a ``hit_id`` column if present.
    """
    rows = new_rows
    if "hit_id" in rows.columns:
        rows = rows.groupBy("symbol").agg(F.min_by("cross_trend", "hit_id").alias("cross_trend"))
    slice_rows = rows.select(
        F.lit(int(strategy_id)).alias("strategy_id"), date_lit(day).alias("date"), "symbol", "cross_trend"
    )
    partitioned.replace_partitions(
        slice_rows.select(*SIGNALS.fieldNames()), table, SIGNAL_PARTS,
        [{"strategy_id": int(strategy_id), "date": as_date(day)}], label="signals",
    )


def store_runs(table: str, hits: DataFrame) -> None:
    """Replace the slice of every run in ``hits`` with its first hit per symbol."""
    partitioned.replace_partitions(
        signals.run_slices(hits).select(*SIGNALS.fieldNames()), table, SIGNAL_PARTS, label="signals", spread=True
    )


def store_and_publish_runs(table: str, outbox_path: str, hits: DataFrame) -> None:
    """Store the runs in ``hits`` like :func:`store_runs`, and send one message for every signal
    that this adds, changes or withdraws. Both happen once or not at all."""
    spark = hits.sparkSession
    partitioned.finish_changes(spark, table)
    new, runs = signals.run_slices(hits).select(*SIGNALS.fieldNames()), hits.select("strategy_id", F.col("run_date").alias("date")).distinct()
    old = read_signal_table(spark, table).join(runs, ["strategy_id", "date"], "left_semi")
    changed, _ = partitioned.stage(signals.changes(old, new), "signal-changes")
    if not changed.isEmpty():
        change = partitioned.prepare_change(new, SIGNAL_PARTS, label="signals", spread=True)
        change.sent = outbox.staged_messages(changed, outbox_path)
        partitioned.commit_change(spark, table, change)


def _signal_work_table(spark, folder, work_dir, label):
    work = _work(spark, work_dir, label)
    table = f"{work}/signal_history"
    create_signal_table(read_table(spark, folder, "signal_history"), table)
    return table


def first_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return signals.first_per_symbol(read_table(spark, folder, "screen_hits"))


def replace_signals(
    spark: SparkSession, folder: str, strategy_id: int = 2, day="2025-03-07", work_dir: str | None = None
) -> DataFrame:
    """Replace one strategy's day of signals with that day's screener run."""
    table = _signal_work_table(spark, folder, work_dir, "replace-signals")
    hits = read_table(spark, folder, "screen_hits")
    batch = hits.where((F.col("strategy_id") == strategy_id) & (F.col("run_date") == date_lit(day)))
    replace_signal_slice(table, batch.select("hit_id", "symbol", "cross_trend"), strategy_id, day)
    return read_signal_table(spark, table)


def signal_store(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Store every screener run of ``screen_hits`` into the signal history."""
    table = _signal_work_table(spark, folder, work_dir, "signal-store")
    store_runs(table, read_table(spark, folder, "screen_hits"))
    return read_signal_table(spark, table)


def gap_signal_snapshot(
    spark: SparkSession, folder: str, strategy_id: int = 4, date=RUN_DATE, min_pct=5, work_dir: str | None = None
) -> DataFrame:
    """Screen one date for opening gaps and store the symbols found as its signals."""
    table = _signal_work_table(spark, folder, work_dir, "gap-snapshot")
    found = screens.gap_up(read_table(spark, folder, "candle_store"), min_pct, date)
    replace_signal_slice(table, found.select("symbol", F.lit("up").alias("cross_trend")), strategy_id, date)
    return read_signal_table(spark, table)


def trend_signal_backfill(
    spark: SparkSession, folder: str, strategy_id: int = 1, band=(5, 500), days: int = 14,
    work_dir: str | None = None,
) -> DataFrame:
    """Store the trend screen's signals for every date of the daily history, each date
    screened as if it were the last one."""
    table = _signal_work_table(spark, folder, work_dir, "trend-backfill")
    bars = daily_history(spark, folder)
    flags = indicators.cross_flags(indicators.macd(bars))
    found = screens.trends_by_date(bars, flags, band, days).withColumn("strategy_id", F.lit(int(strategy_id)))
    dates = bars.select(F.to_date("bucket")).distinct().collect()  # bounded by the calendar
    partitioned.replace_partitions(
        found.select(*SIGNALS.fieldNames()), table, SIGNAL_PARTS,
        [{"strategy_id": int(strategy_id), "date": d[0]} for d in dates], label="signals", spread=True,
    )
    return read_signal_table(spark, table)


def trend_signals(candles: DataFrame, as_of, band=(5, 500), lookback=(2, "weeks")) -> DataFrame:
    """Sustained MACD crossovers on daily bars of symbols whose latest close is in
    ``band``: (symbol, cross_trend). One plan keyed by symbol after the bar aggregate."""
    daily = bars_ops.resample_bars(candles, "1d")
    daily = daily.where(F.to_date("bucket") <= date_lit(as_of))
    banded = screens.close_price_filter(daily, band[0], band[1], "latest")
    flags = indicators.cross_flags(indicators.macd(banded))
    return screens.detect_trend(flags, "both", as_of, *lookback)


def trend_signal_snapshot(
    spark: SparkSession, folder: str, strategy_id: int = 1, as_of=RUN_DATE, work_dir: str | None = None
) -> DataFrame:
    """Screen daily bars and store the day's signals for one strategy."""
    table = _signal_work_table(spark, folder, work_dir, "trend-snapshot")
    found = trend_signals(read_table(spark, folder, "candle_store"), as_of)
    replace_signal_slice(table, found, strategy_id, as_of)
    return read_signal_table(spark, table)


def signal_publish(spark: SparkSession, folder: str, day=RUN_DATE, work_dir: str | None = None) -> DataFrame:
    """Write each stored signal of ``day`` as one JSON message to a text outbox and
    return the messages read back with the values they carry."""
    work = _work(spark, work_dir, "outbox")
    path = f"{work}/outbox"
    history = read_table(spark, folder, "signal_history")
    rows = history.where(F.col("date") == date_lit(day)).select("strategy_id", "symbol", "date", "cross_trend")
    outbox.write_outbox(rows, path)
    sent = outbox.read_outbox(spark, path)
    parsed = F.from_json("message", "strategy_id int, symbol string, date date, cross_trend string")
    return sent.select(parsed.alias("m"), "message").select("m.*", "message")


def signal_change_publish(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Store every screener run and tell subscribers what changed, one message per signal;
    returns the messages read back with the values they carry."""
    table = _signal_work_table(spark, folder, work_dir, "signal-changes")
    path = f"{table}-outbox"
    store_and_publish_runs(table, path, read_table(spark, folder, "screen_hits"))
    schema = "strategy_id int, date date, symbol string, change string, old_trend string, new_trend string"
    sent = outbox.read_outbox(spark, path)
    return sent.select(F.from_json("message", schema).alias("m"), "message").select("m.*", "message")


# Holdings -------------------------------------------------------------------------


def create_holdings_table(holdings: DataFrame, table: str) -> None:
    rows = holdings.select(*HOLDINGS.fieldNames()).withColumn("snapshot_date", F.to_date("date"))
    partitioned.write_table(rows, table, HOLDING_PARTS, spread=True)


def read_holdings_table(spark: SparkSession, table: str) -> DataFrame:
    schema = T.StructType([*HOLDINGS.fields, T.StructField("snapshot_date", T.DateType())])
    return partitioned.read_table(spark, table, schema).select(*HOLDINGS.fieldNames())


def replace_holdings(table: str, rows: DataFrame, strategy_id: int, run_day) -> None:
    """Make ``rows`` the strategy's snapshot for ``run_day`` (cleared when empty)."""
    slice_rows = rows.select(*HOLDINGS.fieldNames()).withColumn("snapshot_date", date_lit(run_day))
    partitioned.replace_partitions(
        slice_rows, table, HOLDING_PARTS,
        [{"strategy_id": int(strategy_id), "snapshot_date": as_date(run_day)}], label="holdings",
    )


def holdings_for_signals(
    spark: SparkSession, folder: str, strategy_id: int = 1, day=RUN_DATE, run_ts=RUN_TS
) -> DataFrame:
    rows, _ = holding_ops.holdings_for_signals(
        read_table(spark, folder, "signal_history"), read_table(spark, folder, "holder_pages"),
        strategy_id, day, run_ts,
    )
    return rows


def ownership_snapshot(
    spark: SparkSession, folder: str, strategy_id: int = 1, day=RUN_DATE, run_ts=RUN_TS,
    work_dir: str | None = None,
) -> DataFrame:
    """Replace one strategy's ownership snapshot for the run day with the figures of its
    signalled symbols' pages. The page report is written next to the table."""
    work = _work(spark, work_dir, "ownership")
    table = f"{work}/holdings"
    create_holdings_table(read_table(spark, folder, "holdings"), table)
    history = read_table(spark, folder, "signal_history")
    rows, report = holding_ops.holdings_for_signals(
        history, read_table(spark, folder, "holder_pages"), strategy_id, day, run_ts
    )
    if not signals.signals_of_day(history, strategy_id, day).isEmpty():
        report.write.mode("overwrite").parquet(f"{work}/page_report")
        replace_holdings(table, rows, strategy_id, as_date(run_ts))
    return read_holdings_table(spark, table)


def evening_snapshot_run(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Replay every evening: store the screener's hits, then replace the ownership snapshot
    of each strategy and date that has pages. Pages that can't be used are reported next to
    the tables. Returns every stored signal with its figures."""
    work = _work(spark, work_dir, "evening")
    history = signal_store(spark, folder, work)
    table = f"{work}/holdings"
    create_holdings_table(read_table(spark, folder, "holdings"), table)
    chosen, _ = partitioned.stage(
        holding_ops.holdings_of_runs(history, read_table(spark, folder, "holder_pages")), "evening-pages"
    )
    ok = F.col("status_label") == "ok"
    chosen.where(~ok).write.mode("overwrite").parquet(f"{work}/page_report")
    rows = chosen.where(ok).withColumn("snapshot_date", F.col("run_day"))
    runs = chosen.select("strategy_id", "run_day").distinct().collect()  # strategies x days
    partitioned.replace_partitions(
        rows.select(*HOLDINGS.fieldNames(), "snapshot_date"), table, HOLDING_PARTS,
        [{"strategy_id": r.strategy_id, "snapshot_date": r.run_day} for r in runs], label="holdings", spread=True,
    )
    return holding_ops.signal_ownership(history, read_holdings_table(spark, table))


def signal_ownership_report(spark: SparkSession, folder: str) -> DataFrame:
    return holding_ops.signal_ownership(
        read_table(spark, folder, "signal_history"), read_table(spark, folder, "holdings")
    )


def extract_holder_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return pairs_of_pages(read_table(spark, folder, "holder_pages"))


def page_status(spark: SparkSession, folder: str) -> DataFrame:
    return holding_ops.page_status(read_table(spark, folder, "holder_pages"))


def pivot_holdings(spark: SparkSession, folder: str) -> DataFrame:
    return holding_ops.pivot_holdings(pairs_of_pages(read_table(spark, folder, "holder_pages")))


def clean_holdings(spark: SparkSession, folder: str) -> DataFrame:
    pages = read_table(spark, folder, "holder_pages")
    return holding_ops.clean_holdings(holding_ops.pivot_holdings(pairs_of_pages(pages)))
