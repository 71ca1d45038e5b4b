"""The signal outbox, the daily trend snapshot and the stored-bar refresh."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from candlekit.operators import bars as bars_ops
from candlekit.operators import screens
from candlekit.plans import maintenance, snapshots
from candlekit.session import new_work_dir
from candlekit.sources import outbox
from candlekit.sources.tables import read_table


def test_outbox_messages_carry_their_values(spark, sf_dir):
    out = snapshots.signal_publish(spark, sf_dir).collect()
    history = read_table(spark, sf_dir, "signal_history").where(F.col("date") == F.lit("2025-03-12").cast("date"))
    assert len(out) == history.count() > 0
    for r in out:
        msg = json.loads(r.message)
        assert set(msg) == {"strategy_id", "symbol", "date", "cross_trend"}
        assert (msg["strategy_id"], msg["symbol"], msg["date"], msg["cross_trend"]) == (
            r.strategy_id, r.symbol, r.date.isoformat(), r.cross_trend)


def test_outbox_writes_null_fields(spark):
    rows = spark.createDataFrame([(1, "A", dt.date(2025, 3, 12), None)],
                                 "strategy_id int, symbol string, date date, cross_trend string")
    (msg,) = [json.loads(r.message) for r in outbox.to_messages(rows).collect()]
    assert msg == {"strategy_id": 1, "symbol": "A", "date": "2025-03-12", "cross_trend": None}


def test_trend_snapshot_replaces_only_its_slice(spark, sf_dir):
    history = read_table(spark, sf_dir, "signal_history")
    got = {tuple(r) for r in snapshots.trend_signal_snapshot(spark, sf_dir).collect()}
    found = {tuple(r) for r in snapshots.trend_signals(read_table(spark, sf_dir, "candle_store"), "2025-03-12").collect()}
    day = dt.date(2025, 3, 12)
    kept = {tuple(r) for r in history.collect() if not (r.strategy_id == 1 and r.date == day)}
    assert got == kept | {(1, day, s, t) for s, t in found}


def test_trend_signals_compose_band_and_screen(spark, sf_dir):
    candles = read_table(spark, sf_dir, "candle_store")
    daily = bars_ops.resample_bars(candles, "1d").where(F.to_date("bucket") <= F.lit("2025-03-12").cast("date"))
    banded = {r.symbol for r in screens.close_price_filter(daily, 5, 500, "latest").select("symbol").distinct().collect()}
    found = snapshots.trend_signals(candles, "2025-03-12").collect()
    assert {r.symbol for r in found} <= banded
    assert all(r.cross_trend in ("up", "down") for r in found)


def test_bar_refresh_rewrites_only_the_range(spark, sf_dir):
    candles = read_table(spark, sf_dir, "candle_store")
    fresh = {(r.symbol, r.bucket): r.close for r in bars_ops.resample_bars(candles, "1d").collect()}
    table = f"{new_work_dir(spark, 'test-bars')}/bars"
    stale = bars_ops.resample_bars(candles, "1d").withColumn("close", F.col("close") * 2)
    maintenance.create_bar_table(stale, table)
    maintenance.refresh_bars(spark, table, candles, "1d", "2025-03-03 10:15:00", "2025-03-07 12:00:00")
    got = {(r.symbol, r.bucket): r.close for r in maintenance.read_bar_table(spark, table).collect()}
    assert got.keys() == fresh.keys()
    for key, close in got.items():
        inside = dt.datetime(2025, 3, 3) <= key[1] < dt.datetime(2025, 3, 8)
        want = fresh[key] if inside else (None if fresh[key] is None else fresh[key] * 2)
        assert close == want or (close != close and want != want)


def test_bucket_range_widens_to_whole_buckets():
    assert bars_ops.bucket_range("1h", "2025-03-03 10:15:00", "2025-03-03 12:00:00") == (
        dt.datetime(2025, 3, 3, 9, 30), dt.datetime(2025, 3, 3, 12, 30))
    assert bars_ops.bucket_range("4h", "2025-03-03 14:00:00", "2025-03-04 10:00:00") == (
        dt.datetime(2025, 3, 3, 13, 30), dt.datetime(2025, 3, 4, 13, 30))
    assert bars_ops.bucket_range("1w", "2025-03-05", "2025-03-12") == (
        dt.datetime(2025, 3, 3), dt.datetime(2025, 3, 17))
