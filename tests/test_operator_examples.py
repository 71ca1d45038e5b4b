"""Hand-worked cases for bands, upserts, signal slices, ownership figures, page outcomes,
gaps, export bounds, the calendar, zones, span labels and vendor payloads."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from candlekit.operators import candles as candle_ops
from candlekit.operators import reports, screens
from candlekit.plans import snapshots
from candlekit.session import new_work_dir
from candlekit.sources import candle_table, intraday, lake

NAN = float("nan")
CANDLE_DDL = ("id bigint, symbol string, timestamp timestamp_ntz, open double, high double, "
              "low double, close double, volume bigint")
FEED_DDL = ("symbol string, timestamp timestamp_ntz, open double, high double, low double, "
            "close double, volume bigint, batch_id bigint, received_at timestamp")


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_close_price_band(spark):
    rows = [("A", "2025-01-06", 10.0), ("A", "2025-01-07", 50.0), ("B", "2025-01-06", 30.0),
            ("B", "2025-01-07", 20.0), ("C", "2025-01-06", NAN), ("C", "2025-01-07", 15.0)]
    bars = spark.createDataFrame(
        [(s, ts(b), 1.0, 1.0, 1.0, c, 1) for s, b, c in rows],
        "symbol string, bucket timestamp_ntz, open double, high double, low double, close double, volume bigint",
    )

    def symbols(df):
        return sorted({r.symbol for r in df.collect()})

    assert symbols(screens.close_price_filter(bars, 10, 20, "earliest")) == ["A"]
    assert len(screens.close_price_filter(bars, 10, 20, "EARLIEST").collect()) == 2
    assert symbols(screens.close_price_filter(bars, 10, 20, "latest")) == ["B", "C"]
    assert symbols(screens.close_price_filter(bars, 10, None, "earliest")) == ["A", "B"]
    with pytest.raises(ValueError):
        screens.close_price_filter(bars, 10, 20, "middle")


def test_upsert_overwrites_with_null_and_keeps_id(spark):
    store = spark.createDataFrame([(1, "A", ts("2025-01-06 09:31:00"), 1.0, 1.0, 1.0, 10.0, 5)], CANDLE_DDL)
    at = dt.datetime(2025, 1, 6, 22, tzinfo=dt.timezone.utc)
    batch = spark.createDataFrame(
        [("A", ts("2025-01-06 09:31:00"), 1.0, 1.0, 1.0, 11.0, None, 1, at),
         ("A", ts("2025-01-06 09:32:00"), 1.0, 1.0, 1.0, 12.0, 7, 1, at)], FEED_DDL)
    out = {r.timestamp.minute: r for r in
           candle_ops.upsert(store, candle_ops.feed_winners(batch), 2).collect()}
    assert (out[31].id, out[31].close, out[31].volume) == (1, 11.0, None)
    assert out[32].id >= 2 and out[32].close == 12.0


def test_feed_winner_is_latest_then_highest_batch(spark):
    early = dt.datetime(2025, 1, 6, 21, tzinfo=dt.timezone.utc)
    late = dt.datetime(2025, 1, 7, 21, tzinfo=dt.timezone.utc)
    key = ts("2025-01-06 10:00:00")
    feed = spark.createDataFrame(
        [("A", key, 1.0, 1.0, 1.0, 1.0, 1, 9, early), ("A", key, 2.0, 2.0, 2.0, 2.0, 2, 3, late),
         ("A", key, 3.0, 3.0, 3.0, 3.0, 3, 4, late)], FEED_DDL)
    (row,) = candle_ops.feed_winners(feed).collect()
    assert row.close == 3.0


def test_candle_table_laws(spark):
    work = new_work_dir(spark, "test-table")
    table = f"{work}/candles"
    store = spark.createDataFrame(
        [(1, "A", ts("2025-01-06 09:31:00"), 1.0, 1.0, 1.0, 10.0, 5),
         (2, "A", ts("2025-01-07 09:31:00"), 1.0, 1.0, 1.0, 10.0, 0)], CANDLE_DDL)
    candle_table.create(store, table)
    at = dt.datetime(2025, 1, 8, tzinfo=dt.timezone.utc)
    batch = spark.createDataFrame(
        [("A", ts("2025-01-06 09:31:00"), 2.0, 2.0, 2.0, 20.0, 6, 1, at),
         ("B", ts("2025-01-06 09:31:00"), 3.0, 3.0, 3.0, 30.0, 7, 1, at)], FEED_DDL)
    candle_table.apply_batch(spark, table, batch)
    first = sorted(tuple(r) for r in candle_table.read(spark, table).collect())
    assert len(first) == 3 and len({r[0] for r in first}) == 3
    candle_table.apply_batch(spark, table, batch)
    assert sorted(tuple(r) for r in candle_table.read(spark, table).collect()) == first
    assert candle_table.apply_batch(spark, table, batch.limit(0)) == []
    older = batch.withColumn("received_at", F.lit(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)))
    candle_table.apply_batch(spark, table, older.withColumn("close", F.lit(99.0)))
    assert sorted(tuple(r) for r in candle_table.read(spark, table).collect()) == first
    deleted = candle_table.delete_where(spark, table, F.col("volume") == 0).collect()
    assert [r.id for r in deleted] == [2]
    assert sorted(r.id for r in candle_table.read(spark, table).collect()) == sorted(
        r[0] for r in first if r[0] != 2)


def test_signal_slice_replacement(spark):
    work = new_work_dir(spark, "test-signals")
    table = f"{work}/signals"
    day = dt.date(2025, 1, 9)
    history = spark.createDataFrame(
        [(1, day, "X", "up"), (2, day, "X", "down")], "strategy_id int, date date, symbol string, cross_trend string")
    snapshots.create_signal_table(history, table)
    batch = spark.createDataFrame(
        [(1, "A", "up"), (2, "A", "down"), (3, "B", "down")], "hit_id bigint, symbol string, cross_trend string")
    snapshots.replace_signal_slice(table, batch, 1, day)
    got = sorted(tuple(r) for r in snapshots.read_signal_table(spark, table).collect())
    assert got == [(1, day, "A", "up"), (1, day, "B", "down"), (2, day, "X", "down")]
    snapshots.replace_signal_slice(table, batch.limit(0), 1, day)
    got = sorted(tuple(r) for r in snapshots.read_signal_table(spark, table).collect())
    assert got == [(2, day, "X", "down")]


def _page(rows, title="<title>T &amp; Co</title>"):
    cells = "".join(f"<tr><td>{v}</td><td>{d}</td></tr>" for v, d in rows)
    return f"<html><head>{title}</head><body><table><tr><th>h</th></tr>{cells}</table></body></html>"


def test_gap_up_cases(spark):
    pairs = [("A", 30.0, 40.0), ("B", 100.0, 105.0), ("C", 100.0, 104.99), ("D", 0.0, 1.0)]
    rows = []
    for i, (s, prev_close, open_) in enumerate(pairs):
        rows.append((2 * i, s, ts("2025-01-06 15:59:00"), prev_close, prev_close, prev_close, prev_close, 1))
        rows.append((2 * i + 1, s, ts("2025-01-07 09:31:00"), open_, open_, open_, open_, 1))
    got = sorted(r.symbol for r in screens.gap_up(spark.createDataFrame(rows, CANDLE_DDL), 5).collect())
    assert got == ["A", "B"]


def test_increment_export_and_rerun(spark):
    rows = [(i, "A", ts(f"2025-01-03 10:0{i}:00"), 1.0, 1.0, 1.0, 1.0, 1) for i in (1, 2, 3)]
    rows += [(i, "A", ts(f"2025-01-06 10:0{i}:00"), 1.0, 1.0, 1.0, 1.0, 1) for i in (4, 5, 6)]
    store = spark.createDataFrame(rows, CANDLE_DDL)
    (b,) = lake.increment_bounds(store, "2025-01-07").collect()
    assert (b.lower_day, b.upper_day, b.lower_id, b.upper_id) == (dt.date(2025, 1, 3), dt.date(2025, 1, 6), 3, 6)
    path = f"{new_work_dir(spark, 'test-lake')}/lake"
    first = lake.export_increment(spark, store, path, "2025-01-07")
    assert sorted(r.id for r in first.collect()) == [4, 5, 6]
    again = lake.export_increment(spark, store, path, "2025-01-07")
    assert again.count() == 0
    assert lake.read_lake(spark, path).count() == 3


def test_trading_calendar_days(spark):
    days = ["2025-01-04", "2025-01-05", "2025-01-06", "2025-01-07"]
    rows = [(i, "A", ts(f"{d} 10:00:00"), 1.0, 1.0, 1.0, 1.0, 1) for i, d in enumerate(days)]
    got = dict((str(r.date), str(r.last_trading_day)) for r in
               reports.trading_calendar(spark.createDataFrame(rows, CANDLE_DDL)).collect())
    assert got == {"2025-01-04": "2025-01-03", "2025-01-05": "2025-01-03",
                   "2025-01-06": "2025-01-03", "2025-01-07": "2025-01-06"}


def test_localize_crosses_midnight(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 31, 20, tzinfo=dt.timezone.utc))], "page_id bigint, fetched_at timestamp")
    (row,) = reports.localize_times(df, "fetched_at").collect()
    assert row.local_time == dt.datetime(2024, 2, 1, 1, 30) and row.local_text == "2024-02-01 01:30:00"


def test_span_labels(spark):
    spans = [59, 60, 75, 3599, 3600, 5400, 4140, 3660, 0]
    labels = []
    for s in spans:
        one = [(0, f"S{s}", ts("2025-01-06 10:00:00"), 1.0, 1.0, 1.0, 1.0, 1),
               (1, f"S{s}", ts("2025-01-06 10:00:00") + dt.timedelta(seconds=s), 1.0, 1.0, 1.0, 1.0, 1)]
        (r,) = reports.coverage_report(spark.createDataFrame(one, CANDLE_DDL)).collect()
        labels.append(r.span_label)
    assert labels == ["59 seconds", "1 minutes", "1.2 minutes", "60.0 minutes", "1 hours", "1.5 hours",
                      "1.1 hours", "1.0 hours", "0 seconds"]


def test_payload_flattening(spark):
    good = {"2025-01-02 09:31:00": {"1. open": "1.5", "2. high": "2", "3. low": "1", "4. close": "1.75", "5. volume": "300"},
            "2025-01-02 09:32:00": {"1. open": "1.5", "2. high": "", "3. low": "None", "5. volume": "3.5"},
            "Meta Data": {"1. Information": "x"}}
    rows = [(1, "A", "2025-01", json.dumps(good)), (2, "A", "2025-01", '{"2025-01-02 09:31:00": {"1. op'),
            (3, "B", "2025-01", '{"Information": "limit reached"}'), (4, "C", "2025-01", None)]
    payloads = spark.createDataFrame(rows, "payload_id bigint, symbol string, month string, payload string")
    got = sorted(tuple(r) for r in intraday.flatten_intraday(payloads).collect())
    assert got == [(1, "A", ts("2025-01-02 09:31:00"), 1.5, 2.0, 1.0, 1.75, 300),
                   (1, "A", ts("2025-01-02 09:32:00"), 1.5, None, None, None, None)]
    assert sorted(r.payload_id for r in intraday.payloads_without_candles(payloads).collect()) == [2, 3, 4]
