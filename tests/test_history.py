"""The daily history and what is built on it, gaps, watch lists, fetch plans, and changes
carried into stored tables, against SQL, plain Python or the single-day jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlekit.operators import indicators, screens, signals, volume
from candlekit.plans import analytics, history, maintenance, reporting, snapshots
from candlekit.session import new_work_dir
from candlekit.sources import lake
from candlekit.sources.tables import read_table
from compare import assert_same_rows, duck

BOTH = ["sf0.01", "odd"]

BARS = """
WITH fresh AS (
  SELECT symbol, CAST(CAST(timestamp AS DATE) AS TIMESTAMP) AS bucket, arg_min_null(open, timestamp) AS open,
    max(high) AS high, min(low) AS low, arg_max_null(close, timestamp) AS close, CAST(sum(volume) AS BIGINT) AS volume
  FROM candle_store WHERE CAST(timestamp AS TIME) >= TIME '09:31:00' AND CAST(timestamp AS TIME) < TIME '16:00:00'
  GROUP BY ALL),
bars AS (
  SELECT * FROM fresh UNION ALL
  SELECT symbol, bucket, open, high, low, close, volume FROM bar_archive a
  WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.symbol = a.symbol AND f.bucket = a.bucket))
"""


@pytest.mark.parametrize("which", BOTH)
def test_daily_history_matches_sql(spark, data_root, which):
    folder = str(data_root / which)
    assert_same_rows(history.daily_history(spark, folder), duck(folder, BARS + "SELECT * FROM bars"))


@pytest.mark.parametrize("which", BOTH)
def test_week_low_distance_matches_sql(spark, data_root, which):
    folder = str(data_root / which)
    sql = BARS + """, w AS (SELECT * FROM bars WHERE bucket >= DATE '2024-03-13' AND bucket < DATE '2025-03-13'),
      c AS (SELECT symbol, max(bucket) AS cb, arg_max(close, bucket) AS close FROM w WHERE isfinite(close) GROUP BY 1),
      m AS (SELECT symbol, min(low) AS low FROM w WHERE isfinite(low) GROUP BY 1)
      SELECT symbol, CAST(cb AS DATE) AS close_date, close,
        (SELECT CAST(max(bucket) AS DATE) FROM w WHERE w.symbol = c.symbol AND w.low = m.low) AS low_date,
        m.low AS low_52w, CASE WHEN m.low > 0 THEN (close - m.low) * 100 / m.low END AS distance_pct
      FROM c JOIN m USING (symbol)"""
    assert_same_rows(history.week_low_distance(spark, folder), duck(folder, sql))


def test_scorecard_counts_exits_and_wins(spark):
    day = dt.datetime(2025, 1, 6)
    closes = [10.0, None, 11.0, float("nan"), 12.0, 8.0]
    bars = spark.createDataFrame([("A", day + dt.timedelta(days=i), c) for i, c in enumerate(closes)],
                                 "symbol string, bucket timestamp_ntz, close double")
    made = [(1, day.date(), "A", "up"), (1, day.date(), "A", "down"), (1, dt.date(2025, 1, 7), "A", "up"),
            (1, dt.date(2025, 1, 8), "B", None)]
    history_rows = spark.createDataFrame(made, "strategy_id int, date date, symbol string, cross_trend string")
    got = {r.cross_trend: tuple(r)[2:] for r in signals.scorecard(history_rows, bars, 2).collect()}
    assert got == {"up": (2, 1, 1, 20.0), "down": (1, 1, 0, 20.0), None: (1, 0, 0, None)}


def test_trends_by_date_equal_the_screen_of_each_date(spark, sf_dir):
    bars = history.daily_history(spark, sf_dir)
    flags = indicators.cross_flags(indicators.macd(bars)).cache()
    found = {tuple(r) for r in screens.trends_by_date(bars, flags, (5, 500), 14)
             .select("date", "symbol", "cross_trend").collect()}
    for day in (dt.date(2024, 2, 5), dt.date(2024, 9, 16), dt.date(2025, 3, 12)):
        known = bars.where(F.to_date("bucket") <= F.lit(day))
        banded = screens.close_price_filter(known, 5, 500, "latest").select("symbol").distinct()
        one = screens.detect_trend(flags.join(banded, "symbol", "left_semi"), "both", day, 14, "days")
        assert {(s, t) for d, s, t in found if d == day} == {tuple(r) for r in one.collect()}
    assert found


def test_gap_of_one_date_equals_that_date_of_all_gaps(spark, data_root):
    for which in BOTH:
        candles = read_table(spark, str(data_root / which), "candle_store")
        day = F.lit("2025-03-12").cast("date")
        every = sorted(tuple(r) for r in screens.gap_up(candles, 2).where(F.col("date") == day).collect())
        cols = ["symbol", "date", "prev_date", "prev_close", "open", "gap_pct"]
        assert sorted(tuple(r) for r in screens.gap_up(candles, 2, "2025-03-12").select(*cols).collect()) == every


def test_gap_snapshot_replaces_only_its_slice(spark, sf_dir):
    day = dt.date(2025, 3, 12)
    before = {tuple(r) for r in read_table(spark, sf_dir, "signal_history").collect() if (r.strategy_id, r.date) != (4, day)}
    found = {(4, day, r.symbol, "up") for r in analytics.gap_up(spark, sf_dir).collect() if r.date == day}
    assert {tuple(r) for r in snapshots.gap_signal_snapshot(spark, sf_dir).collect()} == before | found


def test_watch_list_has_zeros_for_symbols_without_candles(spark):
    figures = spark.createDataFrame([("A", 5, 2.5, 2.0), ("B", 1, 1.0, 1.0)], "symbol string, total_eh long, avg_eh double, rvol_eh double")
    listed = spark.createDataFrame([("A",), ("A",), ("a",)], "symbol string")
    got = sorted(tuple(r) for r in volume.for_symbols(figures, listed).collect())
    assert got == [("A", 5, 2.5, 2.0), ("a", 0, 0.0, None)]


def test_fetch_plan_adds_up_to_the_calendar(spark, data_root):
    for which in BOTH:
        folder = str(data_root / which)
        held, days = {}, set()
        for r in read_table(spark, folder, "candle_store").select("symbol", F.to_date("timestamp").alias("d")).distinct().collect():
            if r.d.weekday() < 5:
                days.add(r.d)
                held.setdefault(r.symbol, set()).add(r.d)
        want = {}
        from candlekit.sources.listing import filter_universe
        for s in {r.symbol for r in filter_universe(read_table(spark, folder, "listings")).collect()}:
            for d in sorted(days - held.get(s, set())):
                want.setdefault((s, f"{d:%Y-%m}"), []).append(d)
        got = {(r.symbol, r.month): (r.missing_days, r.first_missing, r.last_missing) for r in reporting.fetch_plan(spark, folder).collect()}
        assert got == {k: (len(v), v[0], v[-1]) for k, v in want.items()}


def _keyed(df):
    return {(r.symbol, r.timestamp): r for r in df.collect()}


def test_lake_sync_carries_corrections_and_settles(spark, data_root):
    folder = str(data_root / "odd")
    table = maintenance.intraday_payload_load(spark, folder)
    path = f"{new_work_dir(spark, 'test-sync')}/lake"
    lake.write_lake(read_table(spark, folder, "candle_store"), path)
    assert lake.sync_lake(spark, table, path)
    assert lake.sync_lake(spark, table, path) == []
    synced, want = _keyed(lake.read_lake(spark, path)), _keyed(table)
    assert {k: repr(tuple(r)[:8]) for k, r in synced.items()} == {k: repr(tuple(r)) for k, r in want.items()}


def test_column_write_leaves_other_columns(spark, data_root):
    folder = str(data_root / "odd")
    before, loaded = _keyed(read_table(spark, folder, "candle_store")), _keyed(maintenance.intraday_payload_load(spark, folder))
    after = _keyed(maintenance.bulk_write_columns(spark, folder))
    assert after.keys() == loaded.keys() and len({r.id for r in after.values()}) == len(after)
    for key, row in after.items():
        assert row.volume == loaded[key].volume
        old = before.get(key)
        prices = [repr(row[c]) for c in ("open", "high", "low", "close")]
        assert prices == ([repr(old[c]) for c in ("open", "high", "low", "close")] if old else ["None"] * 4)
        assert old is None or row.id == old.id


def test_caller_sql_and_hourly_trends_run(spark, sf_dir):
    rows = reporting.run_sql(spark, sf_dir, since="2025-03-10").collect()
    assert rows and all(r.date >= dt.date(2025, 3, 10) for r in rows)
    assert {r.cross_trend for r in analytics.trend_screen_hourly(spark, sf_dir).collect()} <= {"up", "down"}
