"""Ownership runs, the checkpoint document and the approximate statistics."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from candlekit.operators import reports, volume
from candlekit.session import new_work_dir
from candlekit.sources import checkpoint
from candlekit.sources.tables import read_table

UTC = dt.timezone.utc
DAY = dt.date(2025, 3, 12)
PAGE_DDL = "page_id bigint, symbol string, strategy_id int, fetched_at timestamp, status int, url string, html string"


def _html(insider):
    rows = [(insider, "Insiders"), ("60.00%", "Institutions"), ("70.00%", "Float"), ("1,200", "Count")]
    cells = "".join(f"<tr><td> {v} </td><td>{d}</td></tr>" for v, d in rows)
    return f"<html><title>t</title><table>{cells}</table></html>"


def _inputs(spark):
    signals = spark.createDataFrame(
        [(1, DAY, "A", "up"), (1, DAY, "B", "down"), (1, DAY, "C", "up"), (2, DAY, "D", "up")],
        "strategy_id int, date date, symbol string, cross_trend string")

    def at(h, m=0):
        return dt.datetime(2025, 3, 12, h, m, tzinfo=UTC)

    pages = spark.createDataFrame([
        (1, "A", 1, at(21), 429, "u", "busy"),
        (2, "A", 1, at(22), 200, "u", _html("1.50%")),
        (3, "B", 1, at(21), 200, "u", _html("2.50%")),
        (4, "B", 1, at(22), 503, "u", "down"),
        (5, "C", 1, at(23, 30), 200, "u", _html("3.50%")),
        (6, "D", 2, at(22), 200, "u", _html("4.50%")),
    ], PAGE_DDL)
    return signals, pages


def test_checkpoint_round_trip_and_edge_cases(spark, sf_dir):
    store = read_table(spark, sf_dir, "candle_store")
    work = new_work_dir(spark, "test-checkpoint")
    path = f"{work}/checkpoint"
    assert checkpoint.read_checkpoint(spark, path).count() == 0
    assert checkpoint.write_checkpoint(store, path)
    loaded = {r.symbol: r.timestamp for r in checkpoint.read_checkpoint(spark, path).collect()}
    expected = {r.symbol: r.timestamp.replace(microsecond=0) for r in
                store.groupBy("symbol").agg(F.max("timestamp").alias("timestamp")).collect()}
    assert loaded == expected
    text = "".join(r.value for r in spark.read.text(path).collect())
    assert text.startswith('{"alpha_ts_values": [') and text.endswith("]}")
    assert not checkpoint.write_checkpoint(store.limit(0), path)
    assert checkpoint.read_checkpoint(spark, path).count() == len(expected)
    checkpoint.reset_checkpoint(spark, path)
    assert checkpoint.read_checkpoint(spark, path).count() == 0
    bad = f"{work}/bad"
    spark.createDataFrame([("{not json",)], "value string").write.text(bad)
    try:
        checkpoint.read_checkpoint(spark, bad).collect()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_approximate_statistics_within_bounds(spark, sf_dir):
    feed = read_table(spark, sf_dir, "candle_feed")
    exact = {r.date: (r.n, r.rows) for r in feed.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.countDistinct("symbol").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    for r in reports.approx_distinct_symbols_per_day(feed).collect():
        n, rows = exact[r.date]
        assert r.rows == rows and r.symbols >= 1 and abs(r.symbols - n) <= 0.05 * n
    daily = volume.daily_volume(read_table(spark, sf_dir, "candle_store"), "eh")
    values = defaultdict(list)
    for r in daily.collect():
        if r.volume is not None:
            values[r.symbol].append(r.volume)
    for r in reports.approx_daily_volume_quantiles(daily).collect():
        vs = sorted(values[r.symbol])
        n = len(vs)
        assert r.days == n and r.p50 <= r.p90
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
