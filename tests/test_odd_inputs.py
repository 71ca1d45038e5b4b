"""Inputs that the stored tables seldom hold. All rows, pages and payloads are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from candlekit.functions import times
from candlekit.session import new_work_dir
from candlekit.sources import candle_table, intraday, lake
from candlekit.sources.tables import CANDLES, FEED
from candlekit.streaming.ingest import ingest_candle_stream

MINUTE = dt.datetime(2025, 1, 2, 9, 31)


def feed(spark, *rows):
    """Feed rows of (symbol, close, hour received)."""
    return spark.createDataFrame(
        [(s, MINUTE, 1.0, 1.0, 1.0, close, 5, hour, dt.datetime(2025, 1, 3, hour)) for s, close, hour in rows], FEED
    )


def closes(spark, table):
    return {row.symbol: row.close for row in candle_table.read(spark, table).collect()}


def test_a_second_checkpoint_loses_nothing(spark):
    root = new_work_dir(spark, "test-streams")
    candle_table.create(spark.createDataFrame([], CANDLES), f"{root}/table")
    for i, rows in enumerate([[("A", 1.0, 10)], [("A", 2.0, 12), ("B", 3.0, 12)]]):
        feed(spark, *rows).write.parquet(f"{root}/in{i}")
        ingest_candle_stream(spark, f"{root}/in{i}", f"{root}/table", f"{root}/checkpoint{i}")
    assert closes(spark, f"{root}/table") == {"A": 2.0, "B": 3.0}
    ingest_candle_stream(spark, f"{root}/in0", f"{root}/table", f"{root}/checkpoint2")  # old rows again
    assert closes(spark, f"{root}/table") == {"A": 2.0, "B": 3.0}
    ids = [row.id for row in candle_table.read(spark, f"{root}/table").collect()]
    assert len(set(ids)) == 2 and candle_table.next_id(spark, f"{root}/table") == max(ids) + 1


def test_a_late_update_changes_nothing(spark):
    table = new_work_dir(spark, "test-late-update")
    candle_table.create(spark.createDataFrame([], CANDLES), table)
    candle_table.apply_batch(spark, table, feed(spark, ("A", 2.0, 12)))
    candle_table.apply_batch(spark, table, feed(spark, ("A", 1.0, 11)), mode="update")
    assert closes(spark, table) == {"A": 2.0}


def test_a_notice_among_candles_costs_only_itself(spark):
    good = '"2025-01-02 09:31:00": {"1. open": "1.5", "5. volume": "7"}'
    texts = [f'{{"Information": "x", {good}}}', f"{{{good}, ", '{"Note": "limit"}', None]
    payloads = spark.createDataFrame([(i, "A", text) for i, text in enumerate(texts)], "payload_id long, symbol string, payload string")
    found = intraday.flatten_intraday(payloads).collect()
    assert [(row.payload_id, row.timestamp, row.open, row.volume) for row in found] == [(0, MINUTE, 1.5, 7)]


def test_both_instants_of_a_repeated_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = spark.createDataFrame([("2024-11-03T05:30:00Z",), ("2024-11-03T06:30:00Z",)], "t string")
        wall = times.zone_wall_clock(F.col("t").cast("timestamp"), "Asia/Kolkata")
        assert [row[0].hour for row in at.select(wall).collect()] == [11, 12]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_an_export_over_thousands_of_days(spark):
    days = [dt.date(2015, 1, 1) + dt.timedelta(days=i) for i in range(3000)]
    parts = spark.createDataFrame([("2015", "01", "01"), ("2014", "12", "31")], "year string, month string, day string")
    assert parts.where(lake.lake_dates_filter(days)).count() == 1
