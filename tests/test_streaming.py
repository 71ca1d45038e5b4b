"""Streaming jobs over small hand-built feed files: restarts resume, replays change
nothing, resent candles replace their versions and late older batches do not win."""

from __future__ import annotations

import datetime as dt

from candlekit.session import new_work_dir
from candlekit.sources import candle_table
from candlekit.sources.tables import FEED
from candlekit.streaming import ingest

UTC = dt.timezone.utc
T1 = dt.datetime(2025, 1, 6, 10, 0)
T2 = dt.datetime(2025, 1, 6, 10, 1)


def _batch(spark, source, batch_id, received_hour, rows):
    at = dt.datetime(2025, 1, 6, received_hour, tzinfo=UTC)
    data = [(s, t, c, c, c, c, v, batch_id, at) for s, t, c, v in rows]
    spark.createDataFrame(data, FEED).write.mode("append").partitionBy("batch_id").parquet(source)


def test_ingest_resumes_and_ignores_late_older_batches(spark):
    work = new_work_dir(spark, "test-stream")
    source, table, cp = f"{work}/feed", f"{work}/candles", f"{work}/cp"
    store = spark.createDataFrame([(7, "A", T1, 1.0, 1.0, 1.0, 1.0, 10)],
                                  "id bigint, symbol string, timestamp timestamp_ntz, open double, high double, "
                                  "low double, close double, volume bigint")
    candle_table.create(store, table)
    _batch(spark, source, 2, 12, [("A", T1, 2.0, 20), ("A", T2, 2.0, 21)])
    ingest.ingest_candle_stream(spark, source, table, cp, max_files_per_trigger=1)
    _batch(spark, source, 1, 11, [("A", T1, 9.0, 90)])
    _batch(spark, source, 3, 13, [("A", T2, 3.0, 31)])
    ingest.ingest_candle_stream(spark, source, table, cp, max_files_per_trigger=1)
    got = {r.timestamp: (r.id, r.close, r.volume) for r in candle_table.read(spark, table).collect()}
    assert got[T1] == (7, 2.0, 20)
    assert got[T2][1:] == (3.0, 31) and got[T2][0] > 7
    before = sorted(tuple(r) for r in candle_table.read(spark, table).collect())
    replay = spark.read.schema(FEED).parquet(source)
    candle_table.apply_batch(spark, table, replay)
    assert sorted(tuple(r) for r in candle_table.read(spark, table).collect()) == before
