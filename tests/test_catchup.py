"""Missed evenings made up for, against the screen run on each date alone."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from candlekit.operators import bars as bars_ops
from candlekit.operators import indicators, screens
from candlekit.operators.rows import write_rows
from candlekit.plans import catchup, maintenance
from candlekit.session import new_work_dir
from candlekit.sources import candle_table, checkpoint, outbox
from candlekit.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("which, cut", [("sf0.001", "2025-03-07"), ("odd", None)])
def test_every_missed_evening_is_made_up_for(spark, data_root, which, cut):
    folder, root = str(data_root / which), new_work_dir(spark, "test-catchup")
    if cut:  # the tables as they were before the last evenings
        given, folder = folder, new_work_dir(spark, "test-tables")
        for name in ("candle_store", "candle_feed", "bar_archive", "signal_history"):
            rows = read_table(spark, given, name)
            rows = rows.where(F.col("timestamp") < F.lit(cut).cast("timestamp_ntz")) if name == "candle_store" else rows
            rows.write.parquet(f"{folder}/{name}.parquet")
    got = {tuple(r) for r in catchup.missed_evenings_run(spark, folder, root).collect()}

    store, history = read_table(spark, folder, "candle_store"), read_table(spark, folder, "signal_history")
    candles = maintenance.candle_upsert(spark, folder)
    bars = write_rows(read_table(spark, folder, "bar_archive"), bars_ops.resample_bars(candles, "1d"), ["symbol", "bucket"], "upsert")
    assert _rows(maintenance.read_bar_table(spark, f"{root}/bars")) == _rows(bars)
    last = store.agg(F.to_date(F.max("timestamp"))).first()[0]
    missed = sorted(r[0] for r in bars.select(F.to_date("bucket")).distinct().collect() if r[0] > last)
    want = {tuple(r) for r in history.collect() if not (r.strategy_id == 1 and r.date in missed)}
    for day in missed:
        known = bars.where(F.to_date("bucket") <= F.lit(day))
        banded = screens.close_price_filter(known, 5, 500, "latest")
        trends = screens.detect_trend(indicators.cross_flags(indicators.macd(banded)), "both", day, 14, "days")
        want |= {(1, day, r.symbol, r.cross_trend) for r in trends.collect()}
    assert got == want
    assert not cut or len(missed) > 1

    sent = [json.loads(r.message) for r in outbox.read_outbox(spark, f"{root}/outbox").collect()]
    told = sorted((m["strategy_id"], m["date"], m["symbol"], m["cross_trend"] or "") for m in sent)
    assert told == sorted((s, d.isoformat(), x, t or "") for s, d, x, t in want if d in missed)
    saved = {tuple(r) for r in checkpoint.read_checkpoint(spark, f"{root}/checkpoint").collect()}
    assert len(saved) == candles.select("symbol").distinct().count()

    before = [_rows(candle_table.read(spark, f"{root}/candles")), _rows(outbox.read_outbox(spark, f"{root}/outbox"))]
    assert catchup.catch_up(spark, root, read_table(spark, folder, "candle_feed")) == []
    assert before == [_rows(candle_table.read(spark, f"{root}/candles")), _rows(outbox.read_outbox(spark, f"{root}/outbox"))]
    assert {tuple(r) for r in catchup.read_signal_table(spark, f"{root}/signal_history").collect()} == want
    assert _rows(maintenance.read_bar_table(spark, f"{root}/bars")) == _rows(bars)
