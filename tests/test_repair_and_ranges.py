"""Repaired candles, range sums over day blocks, and messages sent along with a change."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from candlekit.operators import candles, ranges, signals
from candlekit.plans import snapshots
from candlekit.session import new_work_dir
from candlekit.sources import outbox, partitioned
from candlekit.sources.tables import CANDLES, FEED, SIGNALS, read_table

T = dt.datetime(2025, 1, 6, 10, 0)
NAN = float("nan")


def _at(hour):
    return dt.datetime(2025, 1, 7, hour, tzinfo=dt.timezone.utc)


def test_missing_values_come_from_the_newest_delivery_that_has_them(spark):
    store = spark.createDataFrame([(1, "A", T, None, NAN, 1.0, None, 5), (2, "B", T, NAN, 1.0, 1.0, 1.0, None), (3, "C", T, 1.0, 1.0, 1.0, 1.0, 0)], CANDLES)
    feed = spark.createDataFrame([
        ("A", T, 2.0, NAN, 9.0, 2.0, 9, 1, _at(1)), ("A", T, NAN, None, 9.0, 3.0, 9, 2, _at(2)), ("A", T, None, NAN, 9.0, 4.0, 9, 2, _at(2)),
        ("C", T, 9.0, 9.0, 9.0, 9.0, 9, 2, _at(2)), ("D", T, 9.0, 9.0, 9.0, 9.0, 9, 2, _at(2)),
    ], FEED)
    other = spark.createDataFrame([("A", T, 7.0, 8.0, 7.0, 7.0, 7, 1, _at(9)), ("B", T, None, 7.0, 7.0, 7.0, 6, 1, _at(9))], FEED)
    found = candles.repair(store, [feed, other])
    rows = {r.id: tuple(r)[3:] for r in found.collect()}
    assert rows[1] == (2.0, 8.0, 1.0, 4.0, 5, 3) and rows[3] == (1.0, 1.0, 1.0, 1.0, 0, 0)
    assert math.isnan(rows[2][0]) and rows[2][1:] == (1.0, 1.0, 1.0, 6, 1)
    again = candles.repair(found.drop("repaired"), [feed, other])
    assert {r.repaired for r in again.collect()} == {0}


def test_any_range_equals_the_sum_of_its_candles(spark, sf_dir):
    stored = read_table(spark, sf_dir, "candle_store").cache()
    blocks = ranges.day_blocks(stored).cache()
    rows, draw = stored.collect(), random.Random(7)
    first = dt.datetime(2024, 12, 30)
    cases = [sorted(first + dt.timedelta(minutes=draw.randrange(80 * 1440)) for _ in "ab") for _ in range(8)]
    cases += [[dt.datetime(2025, 1, 6), dt.datetime(2025, 1, 7)], [dt.datetime(2025, 1, 6), dt.datetime(2025, 1, 6, 23, 59)]]
    for start, end in cases:
        expected = {}
        for r in rows:
            if start <= r.timestamp <= end:
                old = expected.setdefault(r.symbol, None)
                expected[r.symbol] = old if r.volume is None else (old or 0) + r.volume
        assert {r.symbol: r.volume for r in ranges.volume_in_range(stored, blocks, start, end).collect()} == expected


def test_whole_dates_are_covered_once_by_few_blocks():
    draw = random.Random(1)
    for _ in range(200):
        first = dt.date(2020, 1, 1) + dt.timedelta(days=draw.randrange(3000))
        last = first + dt.timedelta(days=draw.randrange(1500))
        found = ranges.covering_blocks(first, last)
        days = [day for level, block in found for day in range(block << level, (block + 1) << level)]
        assert days == list(range((first - ranges.EPOCH).days, (last - ranges.EPOCH).days + 1)) and len(found) <= 20


def test_a_long_range_reads_only_candles_at_its_ends(spark, sf_dir):
    stored = read_table(spark, sf_dir, "candle_store")
    found = ranges.volume_in_range(stored.where("hour(timestamp) < 30"), ranges.day_blocks(stored.limit(0)), "2025-01-15 11:00:00", "2025-03-11 14:30:00")
    expected = [r.volume or 0 for r in stored.collect() if r.timestamp.date() in (dt.date(2025, 1, 15), dt.date(2025, 3, 11))
                and dt.datetime(2025, 1, 15, 11) <= r.timestamp <= dt.datetime(2025, 3, 11, 14, 30)]
    assert sum(r.volume or 0 for r in found.collect()) == sum(expected)


@pytest.mark.parametrize("moment", ["commit_change", "_carry_out", None])
def test_messages_are_sent_once_even_if_the_run_stops(spark, monkeypatch, moment):
    work, day = new_work_dir(spark, "test-messages"), dt.date(2025, 1, 6)
    table, box = f"{work}/signals", f"{work}/outbox"
    old = [(1, day, "A", "up"), (1, day, "B", None), (1, day, "C", "up"), (2, day, "A", "up")]
    snapshots.create_signal_table(spark.createDataFrame(old, SIGNALS), table)
    hits = spark.createDataFrame([
        (1, 1, day, "B", None, _at(1)), (2, 1, day, "C", None, _at(1)), (3, 1, day, "D", "down", _at(1)), (4, 1, day, "D", "up", _at(1)),
    ], "hit_id long, strategy_id int, run_date date, symbol string, cross_trend string, detected_at timestamp")

    def stop(*_):
        raise InterruptedError

    if moment:
        with monkeypatch.context() as patch:
            patch.setattr(partitioned, moment, stop)
            with pytest.raises(InterruptedError):
                snapshots.store_and_publish_runs(table, box, hits)
    for _ in range(2):
        snapshots.store_and_publish_runs(table, box, hits)
        messages = [r.message for r in outbox.read_outbox(spark, box).collect()]
        assert sorted(messages) == [
            '{"strategy_id":1,"date":"2025-01-06","symbol":"A","change":"withdrawn","old_trend":"up","new_trend":null}',
            '{"strategy_id":1,"date":"2025-01-06","symbol":"C","change":"changed","old_trend":"up","new_trend":null}',
            '{"strategy_id":1,"date":"2025-01-06","symbol":"D","change":"added","old_trend":null,"new_trend":"down"}',
        ]
    stored = sorted(tuple(r) for r in snapshots.read_signal_table(spark, table).collect() if r.strategy_id == 1)
    assert stored == [(1, day, "B", None), (1, day, "C", None), (1, day, "D", "down")]


def test_no_later_row_changes_what_a_signal_knew(spark, sf_dir):
    tables = [read_table(spark, sf_dir, name) for name in ("signal_history", "bar_archive", "candle_store", "holdings")]
    cut = dt.date(2025, 2, 14)
    early = [tables[0].where(f"date <= '{cut}'"), tables[1].where(f"to_date(bucket) <= '{cut}'"), tables[2].where(f"to_date(timestamp) <= '{cut}'"), tables[3].where(f"to_date(date) <= '{cut}'")]
    every, before = (sorted(map(str, signals.context(*x).where(f"date <= '{cut}'").collect())) for x in (tables, early))
    assert every == before and len(every) == early[0].count()
