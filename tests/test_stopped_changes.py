"""Changes to partitioned tables whose run is stopped at any moment, and then started again."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from candlekit.session import file_names, new_work_dir
from candlekit.sources import candle_table, partitioned
from candlekit.sources.tables import CANDLES, FEED

DAYS = [dt.datetime(2025, 1, day, 10, 0) for day in (6, 7, 8)]
AT = dt.datetime(2025, 1, 9, tzinfo=dt.timezone.utc)


class Stopped(Exception):
    pass


@pytest.fixture
def table(spark):
    path = f"{new_work_dir(spark, 'test-stopped')}/candles"
    rows = [(i, "A", day, 1.0, 1.0, 1.0, 1.0, i) for i, day in enumerate(DAYS)]
    candle_table.create(spark.createDataFrame(rows, CANDLES), path)
    return path


@pytest.fixture
def batch(spark):
    rows = [("A", DAYS[0], 2.0, 2.0, 2.0, 2.0, 20, 1, AT), ("B", DAYS[1], 2.0, 2.0, 2.0, 2.0, 21, 1, AT)]
    return spark.createDataFrame(rows, FEED)


OLD = [("A", DAYS[0], 0), ("A", DAYS[1], 1), ("A", DAYS[2], 2)]
NEW = [("A", DAYS[0], 20), ("A", DAYS[1], 1), ("A", DAYS[2], 2), ("B", DAYS[1], 21)]


def stored(spark, table):
    return sorted((r.symbol, r.timestamp, r.volume) for r in candle_table.read(spark, table).collect())


@pytest.mark.parametrize("moment", ["write_text", "stage"])
def test_a_stop_before_the_change_leaves_the_old_table(spark, table, batch, monkeypatch, moment):
    with monkeypatch.context() as patch:
        patch.setattr(partitioned, moment, lambda *_: (_ for _ in ()).throw(Stopped))
        with pytest.raises(Stopped):
            candle_table.apply_batch(spark, table, batch)
    assert stored(spark, table) == OLD
    candle_table.apply_batch(spark, table, batch)
    assert stored(spark, table) == NEW


@pytest.mark.parametrize("lost", [("2025-01-06",), ("2025-01-06", "2025-01-07"), ()])
def test_a_stop_while_partitions_are_replaced_loses_nothing(spark, table, batch, monkeypatch, lost):
    def stop(*_):
        for day in lost:  # old files are gone and new ones not there yet
            shutil.rmtree(f"{table}/date={day}".removeprefix("file:"))
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(partitioned, "_carry_out", stop)
        with pytest.raises(Stopped):
            candle_table.apply_batch(spark, table, batch)
    assert stored(spark, table) == NEW
    late = spark.createDataFrame([("C", DAYS[2], 3.0, 3.0, 3.0, 3.0, 30, 2, AT)], FEED)
    for _ in range(2):
        candle_table.apply_batch(spark, table, late)
        assert stored(spark, table) == [*NEW, ("C", DAYS[2], 30)]
    assert [name for name in file_names(spark, f"{table}/{partitioned.CHANGES}") if name.endswith(".done")]


def test_emptied_partitions_stay_empty_after_a_stop(spark, monkeypatch):
    table = f"{new_work_dir(spark, 'test-emptied')}/rows"
    schema = "symbol string, kind int, date date"
    partitioned.write_table(spark.createDataFrame([("A", 1, DAYS[0].date()), ("B", 2, DAYS[0].date())], schema), table, ["kind", "date"])
    read = lambda: sorted(r.symbol for r in partitioned.read_table(spark, table, spark.createDataFrame([], schema).schema).collect())
    new, day = spark.createDataFrame([("C", 1, DAYS[0].date())], schema), DAYS[0].date()
    touched = [{"kind": kind, "date": day} for kind in (1, 2, 3)]
    with monkeypatch.context() as patch:
        patch.setattr(partitioned, "_carry_out", lambda *_: (_ for _ in ()).throw(Stopped))
        with pytest.raises(Stopped):
            partitioned.replace_partitions(new, table, ["kind", "date"], touched)
    assert read() == ["C"]
    partitioned.finish_changes(spark, table)
    assert read() == ["C"] and not [x for x in file_names(spark, table) if x == "kind=3"]
