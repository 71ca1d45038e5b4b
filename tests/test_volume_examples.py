"""Hand-worked volume cases: sessions, cut-offs, slots, rounding and stale latest days."""

from __future__ import annotations

import datetime as dt

import pytest

from candlekit.operators import volume

ROWS = [
    ("AAA", "2025-01-06 09:30:00", 100),
    ("AAA", "2025-01-06 09:31:00", 200),
    ("AAA", "2025-01-06 15:59:00", 300),
    ("AAA", "2025-01-06 16:00:00", 400),
    ("AAA", "2025-01-07 03:00:00", 600),
    ("AAA", "2025-01-08 10:00:00", 700),
    ("AAA", "2025-01-08 17:00:00", 100),
    ("AAA", "2025-01-09 10:00:00", 3000),
    ("BBB", "2025-01-09 08:00:00", 50),
    ("CCC", "2025-01-08 10:00:00", 256),
    ("CCC", "2025-01-09 10:00:00", 1),
    ("DDD", "2025-01-06 10:00:00", 10),
    ("DDD", "2025-01-07 10:00:00", 30),
]

EXPECTED = [
    ("AAA", "eh", "2025-01-09 12:00:00", 3000, 800, 3.75),
    ("AAA", "mh", "2025-01-09 12:00:00", 3000, 600, 5.0),
    ("AAA", "mh", "2025-01-09 16:00:00", 3000, 1850, 1.6216216),
    ("AAA", "eh", "2025-01-09 16:00:00", 3000, 800, 3.75),
    ("AAA", "eh", "2025-01-09 20:00:00", 3000, 1466.66667, 2.0454545),
    ("BBB", "eh", "2025-01-09 12:00:00", 50, 0, None),
    ("BBB", "mh", "2025-01-09 12:00:00", 0, 0, None),
    ("CCC", "eh", "2025-01-09 12:00:00", 1, 256, 0.0039062),
    ("DDD", "eh", "2025-01-09 12:00:00", 30, 20, 1.5),
]


@pytest.fixture(scope="module")
def candles(spark):
    rows = [(i, s, dt.datetime.fromisoformat(t), 1.0, 1.0, 1.0, 1.0, v) for i, (s, t, v) in enumerate(ROWS)]
    return spark.createDataFrame(
        rows, "id bigint, symbol string, timestamp timestamp_ntz, open double, high double, "
        "low double, close double, volume bigint"
    )


@pytest.mark.parametrize("symbol,session,as_of,total,avg,rvol", EXPECTED)
def test_relative_volume_cases(candles, symbol, session, as_of, total, avg, rvol):
    got = {r.symbol: r for r in volume.relative_volume(candles, 3, as_of, session).collect()}[symbol]
    assert got.total_volume == total
    assert got.avg_volume == pytest.approx(avg, abs=0)
    assert got.rvol == rvol


def test_mh_daily_volume_never_exceeds_eh(candles):
    eh = {(r.symbol, r.date): r.volume for r in volume.daily_volume(candles, "eh").collect()}
    mh = {(r.symbol, r.date): r.volume for r in volume.daily_volume(candles, "mh").collect()}
    assert eh.keys() == mh.keys()
    assert all(mh[k] is None or mh[k] <= eh[k] for k in eh)


def test_unknown_session_raises(candles):
    with pytest.raises(ValueError):
        volume.total_volume(candles, "xx", "2025-01-09 12:00:00")


def test_results_do_not_depend_on_partitioning(candles):
    a = sorted(volume.volume_profile(candles, 3, "2025-01-09 12:00:00").collect())
    b = sorted(volume.volume_profile(candles.repartition(5), 3, "2025-01-09 12:00:00").collect())
    assert a == b
