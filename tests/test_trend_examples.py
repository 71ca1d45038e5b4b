"""Sustained crossover cases: zero touch, second cross, old cross, NULL and NaN values."""

from __future__ import annotations

import datetime as dt

from candlekit.operators import screens

NAN = float("nan")
ROWS = [
    ("UP", "2025-01-06", -1, -2, 1, 0),
    ("UP", "2025-01-09", -0.5, -1, 0, 0),
    ("DOWN", "2025-01-08", 3, 2, 0, 0),
    ("DOWN", "2025-01-09", 1, 2, 0, 1),
    ("ZERO", "2025-01-08", -1, -2, 1, 0),
    ("ZERO", "2025-01-09", 0, -1, 0, 0),
    ("TWICE", "2025-01-07", -1, -2, 1, 0),
    ("TWICE", "2025-01-08", -3, -2, 0, 1),
    ("TWICE", "2025-01-09", -1, -2, 1, 0),
    ("OLD", "2025-01-05", -1, -2, 1, 0),
    ("OLD", "2025-01-09", -0.5, -1, 0, 0),
    ("HOLE", "2025-01-08", -1, -2, 1, 0),
    ("HOLE", "2025-01-09", None, -1, 0, 0),
    ("NOTNUM", "2025-01-08", 1, 2, 0, 1),
    ("NOTNUM", "2025-01-09", 1, NAN, 0, 0),
]


def _indicators(spark):
    rows = [
        (s, dt.datetime.fromisoformat(b), None if m is None else float(m), float(g), u, d)
        for s, b, m, g, u, d in ROWS
    ]
    return spark.createDataFrame(
        rows, "symbol string, bucket timestamp_ntz, macd double, macd_signal double, "
        "uptrend_cross int, downtrend_cross int"
    )


def test_both_directions(spark):
    got = sorted(tuple(r) for r in screens.detect_trend(_indicators(spark), "both", "2025-01-09", 3).collect())
    assert got == [("DOWN", "down"), ("UP", "up")]


def test_single_direction(spark):
    ind = _indicators(spark)
    assert [tuple(r) for r in screens.detect_trend(ind, "up", "2025-01-09", 3).collect()] == [("UP", "up")]
    assert [tuple(r) for r in screens.detect_trend(ind, "down", "2025-01-09", 3).collect()] == [("DOWN", "down")]


def test_lookback_spans_both_ends(spark):
    rows = screens.filter_lookback(_indicators(spark), "2025-01-09", 3).collect()
    assert {r.bucket.date() for r in rows} == {dt.date(2025, 1, d) for d in (6, 7, 8, 9)}
    lo, hi = screens.lookback_window("2025-03-12", 2, "weeks")
    assert (lo, hi) == (dt.date(2025, 2, 26), dt.date(2025, 3, 12))
    assert screens.lookback_window("2025-03-12", 1, "months")[0] == dt.date(2025, 2, 10)
