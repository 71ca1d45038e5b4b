"""MACD lines and crossover flags against a plain Python loop over the same daily bars,
and the trend screen against a loop over the flags."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from candlekit.operators import bars, indicators, screens
from candlekit.sources.tables import read_table


def _ema(values, period):
    out = [None] * len(values)
    if len(values) < period:
        return out
    a = 2 / (period + 1)
    e = sum(values[:period]) / period
    out[period - 1] = e
    for i in range(period, len(values)):
        e = a * values[i] + (1 - a) * e
        out[i] = e
    return out


def _reference(daily_rows, fast_period=12, slow_period=26, signal=9):
    series = defaultdict(list)
    for r in daily_rows:
        if r.close is not None and not math.isnan(r.close):
            series[r.symbol].append((r.bucket, r.close))
    out = {}
    for sym, pts in series.items():
        pts.sort()
        closes = [c for _, c in pts]
        fast, slow = _ema(closes, fast_period), _ema(closes, slow_period)
        line = [None if f is None or s is None else f - s for f, s in zip(fast, slow)]
        sig = [None] * len(line)
        if len(line) >= slow_period:
            sig[slow_period - 1:] = _ema(line[slow_period - 1:], signal)
        prev = None
        for (b, _), m, g in zip(pts, line, sig):
            d = None if m is None or g is None else m - g
            up = int(d is not None and prev is not None and d > 0 and prev <= 0)
            down = int(d is not None and prev is not None and d < 0 and prev >= 0)
            out[(sym, b)] = (m, g, up, down)
            prev = d
    return out


@pytest.fixture(scope="module")
def daily(spark, sf_dir):
    return bars.resample_bars(read_table(spark, sf_dir, "candle_store"), "1d")


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_macd_and_flags_match_loop(daily):
    expected = _reference(daily.collect())
    got = {(r.symbol, r.bucket): r for r in indicators.cross_flags(indicators.macd(daily)).collect()}
    assert got.keys() == expected.keys()
    for key, (m, g, up, down) in expected.items():
        r = got[key]
        assert _close(r.macd, m) and _close(r.macd_signal, g), key
        assert (r.uptrend_cross, r.downtrend_cross) == (up, down), key
        assert not (r.uptrend_cross and r.downtrend_cross)


def test_trend_screen_matches_loop(daily):
    flags = indicators.cross_flags(indicators.macd(daily))
    lo, hi = screens.lookback_window("2025-03-12", 2, "weeks")
    rows = defaultdict(list)
    for r in flags.collect():
        if lo <= r.bucket.date() <= hi:
            rows[r.symbol].append(r)
    expected = set()
    for sym, rs in rows.items():
        rs.sort(key=lambda r: r.bucket)
        for col, trend, ok in (
            ("uptrend_cross", "up", lambda m, g: g < m < 0),
            ("downtrend_cross", "down", lambda m, g: 0 < m < g),
        ):
            first = next((i for i, r in enumerate(rs) if getattr(r, col) == 1), None)
            if first is None:
                continue
            if all(r.macd is not None and r.macd_signal is not None and not math.isnan(r.macd)
                   and not math.isnan(r.macd_signal) and ok(r.macd, r.macd_signal) for r in rs[first:]):
                expected.add((sym, trend))
    got = {tuple(r) for r in screens.detect_trend(flags, "both", "2025-03-12", 2, "weeks").collect()}
    assert got == expected


BARS = "symbol string, bucket timestamp_ntz, open double, high double, low double, close double, volume bigint"


def _walks(spark, lengths):
    """Made-up bars: random walks of the given lengths, one price that never moves, gaps and NaN."""
    draw, start, rows = random.Random(5), dt.datetime(2000, 1, 1), []
    for n, length in enumerate(lengths):
        close = 10.0 ** (n % 5)
        for i in range(length):
            close *= 1 if n == 1 else draw.uniform(0.95, 1.052)
            given = float("nan") if draw.random() < 0.01 else close
            rows.append((f"S{n}", start + dt.timedelta(days=i), None, None, None, given, None))
    return spark.createDataFrame(rows, BARS)


@pytest.mark.parametrize("periods", [(12, 26, 9), (1, 2, 1), (3, 60, 20)])
def test_long_series_match_the_recursion(spark, periods):
    bars_ = _walks(spark, [4000, 900, periods[1], periods[1] - 1, periods[1] + periods[2] - 1])
    expected = _reference(bars_.collect(), *periods)
    got = {(r.symbol, r.bucket): r for r in indicators.macd(bars_, *periods).collect()}
    assert got.keys() == expected.keys()
    for key, (m, g, *_) in expected.items():
        for found, value in ((got[key].macd, m), (got[key].macd_signal, g)):
            assert (found is None) == (value is None)
            assert value is None or abs(found - value) <= max(1e-9 * abs(value), 1e-11 * got[key].close)
    assert all(r.macd in (None, 0.0) for r in got.values() if r.symbol == "S1")


def test_settings_are_traded_like_a_loop(spark):
    bars_ = _walks(spark, [300, 40, 200, 30])
    found = {(r.fast, r.slow, r.signal): r for r in indicators.search_settings(bars_, (3, 5), (8, 12), (4,)).collect()}
    for setting in [(3, 8, 4), (3, 12, 4), (5, 8, 4), (5, 12, 4)]:
        flags, held, gains = _reference(bars_.collect(), *setting), {}, []
        closes = {(r.symbol, r.bucket): r.close for r in bars_.collect()}
        for symbol, bucket in sorted(flags):
            _, _, up, down = flags[symbol, bucket]
            if up and symbol not in held:
                held[symbol] = closes[symbol, bucket]
            elif down and symbol in held:
                bought = held.pop(symbol)
                gains.append((closes[symbol, bucket] - bought) * 100 / bought)
        row = found.pop(setting)
        assert (row.trades, row.wins) == (len(gains), sum(x > 0 for x in gains)) and gains
        assert abs(row.avg_return_pct - sum(gains) / len(gains)) < 1e-9
    assert not found
    none = indicators.search_settings(bars_.limit(0)).collect()
    assert len(none) == 27 and all((r.trades, r.wins, r.avg_return_pct) == (0, 0, None) for r in none)
