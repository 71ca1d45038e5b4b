"""Feed jobs on the candle table: values against reference SQL, ids kept for stored keys
and unique overall, and vendor payload loads against a plain JSON reading."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from candlekit.plans import maintenance
from candlekit.sources.tables import read_table
from compare import assert_same_rows, duck, rows

VALUES = ["symbol", "timestamp", "open", "high", "low", "close", "volume"]

# Reference SQL (DuckDB) for the candle values the feed jobs leave, ids left out because
# new keys may take any unused id: the newest version per key, ties broken by the values.
FEED_WINNERS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, timestamp ORDER BY received_at DESC, batch_id DESC,
    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
    volume DESC NULLS LAST) AS rn
  FROM candle_feed),
w AS (SELECT symbol, timestamp, open, high, low, close, volume FROM r WHERE rn = 1)
"""

UPSERTED_VALUES_SQL = FEED_WINNERS_SQL + """
SELECT symbol, timestamp, open, high, low, close, volume FROM w
UNION ALL
SELECT s.symbol, s.timestamp, s.open, s.high, s.low, s.close, s.volume FROM candle_store s
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.symbol = s.symbol AND w.timestamp = s.timestamp)
"""

INSERTED_VALUES_SQL = FEED_WINNERS_SQL + """
SELECT symbol, timestamp, open, high, low, close, volume FROM candle_store
UNION ALL
SELECT w.symbol, w.timestamp, w.open, w.high, w.low, w.close, w.volume FROM w
WHERE NOT EXISTS (SELECT 1 FROM candle_store s WHERE s.symbol = w.symbol AND s.timestamp = w.timestamp)
"""


def _ids_ok(spark, folder, table):
    stored = {(r.symbol, r.timestamp): r.id for r in read_table(spark, folder, "candle_store").collect()}
    out = table.collect()
    assert len({r.id for r in out}) == len(out)
    for r in out:
        if (r.symbol, r.timestamp) in stored:
            assert r.id == stored[(r.symbol, r.timestamp)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_upsert_values_and_ids(spark, data_root, which):
    folder = str(data_root / which)
    table = maintenance.candle_upsert(spark, folder)
    assert_same_rows(table.select(*VALUES), duck(folder, UPSERTED_VALUES_SQL))
    _ids_ok(spark, folder, table)


def test_insert_new_values_and_ids(spark, sf_dir):
    table = maintenance.candle_insert_new(spark, sf_dir)
    assert_same_rows(table.select(*VALUES), duck(sf_dir, INSERTED_VALUES_SQL))
    _ids_ok(spark, sf_dir, table)


def _number(text, integer=False):
    if text is None:
        return None
    t = text.strip()
    try:
        if integer:
            return int(t) if t.lstrip("+-").isdigit() else None
        v = float(t)
        return None if math.isnan(v) or math.isinf(v) else v
    except ValueError:
        return None


def test_payload_load_matches_json_reading(spark, data_root):
    folder = str(data_root / "odd")
    fields = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
    winners = {}
    for p in read_table(spark, folder, "intraday_payloads").collect():
        try:
            doc = json.loads(p.payload) if p.payload is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict) or not all(isinstance(v, dict) for v in doc.values()):
            continue
        for key, entry in doc.items():
            try:
                t = dt.datetime.strptime(key, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                continue
            vals = tuple(_number(entry.get(f), f.startswith("5")) for f in fields)
            rank = (p.fetched_at, p.payload_id)
            if (p.symbol, t) not in winners or winners[(p.symbol, t)][0] < rank:
                winners[(p.symbol, t)] = (rank, vals)
    expected = {(r[0], r[1]): tuple(r[2:]) for r in rows(
        read_table(spark, folder, "candle_store").select(*VALUES))}
    for (s, t), (_, vals) in winners.items():
        expected[(s, t.isoformat())] = tuple(None if v is None else float(v) for v in vals)
    got = {(r[0], r[1]): tuple(r[2:]) for r in rows(maintenance.intraday_payload_load(spark, folder).select(*VALUES))}
    assert got == expected
