"""Bulk insert, update and upsert of a generic table."""

from __future__ import annotations

import pytest

from candlekit.operators.rows import write_rows


def _tables(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, name string, n int")
    batch = spark.createDataFrame([(2, None), (3, "c")], "k int, name string")
    return target, batch


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_insert_update_upsert(spark):
    target, batch = _tables(spark)
    ins = _sorted(write_rows(target, batch, ["k"], "insert"))
    assert ins == [(1, "a", 10), (2, "b", 20), (2, None, None), (3, "c", None)]
    upd = _sorted(write_rows(target, batch, ["k"], "update"))
    assert upd == [(1, "a", 10), (2, None, 20)]
    ups = _sorted(write_rows(target, batch, ["k"], "upsert"))
    assert ups == [(1, "a", 10), (2, None, 20), (3, "c", None)]
    with pytest.raises(ValueError):
        write_rows(target, batch, ["k"], "merge")
