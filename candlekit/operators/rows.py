"""Bulk writes for any table, as pure transforms: insert, update or upsert a batch by key.

The batch brings its own columns: insert adds its rows (columns it lacks are NULL),
update overwrites the batch's columns on matching keys, and upsert does both. The batch
must hold one row per key; reduce it first (for candle feeds, with
:func:`candlekit.operators.candles.feed_winners`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODES = ("insert", "update", "upsert")


def write_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str], mode: str) -> DataFrame:
    """The target table after writing ``batch`` with ``mode``; columns keep the target's
    order, and a batch column the target lacks is ignored."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    keys = list(keys)
    cols = target.columns
    if mode == "insert":
        shared = [c for c in batch.columns if c in cols]
        return target.unionByName(batch.select(*shared), allowMissingColumns=True).select(*cols)
    given = [c for c in batch.columns if c in cols and c not in keys]
    b = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in given], F.lit(True).alias("_in_batch"))
    t = target.withColumn("_in_target", F.lit(True))
    how = "left" if mode == "update" else "full_outer"
    j = t.join(b, keys, how)
    sent = F.coalesce(F.col("_in_batch"), F.lit(False))
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in given:
            out.append(F.when(sent, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)
