"""The stored candle table: date-partitioned Parquet with per-key versions.

Layout: ``<table>/date=<yyyy-MM-dd>/`` holds the candles of one calendar date with the
columns id, symbol, timestamp, open, high, low, close, volume and ``version``
(the ``received_at`` and ``batch_id`` of the feed row last applied, NULL for rows that
did not come from the feed). The names of the empty files in ``<table>/_ids/`` are the
greatest ids so far, so new ones can be handed out without scanning the table.

A change touches only the date partitions its batch covers: those partitions are read
(partition pruning), merged, staged, and swapped in. Re-applying a batch is harmless: a
row only replaces a stored row whose version is older, so a replayed or late batch has
no effect on newer data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import candles as ops
from ..session import file_names, write_text
from .partitioned import Change, clustered, commit_change, finish_changes, prepare_change, read_table, replace_partitions, stage
from .tables import CANDLE_COLUMNS, CANDLES

VERSION = T.StructType(
    [T.StructField("received_at", T.TimestampType()), T.StructField("batch_id", T.LongType())]
)
TABLE_SCHEMA = T.StructType(
    [*CANDLES.fields, T.StructField("version", VERSION), T.StructField("date", T.DateType())]
)


def _ids_path(table: str) -> str:
    return f"{table.rstrip('/')}/_ids"


def _record_max_id(spark: SparkSession, table: str, max_id: int | None) -> None:
    if max_id is not None and str(max_id) not in file_names(spark, _ids_path(table)):
        write_text(spark, f"{_ids_path(table)}/{max_id}", "")


def next_id(spark: SparkSession, table: str) -> int:
    """One above the greatest id ever committed to the table."""
    return 1 + max((int(name) for name in file_names(spark, _ids_path(table)) if name.isdecimal()), default=-1)


def create(candles: DataFrame, table: str, first_id: int = 0) -> None:
    """Write ``candles`` (the candle columns, maybe ``version``) as a new candle table.

    Rows without an id get one from ``first_id`` up. They are numbered after the rows
    are clustered, in the task that writes them, so a retried task can't repeat an id.
    """
    spark = candles.sparkSession
    rows = candles if "version" in candles.columns else unversioned(candles)
    rows = clustered(rows.withColumn("date", F.to_date("timestamp")), ["date"])
    ops.with_new_ids(rows, first_id).write.mode("overwrite").partitionBy("date").parquet(table)
    _record_max_id(spark, table, read(spark, table).agg(F.max("id")).first()[0])


def unversioned(candles: DataFrame) -> DataFrame:
    """The candle columns with an empty version, which any feed row replaces."""
    return candles.select(*CANDLE_COLUMNS, F.lit(None).cast(VERSION).alias("version"))


def create_merged(candles: DataFrame, batch: DataFrame, table: str, mode: str = "upsert") -> None:
    """Write ``candles`` with a feed batch applied to them as a new candle table, in one
    write. ``mode`` is as in :func:`apply_batch`."""
    merged = _merge(unversioned(candles), batch, mode)
    create(merged, table, ops.next_free_id(candles))


def create_without(candles: DataFrame, table: str, condition: Column) -> DataFrame:
    """Write ``candles`` as a new candle table, but for the rows where ``condition`` is TRUE;
    returns those."""
    matching, remaining = ops.split_where(candles, condition)
    create(remaining, table)
    return matching.select(*CANDLE_COLUMNS)


def read_versioned(spark: SparkSession, table: str) -> DataFrame:
    return read_table(spark, table, TABLE_SCHEMA)


def read(spark: SparkSession, table: str) -> DataFrame:
    """The candle columns of the table."""
    return read_versioned(spark, table).select(*CANDLE_COLUMNS)


def _feed_batch(batch: DataFrame) -> DataFrame:
    return ops.feed_winners(batch, keep_version=True).withColumn(
        "version", F.col("version").cast(VERSION)
    )


def _merge(current: DataFrame, batch: DataFrame, mode: str, first_id: int | None = None) -> DataFrame:
    winners = _feed_batch(batch)
    if mode == "upsert":
        return ops.upsert(current, winners, first_id)
    if mode == "insert":
        return ops.insert_new(current, winners, first_id)
    if mode == "update":
        return ops.update_existing(current, winners)
    raise ValueError(f"unknown mode {mode!r}")


def prepare_batch(
    spark: SparkSession, table: str, batch: DataFrame, mode: str = "upsert"
) -> Change | None:
    """Stage what :func:`apply_batch` would write. The table stays as it is until
    :func:`candlekit.sources.partitioned.commit_change`; None if the batch is empty."""
    finish_changes(spark, table)
    # The touched dates come from the feed's timestamp column alone (a narrow scan),
    # not from the winners, so the winner aggregate runs once, inside the merge.
    dates = [r[0] for r in batch.select(F.to_date("timestamp")).distinct().collect()]
    if not dates:
        return None
    current = read_versioned(spark, table).where(F.col("date").isin(dates)).drop("date")
    merged = _merge(current, batch, mode, next_id(spark, table))
    merged = merged.select(*CANDLE_COLUMNS, "version").withColumn("date", F.to_date("timestamp"))
    change = prepare_change(merged, ["date"], [{"date": d} for d in dates], "candles")
    _record_max_id(spark, table, spark.read.parquet(change.staged).agg(F.max("id")).first()[0])
    return change


def apply_batch(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    mode: str = "upsert",
) -> list[dt.date]:
    """Apply a feed batch to the table; returns the dates that have candles now.

    ``mode`` is ``upsert`` (insert new keys, overwrite matched ones), ``insert`` (new
    keys only) or ``update`` (matched keys only). ``batch`` has the feed columns; the
    winner per key is the newest version. An empty batch changes nothing. The batch takes
    effect as a whole: a run that stops before leaves the table alone, and one that stops
    later is finished by the next.
    """
    change = prepare_batch(spark, table, batch, mode)
    if change is None:
        return []
    commit_change(spark, table, change)
    return [dt.date.fromisoformat(day) for (day,) in change.filled]


def delete_where(spark: SparkSession, table: str, condition: Column) -> DataFrame:
    """Remove the rows where ``condition`` is TRUE and return them (staged copy).

    A NULL condition keeps the row. Only partitions holding deleted rows are rewritten.
    """
    finish_changes(spark, table)
    current = read_versioned(spark, table)
    matching, _ = ops.split_where(current, condition)
    deleted, _path = stage(matching, "deleted")
    dates = [r[0] for r in deleted.select("date").distinct().collect()]
    if dates:
        kept = current.where(F.col("date").isin(dates))
        _, remaining = ops.split_where(kept, condition)
        replace_partitions(remaining, table, ["date"], [{"date": d} for d in dates], label="candles")
    return deleted.select(*CANDLE_COLUMNS)


def replace_all(source: DataFrame, table: str) -> None:
    """Overwrite a plain Parquet candle table with ``source`` (every row and value)."""
    source.select(*CANDLE_COLUMNS).write.mode("overwrite").parquet(table)
