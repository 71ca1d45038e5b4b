"""Candle table maintenance jobs over a folder of stored tables.

Each job takes ``candle_store`` as its starting state, writes the changed candles as a new
table (the stored tables are never modified) and returns that table read back. ``work_dir`` defaults to a new folder below the
session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import date_lit, ntz
from ..operators import bars as bars_ops
from ..operators import candles as candle_ops
from ..operators import ranges, reports
from ..operators.rows import write_rows
from ..session import new_work_dir
from ..sources import candle_table, checkpoint, intraday, lake, partitioned
from ..sources.partitioned import replace_partitions, stage, write_table
from ..sources.tables import BARS, CANDLE_KEY, read_table

EXPORT_AS_OF = "2025-03-12"


def _work(spark: SparkSession, work_dir: str | None, label: str) -> str:
    return work_dir or new_work_dir(spark, label)


def _apply_feed(spark: SparkSession, folder: str, mode: str, work_dir: str | None) -> DataFrame:
    table = f"{_work(spark, work_dir, f'candle-{mode}')}/candles"
    store, feed = read_table(spark, folder, "candle_store"), read_table(spark, folder, "candle_feed")
    candle_table.create_merged(store, feed, table, mode)
    return candle_table.read(spark, table)


def candle_upsert(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Upsert the whole candle feed into a copy of the candle store."""
    return _apply_feed(spark, folder, "upsert", work_dir)


def candle_insert_new(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Insert the feed's new keys only; stored candles stay untouched."""
    return _apply_feed(spark, folder, "insert", work_dir)


def candle_update_existing(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Update stored keys from the feed; feed keys that are not stored are ignored."""
    return _apply_feed(spark, folder, "update", work_dir)


def delete_where(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Delete the candles with zero volume and return them; the table keeps the rest."""
    table = f"{_work(spark, work_dir, 'candle-delete')}/candles"
    return candle_table.create_without(read_table(spark, folder, "candle_store"), table, F.col("volume") == 0)


def intraday_payload_load(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Flatten stored vendor payloads and upsert them into a copy of the candle store,
    the latest fetch winning; the payloads that gave no candles are written next to the
    table as ``empty_payloads``."""
    work = _work(spark, work_dir, "intraday-load")
    table = f"{work}/candles"
    payloads = read_table(spark, folder, "intraday_payloads")
    flat, _ = stage(intraday.flatten_intraday(payloads), "payload-candles")  # documents are parsed once
    intraday.payloads_without_candles(payloads, flat).write.mode("overwrite").parquet(f"{work}/empty_payloads")
    candle_table.create_merged(read_table(spark, folder, "candle_store"), intraday.payload_winners(flat), table)
    return candle_table.read(spark, table)


def candle_repair_run(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Write the candle store with its missing values filled from the feed, else from the
    vendor payloads; ``repaired`` counts the values filled in each candle."""
    table = f"{_work(spark, work_dir, 'repair')}/candles"
    payloads = intraday.payload_winners(intraday.flatten_intraday(read_table(spark, folder, "intraday_payloads")))
    repaired = candle_ops.repair(read_table(spark, folder, "candle_store"), [read_table(spark, folder, "candle_feed"), payloads])
    write_table(repaired.withColumn("date", F.to_date("timestamp")), table, ["date"])
    schema = T.StructType([*repaired.schema, T.StructField("date", T.DateType())])
    return partitioned.read_table(spark, table, schema).drop("date")


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every fetched batch beside the stored candles of the time range it covers."""
    return ranges.reconcile_batches(read_table(spark, folder, "candle_feed"), read_table(spark, folder, "candle_store"))


def bulk_write_columns(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Write only the volumes of the vendor payloads into the candle store by key. Stored
    candles keep their id and prices; new keys get an id and NULL prices."""
    table = f"{_work(spark, work_dir, 'column-write')}/candles"
    store = read_table(spark, folder, "candle_store")
    flat = intraday.flatten_intraday(read_table(spark, folder, "intraday_payloads"))
    batch = candle_ops.feed_winners(intraday.payload_winners(flat)).select(*CANDLE_KEY, "volume")
    merged = write_rows(store, batch, CANDLE_KEY, "upsert")
    candle_table.create(merged, table, candle_ops.next_free_id(store))
    return candle_table.read(spark, table)


def flatten_intraday(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored payload as typed candle rows, one per entry."""
    flat = intraday.flatten_intraday(read_table(spark, folder, "intraday_payloads"))
    return flat.drop("fetched_at")


def upsert_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per candle date: keys an upsert of the whole feed would insert, change or keep."""
    winners = candle_ops.feed_winners(read_table(spark, folder, "candle_feed"))
    return candle_ops.change_summary(read_table(spark, folder, "candle_store"), winners)


def new_candles_since_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows after each symbol's newest stored candle (all rows of new symbols)."""
    store = read_table(spark, folder, "candle_store")
    feed = read_table(spark, folder, "candle_feed")
    # Stored first, so that the join knows the size of one row per symbol and the feed
    # only moves when that is too large to broadcast.
    latest, _ = stage(checkpoint.latest_per_symbol(store), "latest")
    return candle_ops.rows_after_checkpoint(feed, latest)


def feed_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.feed_quality_summary(read_table(spark, folder, "candle_feed"))


# Lake and exports -----------------------------------------------------------------


def candle_lake_export(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Append every stored candle to an empty date-partitioned lake; read it back."""
    work = _work(spark, work_dir, "lake")
    path = f"{work}/lake"
    lake.write_lake(read_table(spark, folder, "candle_store"), path, mode="append")
    return lake.read_lake(spark, path)


def candle_lake_sync(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Export the candle store to a lake, load the vendor payloads into the candle table,
    then carry new and corrected candles into the lake; read it back."""
    work = _work(spark, work_dir, "lake-sync")
    path = f"{work}/lake"
    lake.write_lake(read_table(spark, folder, "candle_store"), path)
    lake.sync_lake(spark, intraday_payload_load(spark, folder, f"{work}/load"), path)
    return lake.read_lake(spark, path)


def increment_bounds(spark: SparkSession, folder: str, as_of=EXPORT_AS_OF) -> DataFrame:
    return lake.increment_bounds(read_table(spark, folder, "candle_store"), as_of)


def candle_increment_export(
    spark: SparkSession, folder: str, as_of=EXPORT_AS_OF, work_dir: str | None = None
) -> DataFrame:
    """Export the candles added since the weekday before the last trading day to an
    empty lake and return the appended rows. Running it again appends nothing."""
    work = _work(spark, work_dir, "increment")
    return lake.export_increment(spark, read_table(spark, folder, "candle_store"), f"{work}/lake", as_of)


def ingest_checkpoint_save(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Write the ingest checkpoint of the candle store and return its elements in
    document order, read back from the written document."""
    work = _work(spark, work_dir, "checkpoint")
    path = f"{work}/checkpoint"
    checkpoint.write_checkpoint(read_table(spark, folder, "candle_store"), path)
    doc = spark.read.schema(checkpoint.DOCUMENT).option("multiLine", "true").option("mode", "FAILFAST").json(path)
    return doc.select(F.posexplode("alpha_ts_values").alias("position", "e")).select(
        F.col("position").cast("int"), "e.symbol", "e.timestamp"
    )


def ingest_checkpoint_load(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Write the checkpoint of the candle store, then load it as (symbol, timestamp)."""
    work = _work(spark, work_dir, "checkpoint")
    path = f"{work}/checkpoint"
    checkpoint.write_checkpoint(read_table(spark, folder, "candle_store"), path)
    return checkpoint.read_checkpoint(spark, path)


# Stored bars ----------------------------------------------------------------------

BAR_PARTS = ["bucket_date"]


def create_bar_table(bars: DataFrame, table: str) -> None:
    """Write bars partitioned by the date of their bucket."""
    write_table(bars.withColumn("bucket_date", F.to_date("bucket")), table, BAR_PARTS)


def read_bar_table(spark: SparkSession, table: str, first_day=None, last_day=None) -> DataFrame:
    """The stored bars; with days given, only the partitions from ``first_day`` to ``last_day``."""
    schema = T.StructType([*BARS.fields, T.StructField("bucket_date", T.DateType())])
    stored = partitioned.read_table(spark, table, schema)
    if first_day is not None:
        stored = stored.where(F.col("bucket_date").between(date_lit(first_day), date_lit(last_day)))
    return stored.drop("bucket_date")


def refresh_bars(
    spark: SparkSession, table: str, candles: DataFrame, timeframe: str, start, end
) -> None:
    """Recompute the stored bars of every bucket touched by [start, end].

    The range widens to whole buckets. Only the bucket-date partitions the range covers
    are rewritten; inside them, bars outside the widened range keep their stored values
    and a bucket without candles loses its bar.
    """
    lo, hi = bars_ops.bucket_range(timeframe, start, end)
    fresh = bars_ops.bars_in_range(candles, timeframe, start, end)
    first_day, last_day = lo.date(), (hi - dt.timedelta(microseconds=1)).date()
    days = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    stored = read_bar_table(spark, table, first_day, last_day)
    bucket = F.col("bucket")
    outside = stored.where((bucket < ntz(lo)) | (bucket >= ntz(hi)))
    rows = outside.unionByName(fresh).withColumn("bucket_date", F.to_date("bucket"))
    replace_partitions(rows, table, BAR_PARTS, [{"bucket_date": d} for d in days], label="bars")
