"""Streaming candle ingest: feed files upserted into the candle table per micro-batch.

The stream reads feed files as they arrive; each micro-batch is applied with the candle
table's upsert (:func:`candlekit.sources.candle_table.apply_batch`). Progress is kept
in the query's checkpoint. A micro-batch may run again after a failure, including after
its table write but before its progress was recorded: the table keeps each key's
version, and a row only replaces an older version, so a replay changes nothing and a
late batch never overrides newer data. There is no watermark, so corrections of any
age apply. A stream with a new checkpoint reads all files again, which is harmless for
the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import candle_table
from ..sources.tables import FEED


def feed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The candle feed files under ``source_dir`` as a streaming DataFrame."""
    reader = spark.readStream.schema(FEED).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.load(source_dir)


def ingest_candle_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Apply every feed file not yet processed to the candle table, then stop.

    Runs with ``availableNow``: all files present at start are consumed in micro-batches
    of at most ``max_files_per_trigger`` files, and a later call resumes from the
    checkpoint with only the new files.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        candle_table.apply_batch(spark, table, batch, mode="upsert")

    query = (
        feed_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
