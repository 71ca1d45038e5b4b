"""A text outbox of JSON messages, one per result row.

Messages are written as text files, one JSON object per line; a sender can drain the
outbox with ``foreachPartition`` without pulling rows through the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir, path_exists


def to_messages(rows: DataFrame) -> DataFrame:
    """Add ``message``: the row as a JSON object, NULL fields written as ``null``."""
    body = F.to_json(F.struct(*[F.col(c) for c in rows.columns]), {"ignoreNullFields": "false"})
    return rows.withColumn("message", body)


def write_outbox(rows: DataFrame, path: str) -> None:
    """Write one JSON message per row of ``rows`` to the outbox folder ``path``."""
    to_messages(rows).select(F.col("message").alias("value")).write.mode("append").text(path)


def staged_messages(rows: DataFrame, outbox: str, name: str | None = None) -> dict[str, str]:
    """Stage one message per row of ``rows`` for a folder of the outbox, named as a
    :class:`candlekit.sources.partitioned.Change` sends it: once, whatever stops or repeats.
    The folder is new unless ``name`` gives one, whose messages these then replace."""
    spark, name = rows.sparkSession, name or uuid.uuid4().hex
    staged = new_work_dir(spark, "messages")
    write_outbox(rows, staged)
    return {f"{outbox.rstrip('/')}/{name}": staged}


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    """Every message sent so far."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], "message string")
    return spark.read.option("recursiveFileLookup", "true").text(path).withColumnRenamed("value", "message")
