"""Global ordinal positions without funnelling rows through one task.

A window with an ORDER BY but no PARTITION BY moves every row into a single task. Here
the rows are range-partitioned on the sort key instead, each range is numbered locally,
and each range's offset is the running total of the row counts of the ranges before it.
Only one row per range (a proven bound: the partition count) is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def with_global_position(
    df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the 0-based place of each row in the total order ``order``.

    ``order`` must be a total order (break ties explicitly). The range-partitioned
    rows are checkpointed to the shared work folder so that the local numbering and
    the per-range counts see exactly the same partitions.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    )
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_range", "_local", "_offset")
    )
