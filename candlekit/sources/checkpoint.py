"""The ingest checkpoint: each symbol's newest stored candle time as one JSON document.

The document is ``{"alpha_ts_values": [{"symbol": s, "timestamp": "yyyy-MM-dd HH:mm:ss"},
...]}``, newest first, then by symbol. It is written one element per line: the sort and
the element encoding run distributed, and only the final single-file write is one task.
The document has one element per symbol, so its size follows the symbol universe, not
the number of candles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ranking import with_global_position
from ..session import path_exists

DOCUMENT = T.StructType(
    [
        T.StructField(
            "alpha_ts_values",
            T.ArrayType(
                T.StructType(
                    [T.StructField("symbol", T.StringType()), T.StructField("timestamp", T.StringType())]
                )
            ),
        )
    ]
)
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def latest_per_symbol(candles: DataFrame) -> DataFrame:
    """(symbol, timestamp): each symbol's greatest candle time."""
    return candles.groupBy("symbol").agg(F.max("timestamp").alias("timestamp"))


def checkpoint_elements(candles: DataFrame) -> DataFrame:
    """The document's elements in order: (position, symbol, timestamp text)."""
    latest = latest_per_symbol(candles)
    ranked = with_global_position(latest, [F.col("timestamp").desc(), F.col("symbol").asc()])
    return ranked.select(
        "position", "symbol", F.date_format("timestamp", TIME_FORMAT).alias("timestamp")
    )


def write_checkpoint(candles: DataFrame, path: str) -> bool:
    """Write the checkpoint document for ``candles`` to ``path`` (a folder holding one
    file). Creates it when missing and replaces it otherwise; with no candles the old
    document is left untouched and False is returned."""
    elements = checkpoint_elements(candles)
    if elements.isEmpty():
        return False
    body = elements.select(
        (F.col("position") + 1).cast("bigint").alias("_order"),
        F.concat(
            F.when(F.col("position") == 0, F.lit("")).otherwise(F.lit(",")),
            F.to_json(F.struct("symbol", "timestamp")),
        ).alias("value"),
    )
    spark = candles.sparkSession
    edges = spark.createDataFrame(
        [(0, '{"alpha_ts_values": ['), (2**62, "]}")], "_order bigint, value string"
    )
    lines = body.unionByName(edges).repartition(1).sortWithinPartitions("_order").select("value")
    lines.write.mode("overwrite").text(path)
    return True


def reset_checkpoint(spark: SparkSession, path: str) -> None:
    """Replace the document with an empty list."""
    spark.createDataFrame([('{"alpha_ts_values": []}',)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def read_checkpoint(spark: SparkSession, path: str) -> DataFrame:
    """One row per element: (symbol, timestamp as TIMESTAMP_NTZ).

    A missing or empty document, or an empty list, gives no rows; a document that is not
    valid JSON raises.
    """
    empty = spark.createDataFrame([], "symbol string, timestamp timestamp_ntz")
    if not path_exists(spark, path):
        return empty
    doc = spark.read.schema(DOCUMENT).option("multiLine", "true").option("mode", "FAILFAST").json(path)
    rows = doc.select(F.inline(F.coalesce("alpha_ts_values", F.array().cast(DOCUMENT["alpha_ts_values"].dataType))))
    return rows.select(
        "symbol", F.to_timestamp_ntz(F.col("timestamp"), F.lit(TIME_FORMAT)).alias("timestamp")
    )
