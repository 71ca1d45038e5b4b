"""Table schemas and readers for the stored datasets.

Each dataset is one Parquet table in a folder: ``<folder>/<name>.parquet``. Readers
return plain DataFrames so that column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CANDLE_VALUES = ["open", "high", "low", "close", "volume"]
CANDLE_COLUMNS = ["id", "symbol", "timestamp", *CANDLE_VALUES]
CANDLE_KEY = ["symbol", "timestamp"]
BAR_COLUMNS = ["symbol", "bucket", *CANDLE_VALUES]
FEED_VERSION = ["received_at", "batch_id"]

CANDLES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

FEED = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("bucket", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

SIGNALS = T.StructType(
    [
        T.StructField("strategy_id", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("cross_trend", T.StringType()),
    ]
)

HOLDINGS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("p_insider", T.DoubleType()),
        T.StructField("p_inst", T.DoubleType()),
        T.StructField("n_inst", T.LongType()),
        T.StructField("strategy_id", T.IntegerType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))
