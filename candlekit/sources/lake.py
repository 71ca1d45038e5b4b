"""The candle lake: candles as Parquet partitioned by year, month and day of the candle
date, and the incremental export that feeds it.

Rows are only ever appended. The increment is chosen by an id range, which reaches the
Parquet scan as a pushed filter; keys already in the lake are skipped with an anti-join
that reads only the lake partitions of the dates in the increment, so a rerun appends
nothing and the lake side of the join stays the size of the increment's dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import date_lit, previous_weekday
from .partitioned import clustered, read_table, replace_partitions, stage
from .tables import CANDLE_COLUMNS, CANDLE_KEY, CANDLE_VALUES, CANDLES

PARTITIONS = ["year", "month", "day"]
LAKE_SCHEMA = T.StructType(
    [
        *CANDLES.fields,
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)


def with_date_parts(candles: DataFrame) -> DataFrame:
    """Add date, year, month and day of the candle date."""
    day = F.to_date("timestamp")
    return candles.select(
        *CANDLE_COLUMNS,
        day.alias("date"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
    )


def write_lake(candles: DataFrame, lake: str, mode: str = "append") -> None:
    """Append candles to the lake, partitioned by year, month and day.

    Rows are range-partitioned on (year, month, day, symbol) first, so each task writes
    a contiguous run of dates (a busy date is still split by symbol) and keeps one file
    open at a time.
    """
    clustered(with_date_parts(candles), PARTITIONS).write.mode(mode).partitionBy(*PARTITIONS).parquet(lake)


def read_lake(spark: SparkSession, lake: str) -> DataFrame:
    return read_table(spark, lake, LAKE_SCHEMA)


def lake_dates_filter(days: list[dt.date]):
    """A predicate on the partition columns selecting exactly ``days``."""
    day = F.col("year").cast("int") * 10000 + F.col("month").cast("int") * 100 + F.col("day").cast("int")
    return day.isin([d.year * 10000 + d.month * 100 + d.day for d in days])


def _date_digests(candles: DataFrame) -> DataFrame:
    """Per candle date: row count and two order-free digests of keys and values."""
    row = F.xxhash64(*CANDLE_KEY, *CANDLE_VALUES, *[F.col(c).isNull() for c in CANDLE_VALUES])
    return candles.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(row).alias("x"), F.sum(row.cast("decimal(20,0)")).alias("s")
    )


def sync_lake(spark: SparkSession, candles: DataFrame, lake: str) -> list[dt.date]:
    """Make the lake hold exactly ``candles``; returns the dates that were rewritten.

    Dates are compared by digests of their rows, so no candle is shuffled to find the
    changes, and only the partitions of dates that differ are rewritten.
    """
    ours, theirs = _date_digests(candles), _date_digests(read_lake(spark, lake))
    same = ours.join(theirs, ["date", "n", "x", "s"], "left_semi").select("date")
    changed = ours.select("date").union(theirs.select("date")).distinct().join(same, "date", "left_anti")
    days = [r[0] for r in changed.collect()]  # bounded by the calendar
    if days:
        rows = with_date_parts(candles.where(F.to_date("timestamp").isin(days)))
        touched = [{"year": d.year, "month": d.month, "day": d.day} for d in days]
        replace_partitions(rows, lake, PARTITIONS, touched, label="lake")
    return days


def increment_bounds(candles: DataFrame, as_of) -> DataFrame:
    """The id bounds of the next export, as one row.

    ``upper_day`` is the weekday before ``as_of`` and ``lower_day`` the weekday before
    that (holidays are not skipped). ``lower_id`` is the greatest id dated
    ``lower_day``, else the greatest id dated before it, else NULL; ``upper_id`` is the
    greatest id in the table. One aggregate over (id, timestamp) answers all three.
    """
    upper_day = previous_weekday(as_of)
    lower_day = previous_weekday(upper_day)
    day = F.to_date("timestamp")
    agg = candles.agg(
        F.max(F.when(day == date_lit(lower_day), F.col("id"))).alias("on_day"),
        F.max(F.when(day < date_lit(lower_day), F.col("id"))).alias("before"),
        F.max("id").alias("upper_id"),
    )
    return agg.select(
        date_lit(lower_day).alias("lower_day"),
        date_lit(upper_day).alias("upper_day"),
        F.coalesce("on_day", "before").alias("lower_id"),
        F.col("upper_id").cast("bigint"),
    )


def export_increment(spark: SparkSession, candles: DataFrame, lake: str, as_of) -> DataFrame:
    """Append the candles with ``lower_id < id <= upper_id`` whose key is not yet in the
    lake; returns the appended rows (a staged copy, with the lake columns).

    Without a lower bound every row qualifies. Corrections keep their id, so they are
    not part of an id range; the candle table and its ingest carry those.
    """
    bounds = increment_bounds(candles, as_of).first()
    lower, upper = bounds["lower_id"], bounds["upper_id"]
    if upper is None:
        return spark.createDataFrame([], LAKE_SCHEMA)
    picked = candles.where(F.col("id") <= F.lit(upper))
    if lower is not None:
        picked = picked.where(F.col("id") > F.lit(lower))
    picked = with_date_parts(picked)
    days = [r[0] for r in picked.select("date").distinct().collect()]
    if not days:
        return spark.createDataFrame([], LAKE_SCHEMA)
    from ..session import path_exists

    if path_exists(spark, lake):
        present = read_lake(spark, lake).where(lake_dates_filter(days)).select(*CANDLE_KEY)
        picked = picked.join(present, CANDLE_KEY, "left_anti")
    increment, _ = stage(picked.select(*LAKE_SCHEMA.fieldNames()), "increment")
    clustered(increment, PARTITIONS).write.mode("append").partitionBy(*PARTITIONS).parquet(lake)
    return increment
