"""A uniform shuffle into shards of exact size.

How many rows each source partition sends to each target is drawn first, from the
hypergeometric law that a uniform permutation of all rows would follow. Each source then
permutes its own rows and deals them out by those counts, and each target permutes what
it received. The result is a uniform permutation, with sizes known before any row moves.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .rows import stage

#: Rows that a task orders at once in a shard, about.
ROWS_PER_PART = 20_000
#: Entries of the matrix at most. Beyond it, that is with over 131,072 partitions for eight
#: shards, a source is several of the table's partitions.
ENTRIES = 1 << 20


def communication_matrix(have: list[int], want: list[int], seed: int = 0) -> np.ndarray:
    """Random counts [source, target] with row sums ``have`` and column sums ``want``."""
    random = np.random.default_rng(seed)
    left, out = list(want), np.zeros((len(have), len(want)), np.int64)
    for source, rows in enumerate(have):
        others = sum(left)
        for target, room in enumerate(left):
            others -= room
            out[source, target] = taken = _hypergeometric(random.random(), room, others, rows)
            left[target] -= taken
            rows -= taken
    return out


def _hypergeometric(u: float, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items are good, at quantile ``u``; for totals of any size."""
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    total = good + bad
    mean = drawn * good / total
    reach = 10 * (mean * (bad / total) * ((total - drawn) / max(total - 1, 1))) ** 0.5 + 30
    low, high = max(low, int(mean - reach)), min(high, int(mean + reach))
    k = np.arange(low, high, dtype=float)  # each count's probability follows from the one before
    log_p = np.append(0, np.cumsum(np.log((good - k) / (k + 1) * ((drawn - k) / (bad - drawn + k + 1)))))
    chance = np.cumsum(np.exp(log_p - log_p.max()))
    return low + int(np.searchsorted(chance, u * chance[-1], side="right"))


def _even(total: int, parts: int) -> list[int]:
    return [total // parts + (i < total % parts) for i in range(parts)]


def uniform_shards(rows: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Every assignment with shard sizes at most one apart is equally likely. Nulls, repeated
    rows and equal texts are rows like any other; an empty table stays empty. Columns
    already named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    kept = rows.drop("shard", "slot").coalesce(max(1, ENTRIES // shards))
    drawn = kept.select(F.struct("*").alias("row"), F.rand(seed).alias("deal"), F.rand(seed + 1).alias("place"))
    # Each source is permuted where it lies, so whole rows move only once, to their target.
    # The lower 33 bits of the id count the rows of a partition.
    rank = F.monotonically_increasing_id() % (1 << 33) + 1
    permuted = drawn.sortWithinPartitions("deal", "place")
    staged = stage(permuted.select("*", F.spark_partition_id().alias("source"), rank.alias("rank")), "shard-rows")
    # One count per source partition reaches the driver, and one matrix leaves it.
    have = sorted(staged.groupBy("source").count().collect())
    total = sum(n for _, n in have)
    matrix = communication_matrix([n for _, n in have], _even(total, shards), seed)
    ends = {str(source): row.cumsum().tolist() for (source, _), row in zip(have, matrix)}
    width = max(1, total // max(1, matrix.size))
    runs = _runs(spark, ends, width)
    dealt = staged.withColumn("block", F.floor(F.col("rank") / width)).join(F.broadcast(runs), ["source", "block"])
    # A shard orders its rows by their random place, in as many parts as its size asks for.
    part = F.floor(F.col("place") * max(1, -(-total // (shards * ROWS_PER_PART)))).alias("part")
    dealt = dealt.filter("rank > after AND rank <= upto").select("row", "deal", "place", F.col("cell").alias("shard"), part)
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("place", "deal")) - 1
    moved = dealt.withColumn("at", own).join(before, ["shard", "part"])
    return moved.select("row.*", "shard", (F.col("before") + F.col("at")).alias("slot"))


def _runs(spark: SparkSession, ends: dict[str, list[int]], width: int) -> DataFrame:
    """(source, block, cell, after, upto): the ranks that a source deals to each shard, its cell.

    A run has one row for each block of ``width`` ranks that it touches, so a rank finds its
    run by an equality join on the block. There are at most about two rows for each entry of
    the matrix.
    """
    sources = spark.range(1).select(
        F.explode(F.from_json(F.lit(json.dumps(ends)), "map<string,array<bigint>>")).alias("source", "ends")
    )
    run = F.transform("ends", lambda end, i: F.struct(F.coalesce(F.get("ends", i - 1), F.lit(0)).alias("after"), end.alias("upto")))
    runs = sources.select(F.col("source").cast("int"), F.posexplode(run).alias("cell", "run")).select("source", "cell", "run.*")
    blocks = F.sequence(F.floor((F.col("after") + 1) / width), F.floor(F.col("upto") / width))
    return runs.filter("upto > after").withColumn("block", F.explode(blocks))
