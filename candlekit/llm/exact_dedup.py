"""Exact deduplication with a heavy-hitter split.

Texts are equal when they agree after each run of white space becomes one space. A
Misra-Gries summary finds the digests that many rows share. Their exact winners, at most
``HEAVY`` rows, are broadcast, so copies of a frequent text are settled where they are
read. All other digests take an ordinary shuffle, in which no group is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import first_row, numbered, stage, without

#: Frequent digests settled by broadcast, and counters of the Misra-Gries summary. Any
#: digest on more than 1 / (0.75 * COUNTERS) of the rows is among the frequent ones.
HEAVY, COUNTERS = 512, 2048


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space replaced by one space; null is empty."""
    spaced = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(spaced, 256))


def _decide(rows: DataFrame) -> DataFrame:
    """``rows`` (row, doc_id, digest) with ``first`` (id, row of the one that stays) and ``size``."""
    key = F.xxhash64("digest")
    summary = F.expr(f"approx_top_k(key, {HEAVY}, {COUNTERS})")  # Misra-Gries counters
    frequent = rows.select(key.alias("key")).agg(summary.alias("top"))
    frequent = frequent.select(F.explode("top.item").alias("key"))
    winners = (
        rows.withColumn("key", key)
        .join(F.broadcast(frequent), "key", "left_semi")
        .groupBy("digest")
        .agg(first_row().alias("first"), F.count(F.lit(1)).alias("size"))
        .orderBy(F.desc("size"), "digest")
        .limit(HEAVY)
    )
    winners = stage(winners, "frequent-texts")
    settled = rows.join(F.broadcast(winners), "digest")
    rest = rows.join(F.broadcast(winners), "digest", "left_anti")
    groups = rest.groupBy("digest").agg(first_row().alias("first"), F.count(F.lit(1)).alias("size"))
    return settled.unionByName(rest.join(groups, "digest"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest id stays; exactly one row does, also when ids
    repeat. A null id only stays if its group has no other. A null text counts as empty.
    An empty table gives no rows; other columns are ignored.
    """
    rows = stage(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("doc_id"),
            text_digest(F.col(text_col)).alias("digest"),
        ),
        "text-digests",
    )
    return _decide(rows).select(
        "doc_id",
        F.col("first.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in ``duplicate_groups``."""
    rows = numbered(docs, "dedup-rows")
    digests = stage(
        rows.select(
            "row",
            F.col("doc")[id_col].alias("doc_id"),
            text_digest(F.col("doc")[text_col]).alias("digest"),
        ),
        "text-digests",
    )
    return without(rows, _decide(digests).filter(F.col("row") != F.col("first.row")))
