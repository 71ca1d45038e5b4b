"""Candle table maintenance as pure transforms: winners of a feed, upsert, insert-only,
update-only and conditional delete.

Keys are (symbol, timestamp) and compare exactly. A feed may carry the same key many
times (repeats within a batch, corrections in later batches, an intraday poll resending
its forming minute); the winner per key is the version with the latest ``received_at``
and then the highest ``batch_id``. It is chosen as one greatest struct inside a partial
aggregate, so repeated versions of a hot key collapse on the map side before the
shuffle. A matched key keeps its id and takes all five values as sent, NULL and NaN
included; new keys get ids above every existing id.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import nan_to_null
from ..sources.tables import CANDLE_COLUMNS, CANDLE_KEY, CANDLE_VALUES, FEED_VERSION


def feed_winners(
    feed: DataFrame, version: Sequence[str] = FEED_VERSION, keep_version: bool = False
) -> DataFrame:
    """One row per (symbol, timestamp): the values of the newest version.

    With ``keep_version`` a ``version`` struct of the ``version`` columns is kept so a
    later merge can refuse to let an older version override a newer one. Versions that
    tie are broken by the values themselves (NULL lowest, NaN highest), so the choice is
    the same in every run and every retried task.
    """
    newest = F.max(F.struct(*version, *CANDLE_VALUES)).alias("_v")
    values = [F.col(f"_v.{c}").alias(c) for c in CANDLE_VALUES]
    if keep_version:
        values.append(F.struct(*[F.col(f"_v.{c}").alias(c) for c in version]).alias("version"))
    return feed.groupBy(*CANDLE_KEY).agg(newest).select(*CANDLE_KEY, *values)


def with_new_ids(df: DataFrame, first_id: int, is_new: Column | None = None) -> DataFrame:
    """Fill ``id`` for new rows with unique values from ``first_id`` up.

    ``monotonically_increasing_id`` is unique across partitions and needs no
    coordination; a retried task reuses its own id range, so ids stay unique.
    """
    fresh = F.lit(int(first_id)) + F.monotonically_increasing_id()
    cond = F.col("id").isNull() if is_new is None else is_new
    return df.withColumn("id", F.when(cond, fresh).otherwise(F.col("id")))


def next_free_id(store: DataFrame) -> int:
    """One above the greatest id (0 for an empty table)."""
    top = store.agg(F.max("id")).first()[0]
    return 0 if top is None else int(top) + 1


def upsert(store: DataFrame, winners: DataFrame, first_id: int | None = None) -> DataFrame:
    """Insert new keys and overwrite the five values of matched keys.

    New keys get ids from ``first_id`` up, or NULL ids when it is not given.

    ``winners`` holds one row per key (see :func:`feed_winners`). If both sides carry a
    ``version`` column, a winner only replaces a stored row whose version is older
    (a stored row without a version is always older). Output columns: the candle
    columns, plus ``version`` when both inputs have it.
    """
    versioned = "version" in store.columns and "version" in winners.columns
    s = store.select(
        *CANDLE_KEY, "id", *[F.col(c).alias(f"_s_{c}") for c in CANDLE_VALUES],
        *([F.col("version").alias("_s_version")] if versioned else []),
        F.lit(True).alias("_stored"),
    )
    w = winners.select(
        *CANDLE_KEY, *[F.col(c).alias(f"_w_{c}") for c in CANDLE_VALUES],
        *([F.col("version").alias("_w_version")] if versioned else []),
        F.lit(True).alias("_sent"),
    )
    j = s.join(w, CANDLE_KEY, "full_outer")
    sent = F.coalesce(F.col("_sent"), F.lit(False))
    stored = F.coalesce(F.col("_stored"), F.lit(False))
    take = sent
    if versioned:
        newer = F.col("_s_version").isNull() | (F.col("_w_version") > F.col("_s_version"))
        take = sent & (~stored | newer)
    cols = [
        F.col("id"),
        *CANDLE_KEY,
        *[F.when(take, F.col(f"_w_{c}")).otherwise(F.col(f"_s_{c}")).alias(c) for c in CANDLE_VALUES],
    ]
    if versioned:
        cols.append(F.when(take, F.col("_w_version")).otherwise(F.col("_s_version")).alias("version"))
    merged = j.select(*cols, stored.alias("_stored_flag"))
    if first_id is not None:
        merged = with_new_ids(merged, first_id, ~F.col("_stored_flag"))
    order = CANDLE_COLUMNS + (["version"] if versioned else [])
    return merged.select(*order)


def _extra(store: DataFrame, winners: DataFrame) -> list[str]:
    return ["version"] if "version" in store.columns and "version" in winners.columns else []


def insert_new(store: DataFrame, winners: DataFrame, first_id: int | None = None) -> DataFrame:
    """Add the winners whose key is not stored; stored rows stay exactly as they are.

    New keys get ids from ``first_id`` up, or NULL ids when it is not given.
    """
    cols = CANDLE_COLUMNS + _extra(store, winners)
    fresh = winners.join(store.select(*CANDLE_KEY), CANDLE_KEY, "left_anti")
    fresh = fresh.withColumn("id", F.lit(None).cast("bigint"))
    if first_id is not None:
        fresh = with_new_ids(fresh, first_id)
    return store.select(*cols).unionByName(fresh.select(*cols))


def update_existing(store: DataFrame, winners: DataFrame) -> DataFrame:
    """Overwrite the five values of stored keys that have a winner; add no keys.

    With versions on both sides, a winner only replaces an older row.
    """
    extra = _extra(store, winners)
    values = CANDLE_VALUES + extra
    w = winners.select(
        *CANDLE_KEY, *[F.col(c).alias(f"_w_{c}") for c in values], F.lit(True).alias("_sent")
    )
    j = store.join(w, CANDLE_KEY, "left")
    sent = F.coalesce(F.col("_sent"), F.lit(False))
    if extra:
        sent = sent & (F.col("version").isNull() | (F.col("_w_version") > F.col("version")))
    return j.select(
        "id", *CANDLE_KEY,
        *[F.when(sent, F.col(f"_w_{c}")).otherwise(F.col(c)).alias(c) for c in values],
    )


def split_where(table: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """(matching, remaining): a row matches only when ``condition`` is TRUE; a NULL
    condition keeps the row."""
    hit = F.coalesce(condition, F.lit(False))
    return table.where(hit), table.where(~hit)


def change_summary(store: DataFrame, winners: DataFrame) -> DataFrame:
    """Per candle date of the winners: keys an upsert would insert, change or leave.

    A value differs when NULL meets a value or two numbers differ; NULL against NULL and
    NaN against NaN are equal (Spark's null-safe equality treats NaN as equal to NaN).
    """
    s = store.select(*CANDLE_KEY, *[F.col(c).alias(f"_s_{c}") for c in CANDLE_VALUES], F.lit(True).alias("_stored"))
    j = winners.join(s, CANDLE_KEY, "left")
    same = F.lit(True)
    for c in CANDLE_VALUES:
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    stored = F.col("_stored").isNotNull()
    return j.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.when(~stored, 1)).alias("new_keys"),
        F.count(F.when(stored & ~same, 1)).alias("changed_keys"),
        F.count(F.when(stored & same, 1)).alias("unchanged_keys"),
    )


def rows_after_checkpoint(feed: DataFrame, checkpoint: DataFrame) -> DataFrame:
    """Feed rows newer than their symbol's checkpoint time, and every row of a symbol
    without one. ``checkpoint`` has one row per symbol: (symbol, timestamp).

    The checkpoint holds one row per symbol; adaptive execution broadcasts it when its
    measured size is under the broadcast threshold and otherwise plans a shuffle join,
    splitting a hot symbol's partition if it is skewed.
    """
    cp = checkpoint.select("symbol", F.col("timestamp").alias("_checkpoint"))
    j = feed.join(cp, "symbol", "left")
    keep = F.col("_checkpoint").isNull() | (F.col("timestamp") > F.col("_checkpoint"))
    return j.where(keep).select(*feed.columns)


def repair(store: DataFrame, sources: Sequence[DataFrame]) -> DataFrame:
    """``store`` with missing values filled from other deliveries of the same minute, and
    ``repaired``, the number of values filled in each row.

    NULL and NaN are missing. Each of ``sources`` has the feed columns; the first that has a
    value for the key and column gives it, by its latest version, then its greatest value.
    Values that are present stay, and no candle comes or goes.
    """

    def present(c: str) -> Column:
        return F.col(c) if c == "volume" else nan_to_null(F.col(c))

    found = store
    broken = store.where(reduce(Column.__or__, [present(c).isNull() for c in CANDLE_VALUES])).select(*CANDLE_KEY)
    for i, source in enumerate(sources):
        # Only keys with a missing value travel on; each gets one row from a partial aggregate.
        best = [F.max_by(present(c), F.when(present(c).isNotNull(), F.struct(*FEED_VERSION, c))).alias(f"_{i}_{c}") for c in CANDLE_VALUES]
        given = source.join(broken, CANDLE_KEY, "left_semi").groupBy(*CANDLE_KEY).agg(*best)
        found = found.join(given, CANDLE_KEY, "left")
    filled = {c: F.coalesce(present(c), *[F.col(f"_{i}_{c}") for i in range(len(sources))]) for c in CANDLE_VALUES}
    count = reduce(Column.__add__, [(present(c).isNull() & filled[c].isNotNull()).cast("int") for c in CANDLE_VALUES])
    values = [F.coalesce(filled[c], F.col(c)).alias(c) for c in CANDLE_VALUES]
    return found.select("id", *CANDLE_KEY, *values, count.alias("repaired"))
