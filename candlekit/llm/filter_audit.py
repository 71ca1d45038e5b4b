"""How filters of a cleaning step overlap, for every order they could run in.

A document fails some of the filters, which gives it a mask. The filter that removes it is
the failed one with the least place in the order, so the min-plus product of all masks with
the places of all orders holds every removal step. Documents are counted by mask first;
what is left to do does not depend on their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .rows import stage, text_slices

#: A: too few words. B: too few distinct words. C: too many capitals. D: odd signs. E: a copy.
FILTERS = "ABCDE"
CAPITALS, SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of UTF-8 that begin no character
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_mask(text: bytes, least_words: int = 50, least_distinct: int = 65, most_capitals: int = 5) -> int:
    """The filters A to D that a text fails, as bits; the last two limits are percentages."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    characters = len(text.translate(None, CONTINUATION))
    fails = (
        len(words) < least_words,
        100 * len(set(words)) < least_distinct * len(words),
        100 * capitals > most_capitals * characters,
        len(text.translate(None, SIGNS)) < len(text),
    )
    return sum(fail << i for i, fail in enumerate(fails))


class RemovalRanks:
    """For ``n`` filters, the step at which each order removes each mask; n if it stays."""

    def __init__(self, n: int) -> None:
        self.orders = np.array(list(permutations(range(n))))  # [order, step]: a filter
        self.place = np.argsort(self.orders, axis=1)  # [order, filter]: its step
        self.fails = (np.arange(1 << n)[:, None] >> np.arange(n) & 1).astype(bool)  # [mask, filter]
        passed = np.where(self.fails, 0, n)
        self.rank = np.minimum((passed[:, None] + self.place).min(axis=2), n)  # [mask, order]
        late = self.rank[:, :, None] < np.arange(n)
        self.again = (late & self.fails[:, self.orders]).astype(np.int64)  # fails there, but is gone

    def audit(self, weights: np.ndarray) -> list[np.ndarray]:
        """COUNTS as [order, step] each, from ``weights`` [mask, (documents, good, toxic)]."""
        orders, n = self.orders.shape
        removed = np.zeros((orders, n + 1, 3), np.int64)
        np.add.at(removed, (np.arange(orders), self.rank), weights[:, None])
        gone, good, toxic = np.moveaxis(removed[:, :n], 2, 0)
        alone = weights[1 << np.arange(n), 0]
        shares = np.take_along_axis(gone, self.place, axis=1).sum(axis=0)
        redundant = np.tensordot(weights[:, 0], self.again, 1)
        return [weights[:, 0].sum() - gone.cumsum(axis=1), gone, redundant, alone[self.orders], good, toxic, shares[self.orders]]


def _masks(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, part, text) with the text's mask and digest in its place."""
    schema = StructType([*docs.drop("text").schema, *StructType.fromDDL("mask int, digest binary")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            masks = pa.array([text_mask(text) for text in texts], pa.int32())
            digests = pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["part"], masks, digests], schema.names)

    return docs.mapInArrow(run, schema)


def filter_interactions(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> DataFrame:
    """One row per part, filter_order and step, with COUNTS as document counts.

    At each step, ``removed`` fail its filter first there, ``redundant`` fail it but are
    gone already, ``unique_fails`` fail no other, and ``shapley`` is the filter's
    ``removed`` over all orders. ``good_lost`` and ``toxic_lost`` are the removed ones that
    ``labels`` (doc_id, quality, toxic) marks with 1; of repeated labels one suffices.

    Filter E fails a text that a smaller id has too, in any part; rows that repeat an id
    do not fail each other, and a null id is the greatest. Null texts are empty and null
    parts the empty string. An empty table gives no rows; other columns are ignored.
    """
    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), part.alias("part"), F.col(text_col).cast("string").alias("text"))
    rows = stage(_masks(rows), "filter-masks")
    # Partial minima shrink large groups of copies before the shuffle, and joining them by
    # digest and id keeps a group's rows spread over all tasks.
    least = F.min(F.struct(F.isnull("doc_id"), "doc_id")).alias("least")
    first = rows.groupBy("digest").agg(least).select("digest", F.col("least.doc_id").alias("first_id"), F.lit(0).alias("copy"))
    own = rows["digest"].eqNullSafe(first["digest"]) & rows["doc_id"].eqNullSafe(first["first_id"])
    marks = labels.filter("doc_id IS NOT NULL AND (quality = 1 OR toxic = 1)").groupBy("doc_id")
    marks = marks.agg(*[F.max((F.col(name) == 1).cast("int")).alias(mark) for name, mark in (("quality", "good"), ("toxic", "bad"))])
    marked = rows.join(first, own, "left").drop(first["digest"]).join(marks, "doc_id", "left")
    mask = F.col("mask") + F.coalesce("copy", F.lit(1)) * (1 << (len(FILTERS) - 1))
    counts = marked.groupBy("part", mask.alias("mask")).agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    cells = F.collect_list(F.struct("mask", "n", F.coalesce("good", F.lit(0)), F.coalesce("bad", F.lit(0))))
    parts = counts.groupBy("part").agg(cells.alias("cells"))  # one cell for each mask at most
    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = RemovalRanks(len(FILTERS))
        orders, n = ranks.orders.shape
        names = np.repeat(["".join(FILTERS[i] for i in order) for order in ranks.orders], n)
        steps = pa.array(np.tile(np.arange(1, n + 1), orders), pa.int32())
        for batch in batches:
            for name, cells in zip(batch["part"].to_pylist(), batch["cells"].to_pylist()):
                weights = np.zeros((1 << n, 3), np.int64)
                for mask, *counted in (cell.values() for cell in cells):
                    weights[mask] = counted
                columns = [pa.array(np.ascontiguousarray(x).ravel()) for x in ranks.audit(weights)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(names), pa.string()), pa.array(names, pa.string()), steps, *columns],
                    ["part", "filter_order", "step", *COUNTS],
                )

    return parts.mapInArrow(run, schema)
