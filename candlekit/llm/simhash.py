"""SimHash near-duplicates with bit-sliced comparison.

Fingerprints of 64 bits that differ in at most ``radius`` of them are linked. Cut into
more blocks than ``radius``, two such fingerprints agree on all but ``radius`` blocks, so
rows are grouped by every choice of agreeing blocks. In a group, bits are stored
vertically: one machine word holds the same bit of 64 fingerprints, and carry-save
counters add up 64 distances at a time. A comparison ends once all 64 are too far.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .components import components
from .rows import first_row, numbered, stage, text_slices, without

FULL = np.uint64(0xFFFF_FFFF_FFFF_FFFF)
#: Rows of a group that one task compares; larger groups are cut into tiles.
TILE = 20_000


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The text's SimHash: a bit is 1 if it is set in over half of its shingles' hashes."""
    words = text.lower().split()  # on bytes: A-Z, and ASCII white space
    if not words:
        return 0
    joined, size = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends)[:size].tolist()
    ends = (ends[-size:] - 1).tolist()
    count, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, size, 1 << 16):
        hashes = [digest(joined[a:b], 42) for a, b in zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        whole = len(bits) // 255 * 255  # sums of 255 bits fit a byte
        count += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        count += bits[whole:].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * count > size, bitorder="little").view("<u8")[0])


def with_fingerprints(rows: DataFrame, shingle: int = 3) -> DataFrame:
    """``rows`` (row, doc_id, text) with ``bits``, the fingerprint as a signed long, for ``text``."""
    schema = StructType([rows.schema["row"], rows.schema["doc_id"], *StructType.fromDDL("bits long")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            bits = np.array([fingerprint(x, shingle) for x in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], pa.array(bits)], schema.names)

    return rows.select("row", "doc_id", "text").mapInArrow(run, schema)


def planes(bits: np.ndarray) -> np.ndarray:
    """[64, blocks] words: bit j of word [b, k] is bit b of fingerprint 64 k + j."""
    padded = np.zeros(-(-len(bits) // 64) * 64, "<u8")
    padded[: len(bits)] = bits
    flat = np.unpackbits(padded.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    packed = np.packbits(flat.transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8").reshape(64, -1)


def within(vertical: np.ndarray, blocks: np.ndarray, bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the 64 fingerprints in ``blocks[i]`` lie within ``radius`` of ``bits[i]``.

    Returns the comparisons with any hit and, for each, a word of 64 flags.
    """
    alive = np.arange(len(bits))
    digits = [np.zeros(len(bits), np.uint64) for _ in range(radius.bit_length())]
    over = np.zeros(len(bits), np.uint64)
    for b in range(64):
        carry = vertical[b, blocks] ^ (np.uint64(0) - ((bits >> np.uint64(b)) & np.uint64(1)))
        for digit in digits:  # one addition on 64 counters, low digit first
            kept = digit & carry
            digit ^= carry
            carry = kept
        over |= carry
        if b % 8 == 7 and len(alive):
            near = over != FULL
            if 2 * np.count_nonzero(near) < len(near) or b == 63:  # the rest are all too far
                alive, blocks, bits, over = alive[near], blocks[near], bits[near], over[near]
                digits = [x[near] for x in digits]
    equal, more = ~over, over
    for place in reversed(range(len(digits))):
        if not radius >> place & 1:
            more = more | (equal & digits[place])
            equal = equal & ~digits[place]
        else:
            equal = equal & digits[place]
    return alive, ~more


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest node that ``a``-``b`` links lead to."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        np.minimum.at(root, before, root.copy())
        root = root[root]
        if np.array_equal(root, before):
            nodes = np.flatnonzero(root != np.arange(size))
            return root[nodes], nodes


def close_links(bits: np.ndarray, ends: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of links that connect all close fingerprints of each group.

    ``bits`` lies in group order, and ``ends[i]`` is where the group of row i ends. A
    group of n rows gives fewer than n links, however many of its pairs are close.
    """
    vertical, found = planes(bits), [(np.zeros(0, np.int64),) * 2]
    rows, step, pending = np.arange(len(bits)), 0, 0
    while len(rows):
        for at in range(0, len(rows), 1 << 14):
            asked = rows[at : at + (1 << 14)]
            hit, flags = within(vertical, asked // 64 + step, bits[asked], radius)
            bit = np.unpackbits(flags.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            which, place = np.nonzero(bit)
            a, b = asked[hit[which]], (asked[hit[which]] // 64 + step) * 64 + place
            later = (b > a) & (b < len(bits))
            found.append((a[later], b[later]))
            pending += np.count_nonzero(later)
            if pending > 1 << 21:
                found, pending = [_forest(*map(np.concatenate, zip(*found)), len(bits))], 0
        step += 1
        rows = rows[rows // 64 + step <= (ends[rows] - 1) // 64]
    return _forest(*map(np.concatenate, zip(*found)), len(bits))


def _group_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links inside the groups of a stream of (key, bits) in key order."""
    key, bits = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def links(upto: int) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, key[1:upto] != key[: upto - 1]))
        ends = np.repeat(np.append(starts[1:], upto), np.diff(np.append(starts, upto)))
        a, b = close_links(bits[:upto], ends, radius)
        return pa.RecordBatch.from_arrays([pa.array(bits[x].view(np.int64)) for x in (a, b)], ["a", "b"])

    for batch in batches:
        key = np.append(key, batch["key"].to_numpy(zero_copy_only=False))
        bits = np.append(bits, batch["bits"].to_numpy(zero_copy_only=False).view(np.uint64))
        whole = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last group may go on
        if whole >= 1 << 15:
            yield links(whole)
            key, bits = key[whole:], bits[whole:]
    if len(key):
        yield links(len(key))


def _agreeing(radius: int, count: int) -> list[Column]:
    """Group keys: a hash for each choice of blocks that two close fingerprints can share."""
    blocks = radius + 1
    while count > 256 << (64 * (blocks - radius) // blocks):  # keep groups small at any count
        blocks += 1
    cut = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cut, cut[1:])]
    keys = []
    for n, chosen in enumerate(combinations(masks, blocks - radius)):
        mask = sum(chosen) - (1 << 64 if sum(chosen) >> 63 else 0)
        keys.append(F.xxhash64(F.lit(n), F.col("bits").bitwiseAND(F.lit(mask).cast("long"))))
    return keys


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``bits`` within ``radius`` of each other."""
    keyed = prints.select(F.explode(F.array(*_agreeing(radius, prints.count()))).alias("key"), "bits")
    # A group of more than TILE rows is cut into tiles, and each pair of tiles meets once.
    large = keyed.groupBy("key").count().filter(F.col("count") > TILE)
    large = large.select("key", F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("bits", F.lit(1)), F.col("tiles")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1))
    tiled = keyed.join(large, "key", "left").select("key", "bits", own.alias("own"), "tiles", other.alias("other"))
    pair = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    keyed = tiled.select(F.when(F.isnull("tiles"), F.col("key")).otherwise(pair).alias("key"), "bits")
    return (
        keyed.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda batches: _group_links(batches, radius), "a long, b long")
    )


def _grouped(rows: DataFrame, shingle: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """The staged rows with ``bits``, and for each of ``bits`` its group's ``first`` (id, row)."""
    rows = stage(with_fingerprints(rows, shingle), "fingerprints")
    prints = stage(rows.groupBy("bits").agg(first_row().alias("first")), "distinct-fingerprints")
    linked = components(near_links(prints, radius)).withColumnRenamed("node", "bits")
    grouped = prints.join(linked, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    least = grouped.groupBy("component").agg(F.min("first").alias("first"))
    return rows, grouped.drop("first").join(least, "component").select("bits", "first")


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest id that links lead to. Empty and null texts have the
    fingerprint zero and are linked like any other. A null id never names a component
    that has another id. An empty table gives no rows; other columns are ignored.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    )
    rows, groups = _grouped(rows, shingle, radius)
    return rows.join(groups, "bits").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id."""
    rows = numbered(docs, "near-dedup-rows")
    doc = F.col("doc")
    prints, groups = _grouped(
        rows.select("row", doc[id_col].alias("doc_id"), doc[text_col].alias("text")), shingle, radius
    )
    return without(rows, prints.join(groups, "bits").filter(F.col("row") != F.col("first.row")))
