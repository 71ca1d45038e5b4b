"""Byte-level BPE encoding and decoding with segment trees.

Each pre-token has a segment tree over its byte positions. A leaf holds the rank of the
pair of neighbouring tokens that starts there, so the root names the leftmost pair of the
lowest rank. A merge changes three leaves: its own, the one of the token it takes in, and
the one of its live neighbour on the left. Trees of equal width are worked on together.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .pieces import SPLIT, PieceCache, cut_ids
from .rows import text_slices

NONE = np.int64(1) << 60


class ByteBpe:
    """Encoder and decoder for a file of lines "base64(token) rank"."""

    def __init__(self, lines: list[str], split: str = SPLIT) -> None:
        pairs = (line.split() for line in lines if line.strip())
        self.rank = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.token = {rank: token for token, rank in self.rank.items()}
        self.base = max(self.token) + 2  # the last number stands for the end of a pre-token
        self.merges = merged = {}
        for token, rank in self.rank.items():
            for i in range(1, len(token)):
                if (left := self.rank.get(token[:i])) is not None and (right := self.rank.get(token[i:])) is not None:
                    merged[left * self.base + right] = rank
        self.pairs = np.array(sorted(merged), np.int64)
        self.merged = np.array([merged[x] for x in self.pairs.tolist()], np.int64)
        self.bytes = np.array([self.rank[bytes([b])] for b in range(256)], np.int64)
        self.cache = PieceCache(self.encode, split)

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's concatenation, or NONE."""
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], NONE)

    def _merge_all(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of pre-tokens of at most ``width`` bytes, a power of two."""
        n, row = len(words), width + 1  # one more place for what lies beyond the ends
        sizes = np.fromiter(map(len, words), np.int64, n)
        inside = np.arange(row) < sizes[:, None]
        token = np.full((n, row), self.base - 1, np.int64)
        token[inside] = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        after = np.where(np.arange(1, row + 1) < sizes[:, None], np.arange(1, row + 1), width)
        before = np.tile(np.concatenate([[width], np.arange(width)]), (n, 1))
        tree = np.full((n, 2 * width), NONE)
        rank = self._pair_rank(token[:, :-1], token[:, 1:])
        tree[:, width:] = np.where(rank < NONE, rank * width + np.arange(width), NONE)
        level = width
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level = half
        token, after, before, tree, alive = (x.reshape(-1) for x in (token, after, before, tree, inside))
        active = np.arange(n)
        while True:
            best = tree[active * 2 * width + 1]
            active, best = active[best < NONE], best[best < NONE]
            if not len(active):
                break
            at, flat, top = best % width, active * row, active * 2 * width
            gone = after[flat + at]
            right = after[flat + gone]
            token[flat + at] = best // width
            alive[flat + gone] = False
            after[flat + at] = right
            before[flat + right] = at
            left = before[flat + at]
            changed = ((gone, None), (at, (at, right)), (left, (left, at)))
            for place, pair in changed:
                value = NONE
                if pair:
                    rank = self._pair_rank(token[flat + pair[0]], token[flat + pair[1]])
                    value = np.where(rank < NONE, rank * width + place, NONE)
                real = place < width
                tree[(top + width + place)[real]] = value[real] if pair else value
            for place, _ in changed:
                node = width + np.minimum(place, width - 1)
                while node[0] > 1:
                    node = node >> 1
                    tree[top + node] = np.minimum(tree[top + 2 * node], tree[top + 2 * node + 1])
        sizes = alive.reshape(n, row).sum(axis=1)
        return cut_ids(token[alive].astype(np.uint32), np.cumsum(sizes) - sizes)

    def _merge_long(self, word: bytes) -> bytes:
        """Ids of one long pre-token, by the same steps on one tree."""
        width = 1 << (len(word) - 1).bit_length()
        token = self.bytes[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        merged, none, base = self.merges, int(NONE), self.base

        def leaf(at: int) -> int:
            to = after[at]
            rank = merged.get(token[at] * base + token[to]) if to < len(word) else None
            return none if rank is None else rank * width + at

        tree = [none] * width + [leaf(i) for i in range(len(word))] + [none] * (width - len(word))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            token[at], token[gone], after[at] = rank, -1, after[gone]
            if after[at] < len(word):
                before[after[at]] = at
            for place in (gone, at, before[at]):
                if place >= 0:
                    tree[node := width + place] = none if place == gone else leaf(place)
                    while node > 1:
                        node >>= 1
                        tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return np.array([x for x in token if x >= 0], np.uint32).tobytes()

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each pre-token, as the bytes of uint32."""
        words, widths = [word.encode() for word in words], {}
        known: dict[bytes, bytes] = {}
        for word in words:
            if (whole := self.rank.get(word)) is not None:
                known[word] = whole.to_bytes(4, sys.byteorder)
            elif len(word) > 512:
                known[word] = self._merge_long(word)
            else:
                widths.setdefault(1 << (len(word) - 1).bit_length(), []).append(word)
        for width, own in widths.items():
            step = max(1, (1 << 18) // width)
            for at in range(0, len(own), step):
                known.update(zip(own[at : at + step], self._merge_all(own[at : at + step], width)))
        return [known[word] for word in words]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.token.__getitem__, ids.tolist()))


_loaded: dict[tuple[str, str], ByteBpe] = {}


def load(path: str, split: str = SPLIT) -> ByteBpe:
    """The tokenizer in a rank file on this machine, read once in each process."""
    if (path, split) not in _loaded:
        with open(path) as lines:
            _loaded[path, split] = ByteBpe(list(lines), split)
    return _loaded[path, split]


def encode_texts(
    docs: DataFrame, ranks: str, split: str = SPLIT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, ids (array of int) and decoded (the bytes of those ids).

    ``ranks`` is the path of the rank file, which every machine holds. Null and empty
    texts have no ids. Other columns are ignored; rows that repeat are each encoded.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = StructType([rows.schema["doc_id"], *StructType.fromDDL("ids array<int>, decoded binary")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks, split)
        for part, texts in text_slices(batches, "text"):
            ids = bpe.cache.ids([text.decode() for text in texts])
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32))
            decoded = pa.array([bpe.decode(x) for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([part["doc_id"], lists, decoded], schema.names)

    return rows.mapInArrow(run, schema)
