"""Token counts of whole texts, without making the tokens.

A byte-level tokenizer merges neighbouring symbols, always the leftmost pair of the lowest
rank. With the symbols in a linked list and their pairs in a heap, each merge costs a few
heap steps, and a text has as many tokens as it had symbols, less the merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .pieces import SPLIT
from .rows import text_slices

#: Characters that tokenizer files write for themselves; other bytes are written as U+0100 and on.
PLAIN = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


def written_bytes() -> list[str]:
    """The character that stands for each byte in a byte-level tokenizer file."""
    others = [b for b in range(256) if b not in PLAIN]
    return [chr(b if b in PLAIN else 256 + others.index(b)) for b in range(256)]


class MergeCounter:
    """Counts the tokens that a byte-level BPE file gives, by its merges alone."""

    def __init__(self, path: str, most: int = 800_000) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        before, added = spec["pre_tokenizer"], spec["added_tokens"]
        if before["type"] != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"] or spec["normalizer"]:
            raise ValueError(f"{path} isn't a plain byte-level tokenizer")
        if any(token[how] for token in added for how in ("single_word", "lstrip", "rstrip")):
            raise ValueError(f"{path} has added tokens that take in what is around them")
        vocabulary = spec["model"]["vocab"]
        self.symbols = [vocabulary[char] for char in written_bytes()]
        self.size = max(vocabulary.values()) + 1
        merges = (x if isinstance(x, list) else x.split(" ") for x in spec["model"]["merges"])
        #: By pair of symbols: the merge's rank and the new symbol.
        self.merged = {vocabulary[a] * self.size + vocabulary[b]: (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)}
        names = sorted((token["content"] for token in added), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, names))) if names else None
        self.split, self.cut = regex.compile(SPLIT), re.compile(r"(?<=\S)(?= )")
        self.most, self.words, self.pieces = most, {}, {}

    def count_word(self, word: bytes) -> int:
        """Tokens of one pre-token: its bytes less the merges."""
        n, size, merged = len(word), self.size, self.merged.get
        symbol = [self.symbols[b] for b in word]
        found = [merged(a * size + b) for a, b in zip(symbol, symbol[1:])]
        heap = [pair[0] * n + at for at, pair in enumerate(found) if pair]
        if not heap:
            return n
        heapify(heap)
        after, before, merges = list(range(1, n + 1)), list(range(-1, n - 1)), 0
        while heap:
            rank, at = divmod(heappop(heap), n)
            to = after[at]
            if symbol[at] < 0 or to == n:
                continue
            pair = merged(symbol[at] * size + symbol[to])
            if pair is None or pair[0] != rank:
                continue  # the pair has changed since
            merges += 1
            symbol[at], symbol[to] = pair[1], -1
            after[at] = right = after[to]
            if right < n:
                before[right] = at
                if pair := merged(symbol[at] * size + symbol[right]):
                    heappush(heap, pair[0] * n + at)
            left = before[at]
            if left >= 0 and (pair := merged(symbol[left] * size + symbol[at])):
                heappush(heap, pair[0] * n + left)
        return n - merges

    def _count(self, text: str) -> int:
        total = 0
        for word in self.split.findall(text):
            count = self.words.get(word)
            if count is None:
                count = self.words[word] = self.count_word(word.encode())
            total += count
        return total

    def _count_new(self, piece: str) -> int | None:
        """Tokens of a space and ``piece``; None if what follows the piece matters for it."""
        return None if not piece or piece[-1].isspace() else self._count(f" {piece}")

    def count(self, text: str) -> int:
        """Tokens of a whole text; an added token's string counts as one."""
        if self.added and self.added.search(text):
            parts = self.added.split(text)
            return len(parts) - 1 + sum(self.count(part) for part in parts if part)
        if len(self.words) + len(self.pieces) > self.most:  # bounds memory; what is dropped is counted again
            self.words, self.pieces = {}, {}
        # A pre-token never goes on from another character to a space, so texts fall into
        # pieces there, and most pieces have been counted before.
        first, *pieces = text.split(" ")
        known = self.pieces
        for piece in set(pieces).difference(known):
            known[piece] = self._count_new(piece)
        counts = [known[piece] for piece in pieces]
        if None not in counts and not (pieces and first[-1:].isspace()):
            return self._count(first) + sum(counts)
        return sum(known.get(part[1:]) or self._count(part) if part[:1] == " " else self._count(part) for part in self.cut.split(text))


_counters: dict[str, MergeCounter] = {}


def counter(path: str) -> MergeCounter:
    """The counter for a tokenizer file on this machine, read once in each process."""
    if path not in _counters:
        _counters[path] = MergeCounter(path)
    return _counters[path]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens and over_limit, whether it has more than ``limit``.

    ``tokenizer`` is the path of a byte-level BPE file that every machine holds. Null texts
    are empty and have no tokens. Rows that repeat are each counted; an empty table gives
    no rows, and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = StructType([rows.schema["doc_id"], *StructType.fromDDL("n_bytes long, n_tokens long, over_limit boolean")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(tokenizer)
        for part, texts in text_slices(batches, "text"):
            counts = [tokens.count(text.decode()) for text in texts]
            columns = [pa.array(list(map(len, texts)), pa.int64()), pa.array(counts, pa.int64()), pa.array([n > limit for n in counts], pa.bool_())]
            yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], schema.names)

    return rows.mapInArrow(run, schema)
