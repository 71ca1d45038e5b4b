"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton holds every run of words that occurs in an item. A document's words walk
through it one by one, which gives at each word the longest run that ends there and also
occurs in some item. A run as long as a window marks its words as hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .rows import WORD_BYTES, numbered, text_slices, without

#: A word with what lies before it, or what follows the last word.
PIECE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*+[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++|(?s:.++)$"

#: Item words in one automaton, about 400 MB in each Python worker. More items are split
#: over several automata, each with its own pass over the documents.
WORDS_PER_AUTOMATON = 500_000


class ItemAutomaton:
    """Suffix automaton over the words of all items.

    ``window`` consecutive words of an item form a window; a shorter item is one window.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = 13) -> None:
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(name, [self.words.setdefault(w, len(self.words)) for w in words]) for name, words in items if words]
        for _, ids in coded:
            last = 0
            for word in ids:
                last = self._extend(last, word)
        #: Items by the state and length of each of their windows.
        self.windows: dict[int, dict[int, set[str]]] = {}
        for name, ids in coded:
            size = min(window, len(ids))
            for end, state, matched in self._walk(ids):
                if matched >= size and end >= size - 1:
                    self.windows.setdefault(self._at(state, size), {}).setdefault(size, set()).add(name)
        self.shortest = min((min(window, len(ids)) for _, ids in coded), default=0)
        #: The nearest state with windows among a state and its suffixes.
        self.near = [-1] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            self.near[state] = state if state in self.windows else self.near[self.link[state]] if state else -1

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            to = self.next[last][word]
            return to if self.length[to] == self.length[last] + 1 else self._split(last, word, to)
        new = self._state({}, self.length[last] + 1, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            to = self.next[at][word]
            self.link[new] = to if self.length[to] == self.length[at] + 1 else self._split(at, word, to)
        return new

    def _state(self, edges: dict[int, int], length: int, link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: int, to: int) -> int:
        """Give the runs that end at ``at`` + ``word`` a state of their own, apart from ``to``."""
        own = self._state(dict(self.next[to]), self.length[at] + 1, self.link[to])
        self.link[to] = own
        while at >= 0 and self.next[at].get(word) == to:
            self.next[at][word] = own
            at = self.link[at]
        return own

    def _at(self, state: int, size: int) -> int:
        """The state that holds the last ``size`` words of a run ending in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _walk(self, ids: list[int]) -> Iterator[tuple[int, int, int]]:
        """(position, state, longest matching length) after each word."""
        state = matched = 0
        for i, word in enumerate(ids):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            yield i, state, matched

    def match(self, words: list[bytes]) -> tuple[set[int], set[str]]:
        """Positions of hit words, and the items with an occurring window."""
        hit: set[int] = set()
        items: set[str] = set()
        if not self.shortest or len(words) < self.shortest:
            return hit, items
        ids = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        # A window lies between two words that no item has; shorter gaps are passed over.
        out = np.flatnonzero(np.concatenate([[True], ids < 0, [True]])) - 1
        for gap in np.flatnonzero(np.diff(out) > self.shortest):
            start = int(out[gap]) + 1
            for i, state, matched in self._walk(ids[start : out[gap + 1]].tolist()):
                if matched < self.shortest:
                    continue
                state = self.near[state]
                while state > 0:
                    for size, names in self.windows[state].items():
                        if size <= matched:
                            hit.update(range(start + i - size + 1, start + i + 1))
                            items |= names
                    state = self.near[self.link[state]]
        return hit, items


def _automata(items: DataFrame, id_col: str, text_col: str, window: int) -> list:
    """Broadcast automata of at most WORDS_PER_AUTOMATON words each, or of one longer item.

    Items arrive one partition at a time, and each automaton leaves before the next begins.
    """
    texts = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col).cast("string"))
    context, automata, group, size = items.sparkSession.sparkContext, [], [], 0
    for name, text in texts.toLocalIterator():
        words = (text or "").encode().translate(WORD_BYTES).split()
        if size + len(words) > WORDS_PER_AUTOMATON and group:
            automata.append(context.broadcast(ItemAutomaton(group, window)))
            group, size = [], 0
        group.append((name, words))
        size += len(words)
    return [*automata, context.broadcast(ItemAutomaton(group, window))]


def _passages(rows: DataFrame, automaton) -> DataFrame:
    """``rows`` (row, doc_id, text) with n_words, the positions of hit words, and items."""
    schema = StructType([*rows.drop("text").schema, *StructType.fromDDL("n_words long, hits array<int>, items array<string>")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            words = [text.translate(WORD_BYTES).split() for text in texts]
            found = [automaton.value.match(x) for x in words]
            yield pa.RecordBatch.from_arrays(
                [
                    *(part[name] for name in schema.names[:2]),
                    pa.array([len(x) for x in words], pa.int64()),
                    pa.array([sorted(hits) for hits, _ in found], pa.list_(pa.int32())),
                    pa.array([sorted(items) for _, items in found], pa.list_(pa.string())),
                ],
                schema.names,
            )

    return rows.mapInArrow(run, schema)


def _matches(rows: DataFrame, items: DataFrame, window: int, item_id: str, item_text: str) -> DataFrame:
    found = [_passages(rows, automaton) for automaton in _automata(items, item_id, item_text, window)]
    if len(found) == 1:
        return found[0]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    joined = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(x)))).alias(x) for x in ("hits", "items")]
    return every.groupBy("row", "doc_id").agg(F.max("n_words").alias("n_words"), *joined)


def _spans(hits: Column) -> Column:
    """The runs of consecutive positions in ``hits``, as (start, end), end exclusive."""
    starts = F.filter(hits, lambda word, i: ~F.get(hits, i - 1).eqNullSafe(word - 1))
    stops = F.filter(hits, lambda word, i: ~F.get(hits, i + 1).eqNullSafe(word + 1))
    return F.zip_with(starts, stops, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end")))


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    limit: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, spans.

    A word inside any occurrence of a window is hit. A document is contaminated if at
    least one in ``limit`` of its words is. ``items_sha256`` is the digest of the sorted
    ids of the items found, comma-joined; ``spans`` are the hit runs as word positions,
    end exclusive. Null and empty texts have no words, in documents and items alike; items
    that repeat count once for each id. Without items nothing is hit.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    )
    found = _matches(rows, items, window, item_id, item_text)
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (limit * n_hit >= F.col("n_words"))).alias("contaminated"),
        _spans(F.col("hits")).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    limit: int = 20,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``docs`` without the contaminated ones, as ``benchmark_matches`` judges them."""
    automata = _automata(items, item_id, item_text, window)
    schema = docs.schema
    if len(automata) == 1:
        at, automaton = docs.columns.index(text_col), automata[0]

        def clean(hits: int, words: int) -> bool:
            return not hits or limit * hits < words

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, texts in text_slices(batches, at):
                words = [text.translate(WORD_BYTES).split() for text in texts]
                yield part.filter(pa.array([clean(len(automaton.value.match(x)[0]), len(x)) for x in words], pa.bool_()))

        return docs.mapInArrow(run, schema)
    rows, found = _judged(docs, items, window, text_col, item_id, item_text)
    bad = found.filter((F.size("hits") > 0) & (limit * F.size("hits") >= F.col("n_words")))
    return without(rows, bad)


def _judged(
    docs: DataFrame, items: DataFrame, window: int, text_col: str, item_id: str, item_text: str
) -> tuple[DataFrame, DataFrame]:
    """The ``numbered`` documents, and for each row its n_words and hits."""
    rows = numbered(docs, "decontamination-rows")
    texts = rows.select("row", F.lit(0).alias("doc_id"), F.col("doc")[text_col].alias("text"))
    return rows, _matches(texts, items, window, item_id, item_text)


def remove_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    limit: int = 20,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``docs`` without the contaminated ones, and with every other hit run of words cut out.

    Each word goes with the white space and signs before it. Texts without a hit, null and
    empty ones stay as they are.
    """
    rows, found = _judged(docs, items, window, text_col, item_id, item_text)
    hit = found.filter(F.size("hits") > 0).select("row", "n_words", "hits")
    joined = rows.join(hit, "row", "left").filter(F.isnull("hits") | (limit * F.size("hits") < F.col("n_words")))
    text, spans = F.col("doc")[text_col], _spans(F.col("hits"))
    pieces = F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))
    # What stays lies between the end of one run and the start of the next.
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda span: span["end"]))
    ends = F.concat(F.transform(spans, lambda span: span["start"]), F.array(F.size(pieces)))
    kept = F.zip_with(starts, ends, lambda a, b: F.array_join(F.slice(pieces, a + 1, b - a), ""))
    cut = F.when(F.isnull("hits"), text).otherwise(F.array_join(kept, ""))
    return joined.select(*[cut.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns])
