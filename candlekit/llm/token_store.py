"""Token ids on disk in directly addressable codes.

An id is cut into chunks of eight bits, lowest first. Level k holds the k-th chunks of
all ids that have one, and a bitmap beside it marks the ids that go on. A rank directory
counts the marks before every 512th, so the place of an id's next chunk is known from its
place on this level, and any id is read without decoding those around it.

A stored table has one row per segment: whole documents in ascending id order.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .pieces import PieceCache, cut_ids
from .rows import text_slices

STEP = 512
#: Ids after which a segment ends, with the document that reaches it.
SEGMENT = 1 << 18
LEVEL = "struct<chunks:binary,more:binary,before:binary>"
LEVELS = pa.list_(pa.struct([(name, pa.binary()) for name in ("chunks", "more", "before")]))


class AddressableCodes:
    """An array of unsigned integers as levels of (chunks, bitmap, rank directory)."""

    def __init__(self, levels: list[tuple[bytes, bytes, bytes]]) -> None:
        self.levels = [
            (np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8), np.frombuffer(c, "<u4")) for a, b, c in levels
        ]

    @staticmethod
    def encode(values: np.ndarray) -> list[tuple[bytes, bytes, bytes]]:
        """The levels of ``values``; there is one at least."""
        levels = []
        while len(values) or not levels:
            more = values > 255
            bits = np.packbits(more, bitorder="little")
            counts = np.add.reduceat(more, np.arange(0, len(more), STEP), dtype="<u4") if len(more) else np.zeros(0, "<u4")
            before = np.cumsum(np.append(0, counts[:-1]), dtype="<u4")
            levels.append(((values & 255).astype(np.uint8).tobytes(), bits.tobytes(), before.tobytes()))
            values = values[more] >> 8
        return levels

    def at(self, place: int) -> int:
        """The value at ``place``, from one chunk on each of its levels."""
        value = 0
        for shift, (chunks, more, before) in enumerate(self.levels):
            value |= int(chunks[place]) << (8 * shift)
            if not more[place >> 3] >> (place & 7) & 1:
                return value
            start = place // STEP * STEP
            marks = np.unpackbits(more[start >> 3 : (place >> 3) + 1], bitorder="little")
            place = int(before[place // STEP]) + int(marks[: place - start].sum())
        return value

    def all(self) -> np.ndarray:
        """Every value in order, as uint32."""
        value = np.zeros(0, np.uint32)
        for chunks, more, _ in reversed(self.levels):
            higher, value = value, chunks.astype(np.uint32)
            value[np.unpackbits(more, count=len(chunks), bitorder="little").view(bool)] |= higher << np.uint32(8)
        return value


class FileTokenizer:
    """A tokenizer file's encoder that works on many short words in one go."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Nothing but the merges changes a word, unless the file normalizes texts or adds words of its own.
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.direct = self.tokenizer.normalizer is None and all(token.special for token in added)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)  # ids of tokens that begin with a space
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each pre-token, as the bytes of uint32. Printable ASCII needs no more than the
        file's merges. Other words that begin with a space are encoded side by side: only their
        spaces begin a token with one."""
        merge = self.tokenizer.model.tokenize
        plain = [word for word in words if self.direct and word.isascii() and word.isprintable()]
        known = {word: array("I", [x.id for x in merge(word.replace(" ", "\u0120"))]).tobytes() for word in plain}
        rest = [word for word in words if word not in known]
        spaced = [word for word in rest if word[0] == " " and not word.isspace()]
        others = [word for word in rest if word[0] != " " or word.isspace()]
        joined = ["".join(spaced[at : at + 500]) for at in range(0, len(spaced), 500)]
        found = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(joined + others, add_special_tokens=False)]
        cut = [own for ids in found[: len(joined)] for own in cut_ids(ids, np.flatnonzero(self.spaced[ids]))]
        known |= dict(zip(spaced, cut)) | dict(zip(others, (ids.tobytes() for ids in found[len(joined) :])))
        return [known[word] for word in words]


_caches: dict[str, PieceCache] = {}


def _cache(path: str) -> PieceCache:
    """A cache over the tokenizer file ``path`` of this machine, kept by each process."""
    if path not in _caches:
        _caches[path] = PieceCache(FileTokenizer(path).encode)
    return _caches[path]


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text and write its ids, then ``end_id``, to a new table at ``path``.

    Documents lie in ascending id order, null ids first; texts order equal ids. A null or
    empty text is stored as the end id alone. ``tokenizer`` is the path of a tokenizer
    file that every machine holds.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"part int, inside long, n_tokens long, doc_ids array<{kind}>, lengths array<int>, levels array<{LEVEL}>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, part = _cache(tokenizer), TaskContext.get().partitionId()
        names, ids, lengths, inside, size = [], [], [], 0, 0
        end = np.array([end_id], np.uint32)

        def row() -> pa.RecordBatch:
            levels = [dict(zip(("chunks", "more", "before"), x)) for x in AddressableCodes.encode(np.concatenate(ids))]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(names[0].type), pa.list_(pa.int32()), LEVELS]
            doc_ids = [x for name in names for x in name.to_pylist()]
            values = [part, inside, size, doc_ids, lengths, levels]
            columns = ["part", "inside", "n_tokens", "doc_ids", "lengths", "levels"]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], columns)

        for slice_, texts in text_slices(batches, "text", 1024, 4 << 20):
            at = 0
            for i, own in enumerate(cache.ids([text.decode() for text in texts]), 1):
                ids += [own, end]
                lengths.append(len(own) + 1)
                size += len(own) + 1
                if size >= SEGMENT or i == len(texts):
                    names.append(slice_["doc_id"][at:i])
                    at = i
                if size >= SEGMENT:
                    yield row()
                    names, ids, lengths, inside, size = [], [], [], inside + size, 0
        if ids:
            yield row()

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids_crc32, ids.

    ``start`` counts the ids of all documents before it. ``ids_crc32`` is the checksum of
    the ids as little-endian 32-bit integers. ``ids`` is left out unless ``with_ids``.
    """
    stored = spark.read.parquet(path)
    # A segment knows its place in its part; one row for each written part gives the rest.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    start = (F.col("before") + F.col("inside")).alias("start")
    placed = stored.join(F.broadcast(parts), "part").select(start, "doc_ids", "lengths", "levels")
    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, doc_ids, lengths, levels = (column[i] for column in batch.columns)
                ids = AddressableCodes([tuple(x.values()) for x in levels.as_py()]).all()
                ends = np.cumsum([0, *lengths.as_py()], dtype=np.int64)
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(ends, ends[1:])]
                columns = {
                    "doc_id": doc_ids.values,
                    "start": pa.array(start.as_py() + ends[:-1]),
                    "n_tokens": pa.array(np.diff(ends)),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(ends.astype(np.int32), ids.astype(np.int32))
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {kind}, start long, n_tokens long, ids_crc32 long"
    return placed.mapInArrow(run, f"{schema}, ids array<int>" if with_ids else schema)
