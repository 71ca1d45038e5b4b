"""Language identification with bit-sliced n-gram filters.

One Bloom filter serves all languages: each of its slots is a bitmask with one bit for
each language. The masks of an n-gram's slots, and-ed, name every language that has the
n-gram. A text's language is the one with most of its n-grams, after the share that the
filter would give by chance is taken out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .rows import text_slices

#: Training documents for each language, about, and n-grams kept for each.
SAMPLE, GRAMS = 4000, 40_000
UNKNOWN = "und"
#: Letters stay; digits and ASCII signs become spaces. Texts are in lower case by then.
LETTER_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
ODD = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)  # multipliers, one for each slot


def _words(text: bytes) -> bytes:
    """The text's words in lower case between single spaces."""
    return b" " + b" ".join(text.decode().lower().encode().translate(LETTER_BYTES).split()) + b"  "


def grams(text: bytes) -> np.ndarray:
    """Every run of four bytes, as uint32."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    return b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16) | b[3:] << np.uint32(24)


class LanguageFilters:
    """Bit-sliced Bloom filters over (n-gram, language) pairs, with a set of masks for each 64 languages."""

    def __init__(self, languages: list[str], pairs: list[tuple[int, int]]) -> None:
        self.languages = languages
        kind = next((t for t in (np.uint8, np.uint16, np.uint32) if len(languages) <= np.iinfo(t).bits), np.uint64)
        size = max(10, (8 * len(pairs)).bit_length())
        self.shift, self.masks = np.uint32(32 - size), np.zeros((-(-len(languages) // 64) or 1, 1 << size), kind)
        gram, language = np.array(pairs, np.int64).reshape(-1, 2).T
        bit = (np.uint64(1) << (language % 64).astype(np.uint64)).astype(kind)
        for slots in self._slots(gram.astype(np.uint32)):
            np.bitwise_or.at(self.masks, (language // 64, slots), bit)
        full = [np.count_nonzero(self._has(self.masks[i // 64], i)) / (1 << size) for i in range(len(languages))]
        self.chance = np.array(full) ** len(ODD)

    @staticmethod
    def _has(masks: np.ndarray, language: int) -> np.ndarray:
        """Whether each of its 64 languages' ``masks`` has a language, as 0 or 1."""
        return masks >> masks.dtype.type(language % 64) & masks.dtype.type(1)

    def _slots(self, gram: np.ndarray) -> list[np.ndarray]:
        mixed = gram ^ gram >> np.uint32(15)
        return [mixed * odd >> self.shift for odd in ODD]

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """[text, language]: the share of the text's n-grams that the language has."""
        texts = [_words(text) for text in texts]
        ends = np.cumsum([0, *map(len, texts)])
        slots = self._slots(grams(b"".join(texts) + b"   "))
        found = [np.bitwise_and.reduce([masks[at] for at in slots]) for masks in self.masks]
        counts = [np.add.reduceat(self._has(found[i // 64], i), ends[:-1], dtype=np.int64) for i in range(len(self.languages))]
        shares = np.stack(counts, axis=1) / np.diff(ends)[:, None]
        return np.clip((shares - self.chance) / (1 - self.chance), 0, 1)


def _counts(rows: DataFrame) -> DataFrame:
    """(lang, gram, n) over ``rows`` (lang, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text", 1024):
            langs = np.array(part["lang"].to_pylist())
            for lang in np.unique(langs).tolist():
                text = b"".join(_words(texts[i]) for i in np.flatnonzero(langs == lang))
                gram, n = np.unique(grams(text), return_counts=True)
                columns = [pa.array([lang] * len(gram), pa.string()), pa.array(gram.astype(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    return rows.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_languages(docs: DataFrame, sample: int = SAMPLE, most: int = GRAMS) -> LanguageFilters:
    """Learn from ``docs`` (doc_id, text, lang); rows without a language or text are left out.

    About ``sample`` documents of each language are read, chosen by a hash of the id. A
    language has an n-gram if its share there is at least half of that in any other
    language; its ``most`` frequent ones enter the filter.
    """
    known = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {lang: n for lang, n in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters([], [])
    languages = sorted(sizes, key=lambda lang: (-sizes[lang], lang))  # ties go to the most frequent one
    odds = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample / sizes[lang]))])
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < odds[F.col("lang")] * (1 << 20)
    counts = _counts(known.filter(chosen).select("lang", "text"))
    share = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
    best = F.max("share").over(Window.partitionBy("gram"))
    typical = share.withColumn("best", best).filter("n > 1 AND 2 * share >= best")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    kept = typical.withColumn("place", place).filter(F.col("place") <= most)
    number = {lang: i for i, lang in enumerate(languages)}
    return LanguageFilters(languages, [(gram, number[lang]) for lang, gram in kept.select("lang", "gram").collect()])


def predict_language(
    docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, lang_pred, score.

    ``score`` is the language's part of all languages' shares. A text that is null or has
    no letter is ``und`` with score 0, and so is every text if no language was learned. If
    no n-gram is known, the most frequent language is named with score 0. Rows that repeat
    are judged alike; an empty table gives no rows, and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = StructType([rows.schema["doc_id"], *StructType.fromDDL("lang_pred string, score double")])
    shared, letter = rows.sparkSession.sparkContext.broadcast(filters), regex.compile(r"\p{L}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for part, texts in text_slices(batches, "text"):
            known = np.array([letter.search(text.decode()) is not None for text in texts]) & (len(names) > 1)
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if known.any():
                shares = shared.value.shares(texts)
                best = np.where(known, shares.argmax(axis=1), best)
                score = np.where(known, shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-9), 0)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(names[best], pa.string()), pa.array(score)], schema.names)

    return rows.mapInArrow(run, schema)


def fold(id_col: str, folds: int) -> Column:
    """The id's fold: the CRC-32 of its text modulo ``folds``; a null id counts as empty."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds
