"""Toxicity from a bidirectional gated recurrent network with attention pooling.

The network reads windows of words. Each word enters with a vector of its own, if it was
frequent in training, and with the mean vector of its character trigrams. Windows overlap
by half and cover the whole text; the highest window score is the document's. Everything
is numpy: training on the driver over a bounded sample, scoring inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .rows import WORD_BYTES, text_slices

WINDOW, STRIDE = 32, 16
#: Labelled documents in the training sample, about.
SAMPLE = 3000
HIDDEN, WORD_SIZE, CHAR_SIZE, CHAR_SLOTS = 8, 8, 8, 1 << 13
PAD = 0  # column of the inputs that stands for no word
#: Bytes of text that are looked at together, about.
PART = 1 << 20


class Words:
    """The words of many texts as arrays: a 64-bit hash for each, and its place in one buffer."""

    _powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __init__(self, texts: list[bytes]) -> None:
        data = np.frombuffer(b" " + b" ".join(texts).translate(WORD_BYTES) + b" ", np.uint8)
        inside = data != 32
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.data, self.start, end = data, edges[::2], edges[1::2]
        self.length = end - self.start
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        self.sizes = np.diff(np.searchsorted(self.start, ends), prepend=0)  # words of each text
        # A word's hash is a polynomial of its bytes, from running sums over so many words.
        self.hash = np.empty(len(self.start), np.uint64)
        for at in range(0, len(self.start), 1 << 16):
            first, last = self.start[at : at + (1 << 16)], end[at : at + (1 << 16)]
            before = first[0] - 1
            power, inverse = self._power(last[-1] - before)
            total = np.cumsum(data[before : last[-1]] * power, dtype=np.uint64)
            self.hash[at : at + (1 << 16)] = (total[last - 1 - before] - total[first - 1 - before]) * inverse[first - before]

    @classmethod
    def _power(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Powers of an odd number and of its inverse modulo 2^64."""
        if len(cls._powers[0]) < size:
            base = 0x9E3779B97F4A7C15
            both = (base, pow(base, -1, 1 << 64))
            cls._powers = tuple(np.cumprod(np.append(np.uint64(1), np.full(2 * size, x, np.uint64))) for x in both)
        return cls._powers[0][:size], cls._powers[1][:size]

    def trigrams(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slots of the character trigrams of the ``chosen`` words, and where each word's begin."""
        length = self.length[chosen]
        first = np.cumsum(length) - length
        at = np.arange(length.sum()) + np.repeat(self.start[chosen] - first, length)
        mixed = self.data[at - 1] * np.uint32(961) + self.data[at] * np.uint32(31) + self.data[at + 1]
        return mixed * np.uint32(0x9E3779B1) >> np.uint32(19), first


def windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner and first word of every window over texts of ``sizes`` words; each text has one."""
    n = 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE))
    owner = np.repeat(np.arange(len(sizes)), n)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    return owner, step * STRIDE


def text_parts(text: bytes, size: int) -> Iterator[bytes]:
    """``text`` in parts of about ``size`` bytes. Their windows are just those of the whole text."""
    at = 0
    while len(text) - at > size:
        words = Words([text[at : at + size]])
        whole = (len(words.start) - 1 - WINDOW) // STRIDE + 1  # windows without the last word, which may be cut
        if whole < 1:
            size *= 2
            continue
        last = (whole - 1) * STRIDE + WINDOW - 1
        yield text[at : at + int(words.start[last] + words.length[last]) - 1]
        at += int(words.start[whole * STRIDE]) - 1
    yield text[at:]


def grouped_parts(texts: list[bytes], size: int | None = None) -> Iterator[tuple[np.ndarray, Words]]:
    """The words of all texts, about ``size`` bytes at a time, and the text that each part belongs to."""
    size, owners, parts, held = size or PART, [], [], 0
    for i, text in enumerate(texts):
        for part in text_parts(text, size):
            if parts and held + len(part) > size:
                yield np.array(owners), Words(parts)
                owners, parts, held = [], [], 0
            owners.append(i)
            parts.append(part)
            held += len(part)
    if parts:
        yield np.array(owners), Words(parts)


def window_index(words: Words, column: np.ndarray, owner: np.ndarray, start: np.ndarray) -> np.ndarray:
    """[WINDOW, window]: the ``column`` of each word of each window, PAD beyond a text's end."""
    place = start + np.arange(WINDOW)[:, None]
    at = np.minimum(place + (np.cumsum(words.sizes) - words.sizes)[owner], len(column))
    return np.where(place < words.sizes[owner], np.append(column, PAD)[at], PAD)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class WindowNet:
    """The network's parameters, its score of windows, and its gradient.

    Arrays hold one column for each word or window.
    """

    def __init__(self, hashes: np.ndarray, odds: np.ndarray, seed: int = 0) -> None:
        """``hashes`` are the frequent words in order; ``odds`` are their first weights."""
        random = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (random.standard_normal(shape) * scale).astype(np.float32)

        self.hashes, size = hashes, WORD_SIZE + CHAR_SIZE
        self.p = {
            "word": normal(len(hashes) + 1, WORD_SIZE, scale=0.1),  # the last row: any other word
            "char": normal(CHAR_SLOTS, CHAR_SIZE, scale=0.1),
            "in": normal(2, 3 * HIDDEN, size, scale=size**-0.5),
            "bias": np.zeros((2, 3 * HIDDEN, 1), np.float32),
            "own": normal(2, 3 * HIDDEN, HIDDEN, scale=HIDDEN**-0.5),
            "look": normal(2 * HIDDEN, scale=0.1),
            "out": normal(2 * HIDDEN, scale=0.3),
            "base": np.full(1, -1, np.float32),
        }
        self.p["word"][:-1, 0], self.p["word"][-1] = odds, 0

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each word's own vector."""
        at = np.searchsorted(self.hashes, hashes)
        known = np.append(self.hashes, np.uint64(0))[at] == hashes
        return np.where(known & (at < len(self.hashes)), at, len(self.hashes))

    def vectors(self, words: Words, chosen: np.ndarray) -> np.ndarray:
        """[word, WORD_SIZE + CHAR_SIZE]: the word's vector beside its mean trigram vector."""
        slots, first = words.trigrams(chosen)
        mean = np.add.reduceat(self.p["char"][slots], first, axis=0) / words.length[chosen][:, None]
        return np.concatenate([self.p["word"][self.number(words.hash[chosen])], mean], axis=1).astype(np.float32)

    def inputs(self, vectors: np.ndarray) -> np.ndarray:
        """[2, gates, 1 + word]: each word's part of the gates; column PAD keeps the state."""
        pad = np.zeros((2, 3 * HIDDEN, 1), np.float32)
        pad[:, :HIDDEN] = 30
        return np.concatenate([pad, self.p["in"] @ vectors.T + self.p["bias"]], axis=2)

    def forward(self, inputs: np.ndarray, index: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """The logit of each window of ``index`` [WINDOW, window], and what ``gradient`` needs."""
        n, steps = index.shape[1], []
        states = np.empty((WINDOW, 2 * HIDDEN, n), np.float32)
        for way in (0, 1):
            state = np.zeros((HIDDEN, n), np.float32)
            for t in range(WINDOW) if not way else reversed(range(WINDOW)):
                given, own = inputs[way].take(index[t], axis=1), self.p["own"][way] @ state
                gates = _sigmoid(given[: 2 * HIDDEN] + own[: 2 * HIDDEN])
                hold, reset = gates[:HIDDEN], gates[HIDDEN:]
                new = np.tanh(given[2 * HIDDEN :] + reset * own[2 * HIDDEN :])
                if keep:
                    steps.append((way, t, state, hold, reset, new, own[2 * HIDDEN :]))
                state = new + hold * (state - new)
                states[t, way * HIDDEN : (way + 1) * HIDDEN] = state
        look = np.where(index == PAD, np.float32(-30), self.p["look"] @ states)
        weight = np.exp(look - look.max(axis=0))
        weight /= weight.sum(axis=0)
        value = self.p["out"] @ states
        return (weight * value).sum(axis=0) + self.p["base"], [states, weight, value, steps]

    def gradient(self, index: np.ndarray, kept: list, error: np.ndarray, size: int) -> tuple[dict, np.ndarray]:
        """Gradients of the parameters behind the gates, and of the ``size`` columns of inputs."""
        states, weight, value, steps = kept
        d_value = weight * error
        d_look = d_value * (value - (weight * value).sum(axis=0))
        g = {
            "own": np.zeros_like(self.p["own"]),
            "out": np.einsum("tn,thn->h", d_value, states),
            "look": np.einsum("tn,thn->h", d_look, states),
            "base": error.sum(keepdims=True),
        }
        d_states = d_value[:, None] * self.p["out"][:, None] + d_look[:, None] * self.p["look"][:, None]
        d_inputs = np.zeros((2, size, 3 * HIDDEN), np.float32)
        back, last = None, None
        for way, t, state, hold, reset, new, own in reversed(steps):
            if way != last:
                back, last = np.zeros_like(state), way
            back = back + d_states[t, way * HIDDEN : (way + 1) * HIDDEN]
            d_new = back * (1 - hold) * (1 - new * new)
            d_hold = back * (state - new) * hold * (1 - hold)
            d_reset = d_new * own * reset * (1 - reset)
            d_own = np.concatenate([d_hold, d_reset, d_new * reset])
            np.add.at(d_inputs[way], index[t], np.concatenate([d_hold, d_reset, d_new]).T)
            g["own"][way] += d_own @ state.T
            back = back * hold + self.p["own"][way].T @ d_own
        d_inputs[:, PAD] = 0
        return g, d_inputs


class ToxicityModel:
    """Scores texts with a trained ``WindowNet``; keeps the inputs of words seen before."""

    def __init__(self, net: WindowNet, most: int = 200_000) -> None:
        self.net, self.most = net, most
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.row = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # in hash order
        self.used, self.inputs = 1, self.net.inputs(np.zeros((0, WORD_SIZE + CHAR_SIZE), np.float32)).reshape(1, -1)

    def _columns(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The inputs of the distinct ``words``, and the column of each word in them."""
        if self.used > self.most:  # bounds memory; dropped words are worked out again
            self._forget()
        hashes, example, column = np.unique(words.hash, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        new = (np.append(self.hashes, np.uint64(0))[at] != hashes) | (at == len(self.hashes))
        if n := np.count_nonzero(new):
            added = self.net.inputs(self.net.vectors(words, example[new]))[:, :, 1:]
            if self.used + n > len(self.inputs):
                self.inputs = np.concatenate([self.inputs[: self.used], np.empty((self.used + 2 * n, 6 * HIDDEN), np.float32)])
            self.inputs[self.used : self.used + n] = added.reshape(6 * HIDDEN, n).T
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.row = np.insert(self.row, at[new], np.arange(self.used, self.used + n))
            self.used += n
            at = np.searchsorted(self.hashes, hashes)
        own = self.inputs.take(np.append(PAD, self.row[at]), axis=0)
        return np.ascontiguousarray(own.T).reshape(2, 3 * HIDDEN, -1), column + 1

    def window_logits(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Owner, first word and logit of every window."""
        inputs, column = self._columns(words)
        owner, start = windows(words.sizes)
        logits = np.empty(len(owner), np.float32)
        for at in range(0, len(owner), 1024):
            some = slice(at, at + 1024)
            logits[some] = self.net.forward(inputs, window_index(words, column, owner[some], start[some]))[0]
        return owner, start, logits

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The highest window probability of each text."""
        high = np.full(len(texts), -np.inf)
        for owners, words in grouped_parts(texts):
            whose, _, logits = self.window_logits(words)
            np.maximum.at(high, owners[whose], logits)
        return _sigmoid(high)


def _top_windows(texts: list[bytes], score: Callable[[Words], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[bytes]:
    """Each text's window with the highest ``score`` (owner, first word and value of every window)."""
    best, found = np.full(len(texts), -np.inf), [b""] * len(texts)
    for owners, words in grouped_parts(texts):
        owner, start, high = score(words)
        order = np.lexsort((-high, owner))
        for at in order[np.searchsorted(owner[order], np.arange(len(owners)))].tolist():
            part, text = owner[at], owners[owner[at]]
            if high[at] > best[text] and words.sizes[part]:
                before = words.sizes[:part].sum()
                first, last = before + start[at], before + min(start[at] + WINDOW, words.sizes[part]) - 1
                best[text], found[text] = high[at], words.data[words.start[first] : words.start[last] + words.length[last]].tobytes()
    return found


def train(texts: list[bytes], labels: list[int], epochs: int = 5, seed: int = 0) -> ToxicityModel:
    """Fit the network so that a text's highest window tells its label.

    Each epoch finds every text's highest window with the network as it is, and learns
    from those windows alone.
    """
    label = np.array(labels, float)
    own: list[list[np.ndarray]] = [[np.zeros(0, np.uint64)] for _ in texts]
    for owners, words in grouped_parts(texts):
        for i, part in zip(owners, np.split(words.hash, np.cumsum(words.sizes)[:-1])):
            own[i].append(np.unique(part))
    each = [np.unique(np.concatenate(parts)) for parts in own]  # a word counts once in a text
    hashes, column = np.unique(np.concatenate([np.zeros(0, np.uint64), *each]), return_inverse=True)
    marks = np.repeat(label, [len(x) for x in each])
    sides = [np.bincount(column[marks == y], minlength=len(hashes)) for y in (0, 1)]
    odds = np.log((sides[1] + 0.5) / max(1, label.sum())) - np.log((sides[0] + 0.5) / max(1, (1 - label).sum()))
    often = sides[0] + sides[1] > 3
    net = WindowNet(hashes[often], np.clip(odds[often], -3, 3) / 2, seed)
    telling = np.append(0, np.where(often, np.maximum(odds, 0), 0))

    def told(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        owner, start = windows(words.sizes)
        return owner, start, telling[window_index(words, np.searchsorted(hashes, words.hash) + 1, owner, start)].sum(axis=0)

    random, moments, step = np.random.default_rng(seed), {}, 0
    for epoch in range(epochs):
        # At first, the window with the most telling words.
        words = Words(_top_windows(texts, ToxicityModel(net).window_logits if epoch else told))
        _, example, column = np.unique(words.hash, return_index=True, return_inverse=True)
        picked = window_index(words, column + 1, np.arange(len(texts)), np.zeros(len(texts), np.int64))
        for chosen in np.array_split(random.permutation(len(texts)), max(1, len(texts) // 64)):
            seen, index = np.unique(np.append(PAD, picked[:, chosen]), return_inverse=True)
            index = index[1:].reshape(WINDOW, -1)
            if len(seen) == 1:
                continue
            which = example[seen[1:] - 1]
            vectors = net.vectors(words, which)
            logits, kept = net.forward(net.inputs(vectors), index, keep=True)
            error = ((_sigmoid(logits) - label[chosen]) / len(chosen)).astype(np.float32)
            g, d_inputs = net.gradient(index, kept, error, len(seen))
            d_inputs = d_inputs[:, 1:]
            g["in"] = d_inputs.transpose(0, 2, 1) @ vectors
            g["bias"] = d_inputs.sum(axis=1)[:, :, None]
            d_vectors = np.einsum("dng,dgv->nv", d_inputs, net.p["in"])
            g["word"], g["char"] = np.zeros_like(net.p["word"]), np.zeros_like(net.p["char"])
            np.add.at(g["word"], net.number(words.hash[which]), d_vectors[:, :WORD_SIZE])
            g["word"][-1] = 0
            length = words.length[which]
            np.add.at(g["char"], words.trigrams(which)[0], np.repeat(d_vectors[:, WORD_SIZE:] / length[:, None], length, axis=0))
            step += 1
            for name, value in g.items():  # Adam
                m, v = moments.setdefault(name, [np.zeros_like(value), np.zeros_like(value)])
                m += 0.1 * (value - m)
                v += 0.01 * (value * value - v)
                rate = 0.01 * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                net.p[name] -= (rate * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return ToxicityModel(net)


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Train on about ``sample`` rows of ``labels`` (doc_id, toxic) with their texts in ``docs``.

    Rows are chosen by a hash of the id. Null labels and ids are left out, and so are null
    texts, in training only; of repeated labels the greatest counts. Without any row, every
    text gets the same score.
    """
    known = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.filter("text IS NOT NULL").select("doc_id", "text")
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()  # bounded by the sample
    return train([row.text.encode() for row in rows], [int(row.toxic > 0) for row in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and score, from 0 to 1. 

    Null and empty texts are scored as no words. Rows that repeat are scored alike; an empty
    table gives no rows, and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = StructType([rows.schema["doc_id"], *StructType.fromDDL("score double")])
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(shared.value.scores(texts))], schema.names)

    return rows.mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` whose score is below ``limit``."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, at):
            yield part.filter(pa.array(shared.value.scores(texts) < limit))

    return docs.mapInArrow(run, docs.schema)
