"""URL filters from a memory-mapped array of sorted digests.

Rules are (host, path) pairs. A URL can only match a rule named by one of its host's
suffixes with one of its path's prefixes, so each URL asks for a few keys. The 64-bit
digests of all rules lie sorted in one file, which every worker maps into memory and
probes by binary search for a whole batch at once. A digest that matches is confirmed
against the rule's stored text.
"""

from __future__ import annotations

import mmap
import os
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: str, path: str) -> bytes:
    return f"{host}{path}".encode()


class DigestArray:
    """A file of sorted rule digests with the rules' texts and verdicts behind them.

    Layout, all little-endian: the number of rules n and of path lengths m; m path
    lengths; n digests; n + 1 text offsets; n verdicts, one byte each; the texts.
    """

    @staticmethod
    def write(path: str, rules: Iterable[tuple[str, str, bool]]) -> None:
        """Write rules of (host, path, blocked). Of equal rules, one that allows wins."""
        found: dict[bytes, bool] = {}
        lengths = set()
        for host, prefix, blocked in rules:
            key = _key(host, prefix)
            found[key] = blocked and found.get(key, True)
            lengths.add(len(prefix))
        order = sorted((xxhash.xxh64_intdigest(key), key) for key in found)
        texts = [key for _, key in order]
        with open(path, "wb") as out:
            out.write(np.array([len(order), len(lengths), *sorted(lengths)], "<i8").tobytes())
            out.write(np.array([digest for digest, _ in order], "<u8").tobytes())
            out.write(np.cumsum([0, *map(len, texts)], dtype="<i8").tobytes())
            out.write(bytes(found[key] for key in texts))
            out.write(b"".join(texts))

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        n, m = np.frombuffer(self.map, "<i8", 2).tolist()
        self.lengths = np.frombuffer(self.map, "<i8", m, 16).tolist()
        at = 16 + 8 * m
        self.digests = np.frombuffer(self.map, "<u8", n, at)
        self.ends = np.frombuffer(self.map, "<i8", n + 1, at + 8 * n)
        self.blocked = np.frombuffer(self.map, np.uint8, n, at + 16 * n + 8)
        self.texts = at + 17 * n + 8

    def find(self, keys: list[bytes]) -> np.ndarray:
        """Position of each key among the rules, or -1."""
        digests = np.array([xxhash.xxh64_intdigest(key) for key in keys], np.uint64)
        at = np.searchsorted(self.digests, digests)
        out = np.full(len(keys), -1)
        # Only keys whose digest is there go on to be compared by their text.
        for i in np.flatnonzero(np.append(self.digests, np.uint64(0))[at] == digests):
            rule = int(at[i])
            while rule < len(self.digests) and self.digests[rule] == digests[i]:
                a, b = self.ends[rule : rule + 2].tolist()
                if self.map[self.texts + a : self.texts + b] == keys[i]:
                    out[i] = rule
                rule += 1
        return out

    def judge(self, hosts: list[str], paths: list[str]) -> list[tuple[str | None, bool]]:
        """The longest matching rule's text and whether it blocks; (None, False) without one."""
        keys, owner = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            while host:
                for length in self.lengths:
                    if length <= len(path):
                        keys.append(_key(host, path[:length]))
                        owner.append(i)
                host = host.partition(".")[2]
        best: list[tuple[str | None, bool]] = [(None, False)] * len(hosts)
        for k in np.flatnonzero((found := self.find(keys)) >= 0):
            text = keys[k].decode()
            if best[owner[k]][0] is None or len(text) > len(best[owner[k]][0]):
                best[owner[k]] = (text, bool(self.blocked[found[k]]))
        return best


def publish(spark: SparkSession, rules: Iterable[tuple[str, str, bool]]) -> str:
    """Send the digest array to every executor, also to those that join later; returns its name."""
    folder = tempfile.mkdtemp(prefix="url-rules-")
    name = f"{os.path.basename(folder)}.bin"
    DigestArray.write(os.path.join(folder, name), rules)
    spark.sparkContext.addFile(os.path.join(folder, name))
    return name


def judge_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str, bool]],
    blocked_hosts: Iterable[str] = (),
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    ``rules`` are (host, path, blocked). A rule fits its host and all subdomains if the
    path starts with the rule's; the longest one decides. Other URLs are blocked if their
    host or a parent of it is in ``blocked_hosts``, and allowed otherwise; their ``rule`` is
    null. A null URL, or one without ``://``, has an empty host and path and is allowed. Rows
    that repeat are judged alike; an empty table gives no rows, and other columns are ignored.
    """
    spark = pages.sparkSession
    own, listed = publish(spark, rules), publish(spark, [(host, "", True) for host in blocked_hosts])
    parts = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    schema = StructType([*parts.schema, *StructType.fromDDL("rule string, verdict string")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = (DigestArray(SparkFiles.get(name)) for name in (own, listed))
        for batch in batches:
            hosts, paths = batch["host"].to_pylist(), batch["path"].to_pylist()
            ruled, other = first.judge(hosts, paths), second.judge(hosts, paths)
            blocked = [b if rule is not None else c for (rule, b), (_, c) in zip(ruled, other)]
            texts = pa.array([rule for rule, _ in ruled], pa.string())
            verdicts = pa.array(["block" if b else "allow" for b in blocked], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts, verdicts], schema.names)

    return parts.mapInArrow(run, schema)
