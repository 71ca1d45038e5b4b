"""Exact and near-duplicates and shards against plain brute force."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from candlekit.llm import exact_dedup, jobs, shards, simhash
from candlekit.llm.components import components


def spaced(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_groups_match_a_plain_grouping(odd):
    groups = {}
    for row in odd.collect():
        groups.setdefault(spaced(row.text), []).append(row.doc_id)
    found = exact_dedup.duplicate_groups(odd).collect()
    assert len(found) == odd.count()
    by_digest = {hashlib.sha256(text.encode()).hexdigest(): ids for text, ids in groups.items()}
    for row in found:
        ids = by_digest[row.text_sha256]
        assert row.group_size == len(ids)
        assert row.keep_id == min((i for i in ids if i is not None), default=None)
    assert sum(row.kept for row in found) == len(groups)


def test_one_copy_stays_with_all_its_columns(odd, empty):
    kept = exact_dedup.drop_copies(odd)
    assert kept.columns == odd.columns
    assert kept.count() == len({spaced(row.text) for row in odd.collect()})
    assert exact_dedup.drop_copies(empty).count() == exact_dedup.duplicate_groups(empty).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_their_definition(odd):
    found = simhash.near_duplicate_groups(odd).collect()
    expected = sorted(f"{plain_fingerprint(row.text):016x}" for row in odd.collect())
    assert sorted(row.fingerprint for row in found) == expected
    assert {row.component_id for row in found if row.doc_id in (3, 4, 5)} == {3}


def test_links_connect_what_all_pairs_connect(spark):
    draw = random.Random(4)
    bits = {draw.getrandbits(64) for _ in range(40)} | {0, (1 << 64) - 1}
    for value in list(bits):  # chains of close fingerprints, and pairs just too far apart
        for _ in range(draw.randrange(6)):
            for b in draw.sample(range(64), draw.choice([1, 2, 3, 4])):
                value ^= 1 << b
            bits.add(value)
    bits = sorted(bits)
    root = {x: x for x in bits}
    for _ in bits:
        for a in bits:
            for b in bits:
                if (a ^ b).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    signed = np.array(bits, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(x,) for x in signed], "bits long"))
    found = {row.node % (1 << 64): row.component for row in components(links).collect()}
    groups = lambda of: {frozenset(x for x in bits if of(x) == of(y)) for y in bits}
    assert groups(lambda x: found.get(x, ("alone", x))) == groups(root.get)


def test_distances_of_any_radius():
    draw = np.random.default_rng(1)
    bits = draw.integers(0, 1 << 8, 150, dtype=np.uint64)
    for radius in (1, 2, 3, 5):
        rows, flags = simhash.within(simhash.planes(bits), np.zeros(150, int), bits, radius)
        near = {(int(i), j) for i, f in zip(rows, flags) for j in range(64) if int(f) >> j & 1}
        assert near == {(i, j) for i in range(150) for j in range(64) if int(bits[i] ^ bits[j]).bit_count() <= radius}


def test_near_duplicates_leave_one_row(odd, empty):
    kept = simhash.drop_near_duplicates(odd)
    groups = {row.component_id for row in simhash.near_duplicate_groups(odd).collect()}
    assert kept.columns == odd.columns and kept.count() == len(groups)
    assert simhash.drop_near_duplicates(empty).count() == simhash.near_duplicate_groups(empty).count() == 0


def test_shards_have_exact_sizes_and_gapless_slots(odd, empty):
    found = shards.uniform_shards(odd.repartition(3), 4).collect()
    slots = {}
    for row in found:
        slots.setdefault(row.shard, []).append(row.slot)
    assert sorted(map(len, slots.values())) == [3, 3, 3, 4]
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert shards.uniform_shards(empty, 4).count() == 0


@pytest.mark.parametrize("entries, size", [(16, 500_000), (1 << 20, 7)])
def test_rows_are_dealt_whole_however_many_sources_and_parts(spark, monkeypatch, entries, size):
    monkeypatch.setattr(shards, "ENTRIES", entries)
    monkeypatch.setattr(shards, "ROWS_PER_PART", size)
    found = shards.uniform_shards(spark.range(0, 1000, 1, 9), 4).collect()
    assert sorted(r.id for r in found) == list(range(1000))
    assert sorted((r.shard, r.slot) for r in found) == [(shard, slot) for shard in range(4) for slot in range(250)]
    assert all(100 < sum(r.id < 500 for r in found if r.shard == shard) < 150 for shard in range(4))


def test_digests_are_of_the_texts_in_the_shards(spark, sf_dir, monkeypatch):
    deal = shards.uniform_shards
    monkeypatch.setattr(shards, "uniform_shards", lambda rows, n: deal(rows, n).withColumn("text", F.concat("text", F.lit("!"))))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    for row in jobs.document_shards(spark, sf_dir).collect():
        text = f"{texts[row.doc_id]}!".encode() if texts[row.doc_id] is not None else b""
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))


def test_communication_matrix_follows_the_hypergeometric_law():
    draws = np.array([shards.communication_matrix([6, 4], [5, 5], seed)[0, 0] for seed in range(4000)])
    expected = {1: 5 / 210, 2: 50 / 210, 3: 100 / 210, 4: 50 / 210, 5: 5 / 210}
    assert all(abs((draws == k).mean() - p) < 0.03 for k, p in expected.items())
    large = shards.communication_matrix([10**10, 10**10], [15 * 10**9, 5 * 10**9])
    assert large.sum(axis=0).tolist() == [15 * 10**9, 5 * 10**9] and large.sum(axis=1).tolist() == [10**10] * 2
