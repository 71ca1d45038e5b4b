"""The corpus pipeline over stored tables with odd rows, and over an empty corpus."""

from __future__ import annotations

import hashlib
import os

import pytest

import corpus_pipeline
from candlekit.llm import decontaminate, exact_dedup, simhash
from candlekit.session import new_work_dir, scratch_root


@pytest.fixture(scope="module")
def corpus(spark, sf_dir, odd):
    """Stored documents beside odd rows, a copy of a benchmark item, and the tables they need."""
    folder = new_work_dir(spark, "corpus")
    item = spark.read.parquet(f"{sf_dir}/benchmark.parquet").orderBy("item_id").first()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    more = odd.selectExpr("doc_id + 1000000 doc_id", "text", "lang", "null source", "null n_chars")
    leaked = spark.createDataFrame([(2_000_000, f"Quiz: {item.text}")], "doc_id long, text string")
    docs = docs.unionByName(more).unionByName(leaked, allowMissingColumns=True)
    docs.write.parquet(f"{folder}/documents.parquet")
    for name in ("benchmark", "labels"):
        spark.read.parquet(f"{sf_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_every_stage_takes_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    own = f"{scratch_root(spark)}/candlekit".removeprefix("file://")
    before = set(os.listdir(own))
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, corpus).collect()}
    assert len([x for x in os.listdir(own) if x not in before and x != "rdd"]) == 1  # the last result
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    assert all(row.decoded_sha256 == hashlib.sha256(texts[i].encode()).hexdigest() for i, row in found.items())
    left = docs.filter(docs.doc_id.isin([i for i in found if i is not None])).dropDuplicates().cache()
    assert 2_000_000 not in found and 0.5 * len(texts) < len(found) < len(texts)
    assert exact_dedup.drop_copies(left).count() == simhash.drop_near_duplicates(left).count() == left.count()
    items = spark.read.parquet(f"{corpus}/benchmark.parquet")
    assert not decontaminate.benchmark_matches(left, items).filter("contaminated").count()


def test_an_empty_corpus_stays_empty(spark, corpus):
    folder = new_work_dir(spark, "empty-corpus")
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
