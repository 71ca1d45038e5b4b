"""The training-data jobs over a folder of tables, each of (spark, folder).

A folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id,
text), ``labels`` (doc_id, toxic) and ``pages`` (page_id, url), as Parquet. Tokenizer files
lie in the folder that the environment variable TOKENIZER_DIR names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from . import (
    byte_bpe,
    decontaminate,
    exact_dedup,
    filter_audit,
    language,
    pii,
    shards,
    simhash,
    token_counts,
    token_store,
    toxicity,
    url_filter,
)

#: Rules of (host, path, blocked) for crawled URLs.
URL_RULES = [
    ("org", "/", False),
    ("example.org", "/es/", True),
    ("example.org", "/en/1", True),
    ("com", "/fr/", False),
    ("com", "/de/", True),
]
#: An example of sites to block where no rule applies, for callers who give no list of their own.
BLOCKED_HOSTS = [
    f"{name}.example.{top}"
    for name in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
    for top in ("com", "net", "org")
]
#: The id that ends each stored document.
END_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and whether that contaminates it."""
    return decontaminate.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str, blocked: DataFrame | None = None) -> DataFrame:
    """Each page's URL judged by URL_RULES and the ``host`` column of ``blocked``, or else BLOCKED_HOSTS."""
    hosts = BLOCKED_HOSTS
    if blocked is not None:
        hosts = [row.host for row in blocked.filter("host IS NOT NULL").select(F.lower("host").alias("host")).distinct().collect()]
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES, hosts)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, and list what the stored table holds for each."""
    path = new_work_dir(spark, "tokens")
    token_store.write_tokens(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return token_store.read_tokens(spark, path, with_ids=False)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three of four folds of the labelled ones."""
    docs, held_out = table(spark, folder, "documents"), language.fold("doc_id", 4) == 2
    filters = language.learn_languages(docs.filter(~held_out))
    found = language.predict_language(docs, filters)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, and every span as kind:start:end."""
    found = pii.find_personal_data(table(spark, folder, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    every = F.array_sort(F.concat("base", "learned"))
    return found.select(
        "doc_id", *map(count, pii.KINDS), F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(every).alias("spans")
    )


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The model for a folder, learned from four of five folds of its labels."""
    labels = table(spark, folder, "labels").filter(language.fold("doc_id", 5) != 0)
    return toxicity.learn_toxicity(table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, with the fold that training left out marked."""
    found = toxicity.score_toxicity(table(spark, folder, "documents"), toxicity_model(spark, folder))
    held_out = (language.fold("doc_id", 5) == 0).alias("held_out")
    return found.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode ``docs`` with the multilingual ranks; count and digest the results."""
    found = byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of each document as digests, with the digest of the text they decode to."""
    return token_digests(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of each document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicate_groups(table(spark, folder, "documents"), shingle=3, radius=3)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in random order over eight shards whose row counts are at most one apart."""
    found = shards.uniform_shards(table(spark, folder, "documents"), 8)
    text = F.coalesce("text", F.lit(""))
    return found.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the one of its equal texts that stays."""
    return exact_dedup.duplicate_groups(table(spark, folder, "documents"))


def filter_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order they could run in."""
    return filter_audit.filter_interactions(table(spark, folder, "documents"), table(spark, folder, "labels"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
