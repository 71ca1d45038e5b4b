"""Clean a corpus and encode it: filter, deduplicate, decontaminate, tokenize.

Each stage takes (spark, docs, folder) and works on all that the one before kept. Between
stages the documents are written as Parquet, so a lost executor costs one stage at most. What a stage
has written for itself goes when its result is stored, and that result when the next one is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlekit.llm import decontaminate, exact_dedup, jobs, simhash, toxicity
from candlekit.llm.rows import stage, staged_folders
from candlekit.session import remove_own_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the folder's toxicity model doesn't reject."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, folder))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHashes are at most three bits apart."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=3)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth repeats the folder's benchmark items."""
    return decontaminate.drop_contaminated(docs, jobs.table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of each document that is left, as counts and digests."""
    return jobs.token_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs, result = jobs.table(spark, folder, "documents"), []
    for name, apply in STAGES[:-1]:
        with staged_folders() as made:
            docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
        for path in result + made[:-1]:
            remove_own_folder(spark, path)
        result = made[-1:]
    return STAGES[-1][1](spark, docs, folder)
