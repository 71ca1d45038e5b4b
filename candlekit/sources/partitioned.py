"""Partitioned Parquet tables with slice replacement.

Parquet tables have no MERGE, UPDATE or DELETE. A change is therefore computed first and
staged in a fresh folder below the shared work folder. It takes effect when a small record
below the table, written in one step, names that folder and the partitions it replaces;
only then are these overwritten from the staged copy. A job that stops earlier leaves the
table as it was. After a stop halfway, readers take the replaced partitions from the staged
copy, and the next change to the table first finishes the one before.

A table is rewritten only in the partitions a change touches. This assumes one writer per
table. What a stopped run has staged stays in the shared work folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import file_names, new_work_dir, path_exists, read_text, remove_own_folder, write_text

#: Below a table: a record for each change that is not finished yet.
CHANGES = "_changes"


@dataclass
class Change:
    """New contents for some partitions of a table, staged as plain Parquet.

    ``sent`` may name folders of staged text files that are written elsewhere along with
    the change, by the folder each goes to.
    """

    staged: str
    partition_by: list[str]
    filled: list[list[str]]  # partition values as text, with rows and without
    emptied: list[list[str]]
    spread: bool = False
    sent: dict[str, str] = field(default_factory=dict)


def _value_text(value) -> str:
    return value.isoformat() if hasattr(value, "isoformat") else str(value)


def partition_path(table: str, spec: dict) -> str:
    parts = "/".join(f"{k}={_value_text(v)}" for k, v in spec.items())
    return f"{table.rstrip('/')}/{parts}"


def clustered(df: DataFrame, partition_by: Sequence[str], spread: bool = False) -> DataFrame:
    """Range-partition rows on the partition columns (then ``symbol`` when present)
    before a partitioned write: each task writes a contiguous run of partitions, so the
    file count follows the data size rather than tasks times partitions, and a large
    partition is still split across tasks by symbol. Adaptive execution merges ranges
    that turn out small, unless ``spread`` asks for a whole shuffle's tasks: in tables of
    many small partitions, making files takes longer than writing their rows."""
    keys = list(partition_by) + (["symbol"] if "symbol" in df.columns else [])
    if spread:
        return df.repartitionByRange(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    return df.repartitionByRange(*keys)


def write_table(
    df: DataFrame, table: str, partition_by: Sequence[str], mode: str = "overwrite", spread: bool = False
) -> None:
    """Write ``df`` as a Hive-style partitioned Parquet table."""
    clustered(df, partition_by, spread).write.mode(mode).partitionBy(*partition_by).parquet(table)


def read_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with a declared schema (partition columns included)."""
    stored = spark.read.schema(schema).option("basePath", table).parquet(table)
    for _, change in _unfinished(spark, table):
        fresh = spark.read.parquet(change.staged).select(*schema.fieldNames())
        stored = stored.where(~_in_partitions(change.partition_by, change.filled + change.emptied)).unionByName(fresh)
    return stored


def _in_partitions(partition_by: Sequence[str], values: list[list[str]]) -> Column:
    """Whether a row lies in one of the partitions; only partition columns are read for it."""
    key = F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in partition_by])
    return F.to_json(key).isin([json.dumps(v, separators=(",", ":"), ensure_ascii=False) for v in values])


def stage(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Materialise ``df`` in a fresh folder of the shared work area and read it back."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def prepare_change(
    new_rows: DataFrame,
    partition_by: Sequence[str],
    touched: Iterable[dict] = (),
    label: str = "replace",
    spread: bool = False,
) -> Change:
    """Stage ``new_rows`` as the whole contents of the partitions they cover.

    Partitions listed in ``touched`` that receive no rows become empty. ``new_rows`` must
    have the table's columns, partition columns included. ``spread`` is that of ``clustered``.
    """
    rows, path = stage(new_rows, label)
    filled = [[_value_text(v) for v in r] for r in rows.select(*partition_by).distinct().collect()]
    every = [[_value_text(spec[c]) for c in partition_by] for spec in touched]
    return Change(path, list(partition_by), filled, [v for v in every if v not in filled], spread)


def commit_change(spark: SparkSession, table: str, change: Change) -> None:
    """Let ``change`` take effect, and carry it out. Finish what was begun before first."""
    own = f"{table.rstrip('/')}/{CHANGES}/{uuid.uuid4().hex}"
    write_text(spark, own, json.dumps(asdict(change)))
    _carry_out(spark, table, change)
    remove_own_folder(spark, own)
    for path in (change.staged, *change.sent.values()):
        remove_own_folder(spark, path)


def finish_changes(spark: SparkSession, table: str) -> None:
    """Carry out a change that took effect before its run was stopped."""
    for name, change in _unfinished(spark, table):
        _carry_out(spark, table, change)
        write_text(spark, f"{table.rstrip('/')}/{CHANGES}/{name}.done", "")


def _unfinished(spark: SparkSession, table: str) -> list[tuple[str, Change]]:
    """The change that a stopped run left, if any, with its record's name."""
    folder = f"{table.rstrip('/')}/{CHANGES}"
    names = [name for name in file_names(spark, folder) if not name.startswith(".")]
    open_ones = [name for name in names if "." not in name and f"{name}.done" not in names]
    return [(name, Change(**json.loads(read_text(spark, f"{folder}/{name}")))) for name in open_ones]


def _carry_out(spark: SparkSession, table: str, change: Change) -> None:
    """Overwrite the partitions of ``change``; doing it again gives the same table."""
    for target, staged in change.sent.items():
        spark.read.text(staged).write.mode("overwrite").text(target)
    rows = spark.read.parquet(change.staged)
    if change.filled:
        (
            clustered(rows, change.partition_by, change.spread).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*change.partition_by)
            .parquet(table)
        )
    empty = rows.drop(*change.partition_by).limit(0)
    paths = [partition_path(table, dict(zip(change.partition_by, values))) for values in change.emptied]
    with ThreadPoolExecutor(8) as pool:  # each of these jobs writes one empty file
        list(pool.map(lambda path: empty.write.mode("overwrite").parquet(path), [x for x in paths if path_exists(spark, x)]))


def replace_partitions(
    new_rows: DataFrame,
    table: str,
    partition_by: Sequence[str],
    touched: Iterable[dict] = (),
    label: str = "replace",
    spread: bool = False,
) -> None:
    """Make ``new_rows`` the whole contents of the partitions they cover, plus ``touched``.

    Other partitions are left alone; see :func:`prepare_change`.
    """
    spark = new_rows.sparkSession
    finish_changes(spark, table)
    commit_change(spark, table, prepare_change(new_rows, partition_by, touched, label, spread))
