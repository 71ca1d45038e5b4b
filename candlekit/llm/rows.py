"""Row helpers shared by the text operators: staged tables, row numbers, text batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir

#: Translates UTF-8 bytes so that ``split()`` gives words: digits, letters (A-Z in lower
#: case) and everything beyond ASCII stay; other bytes become spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


_listening: list[list[str]] = []


@contextmanager
def staged_folders() -> Iterator[list[str]]:
    """The folders that ``stage`` writes inside the block, so that a job can remove them in the end."""
    _listening.append([])
    try:
        yield _listening[-1]
    finally:
        _listening.pop()


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    Later steps then start from files that survive a lost executor, and values such as
    row numbers stay as they are when a task runs again.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    for folders in _listening:
        folders.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, label: str) -> DataFrame:
    """Stage whole rows as ``doc`` (a struct of all columns) with a unique ``row``.

    Packing the columns keeps any name in ``docs`` from clashing with working columns.
    """
    return stage(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), label)


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The original columns of the ``numbered`` rows whose ``row`` is not in ``dropped``."""
    return rows.join(dropped.select("row"), "row", "left_anti").select("doc.*")


def first_row(id_col: str = "doc_id", row: str = "row") -> Column:
    """Aggregate: the (id, row) that stays of a group, the smallest id; null ids come last."""
    return F.min(F.struct(F.isnull(id_col).alias("no_id"), F.col(id_col).alias("id"), F.col(row).alias("row")))


def text_slices(
    batches: Iterator[pa.RecordBatch], column: int | str, size: int = 256, most_bytes: int | None = None
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Short slices of each batch with their texts as UTF-8 bytes; a null text is empty.

    Python objects exist for one slice at a time, which bounds a worker's memory. Slices have
    ``size`` rows, or fewer where rows are so long that these take more than ``most_bytes``.
    """
    for batch in batches:
        rows = size
        if most_bytes and batch.nbytes:
            rows = max(1, min(size, batch.num_rows * most_bytes // batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            texts = part.column(column)
            kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
            yield part, [x or b"" for x in texts.cast(kind).to_pylist()]
