"""Session helpers: the shared work folder and small file-system utilities.

Jobs that write tables take their output paths as arguments. When a job needs scratch
space (staging a merge, a fresh table for a one-off run) it takes a new folder below the
cluster's ``spark.checkpoint.dir``, which must name storage every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session does not name one: a machine-local temporary folder would
    break as soon as tasks run on more than one host.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the shared work folder (not yet created)."""
    return f"{scratch_root(spark)}/candlekit/{label}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``SparkContext.checkpoint`` use the shared folder as well."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{scratch_root(spark)}/candlekit/rdd")


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names in ``folder``, in order; none if it does not exist."""
    fs, hpath = _jvm_path(spark, folder)
    return sorted(x.getPath().getName() for x in fs.listStatus(hpath)) if fs.exists(hpath) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file, which appears at ``path`` whole or not at all."""
    fs, hpath = _jvm_path(spark, path)
    part = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f".{hpath.getName()}-{uuid.uuid4().hex}")
    out = fs.create(part, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(part, hpath):
        raise OSError(f"can't write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """The contents of a small file."""
    fs, hpath = _jvm_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream).decode()
    finally:
        stream.close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created earlier in the same run (staging only)."""
    fs, hpath = _jvm_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
