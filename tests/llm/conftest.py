"""Small tables that the tests build; texts and personal data are made up for them."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])

ODD = [
    (1, "You are kind. " * 30), (2, "You  are\tkind. " * 30), (3, None), (4, ""), (5, "   "), (6, "a"),
    (7, "!!! 123 ---"), (8, "Ünïcode çok güzel 漢字 😀 " * 5), (8, "Ünïcode çok güzel 漢字 😀 " * 5),
    (None, "no id here"), (9, "word " * 30_000), (10, "x" * 100_000), (11, "You are kind. " * 30),
]


@pytest.fixture(scope="session")
def odd(spark):
    """Null ids and texts, repeated rows, long texts, and columns named like working ones."""
    rows = [(i, text, "en", i, "s", 1, 2, b"x") for i, text in ODD]
    names = "doc_id long, text string, lang string, row long, digest string, shard int, bits long, doc binary"
    return spark.createDataFrame(rows, names)


@pytest.fixture(scope="session")
def empty(odd):
    return odd.limit(0)
