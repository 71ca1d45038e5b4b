"""The filter audit against applying every order of filters to every document."""

from __future__ import annotations

import re
from itertools import permutations

from pyspark.sql import functions as F

from candlekit.llm import filter_audit

WORDS = " ".join(f"w{i}" for i in range(60))
#: Made-up texts that fail chosen filters, with their source, quality and toxic marks.
TEXTS = [
    (1, WORDS, "a", 1, 0), (2, WORDS, "b", 1, 1), (3, WORDS + " $", "a", 0, 1), (4, "few Words", "a", None, 1), (5, None, "b", 1, None),
    (6, "", None, 1, 0), (7, "same " * 80, "", 0, 0), (8, "SAME\t" * 80 + "|", "b", 1, 1), (9, f"É{WORDS.upper()}", "a", None, None),
    (10, "few Words", "b", 0, 0), (11, "few Words", "a", 1, 0), (11, "few Words", "a", 1, 0), (None, WORDS, "a", 1, 1),
]


def plain_failures(rows):
    """For each row, the letters of the filters that it fails."""
    out = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = [i for i, other, *_ in rows if (other or "") == text and i is not None and (doc_id is None or i < doc_id)]
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": bool(earlier),
        }
        out.append({letter for letter, fail in fails.items() if fail})
    return out


def test_every_order_counts_like_applying_it(spark, empty):
    docs = spark.createDataFrame([x[:3] for x in TEXTS], "doc_id long, text string, source string").withColumn("mask", F.lit("own"))
    labels = spark.createDataFrame([(x[0], *x[3:]) for x in TEXTS], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.filter_interactions(docs, labels).collect()}
    failures, expected, shares = plain_failures(TEXTS), {}, {}
    for part in ("a", "b", ""):
        own = [(fails, x) for fails, x in zip(failures, TEXTS) if (x[2] or "") == part]
        for order in permutations("ABCDE"):
            left = list(own)
            for step, letter in enumerate(order, 1):
                gone = [(fails, x) for fails, x in left if letter in fails]
                left = [(fails, x) for fails, x in left if letter not in fails]
                failing = sum(letter in fails for fails, _ in own)
                shares[part, letter] = shares.get((part, letter), 0) + len(gone)
                marks = [sum(x[0] is not None and x[k] == 1 for _, x in gone) for k in (3, 4)]
                expected[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), sum(fails == {letter} for fails, _ in own), *marks)
    expected = {key: (*value, shares[key[0], key[1][key[2] - 1]]) for key, value in expected.items()}
    assert found == expected
    assert filter_audit.filter_interactions(empty.withColumn("source", F.lit("s")), labels).count() == 0
    assert filter_audit.filter_interactions(docs, labels.limit(0)).filter("good_lost + toxic_lost > 0").count() == 0
