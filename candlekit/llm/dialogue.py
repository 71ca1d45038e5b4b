"""Repair of conversations whose messages are blank, repeated, cut short or out of turn.

A repaired conversation may open with a system message and then goes user, assistant, user,
assistant. Each message is one letter of a signature, which is all that the cheapest repair
depends on. Signatures are minimised from the end: equal endings are one node of an
automaton, and what a node costs from there on is worked out once for each state of the
grammar, for all conversations that end so. Sorted by their reversed signatures, these are
neighbours, so a task only holds the nodes of the signature it is at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .rows import stage

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 2, 3, 2, 1  # costs; the last is for a truncated message that stays
#: States of the grammar by the last role: none yet, system, user, assistant. The next state
#: after a new message, and after one that is kept; a conversation may end in ENDS.
AFTER_NEW, AFTER_KEPT, ENDS = (2, 2, 3, 2), ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}), (0, 3)
ROLES = {2: "user", 3: "assistant"}
COUNTS = "gaps long, blank long, duplicate long, truncated long, illegal long"
#: The order of a conversation's messages; equal ones lie side by side.
ORDER = ("turn", "role", "lead", "digest")


class Ending:
    """A node of the automaton: for each grammar state, the least cost from here to the end,
    the edits' initials up to the next message and the state there. Of equal costs, the
    initials that come first in ASCII win."""

    def __init__(self, letter: str = "", then: Ending | None = None) -> None:
        self.then = then
        plain = [self._without_inserts(letter, state) for state in range(4)]
        self.best = []
        for state in range(4):
            found, at, edits = [], state, ""
            for _ in range(3):  # a third new message would lead to a state seen before
                found += [(cost + INSERT * len(edits), edits + edit, to) for cost, edit, to in plain[at]]
                at, edits = AFTER_NEW[at], edits + "I"
            self.best.append(min(found))

    def _without_inserts(self, letter: str, state: int) -> list[tuple[int, str, int]]:
        if self.then is None:
            return [(0, "", state)] if state in ENDS else []
        ways = [(DELETE, "D", state)]
        if letter != "x":
            extra = CUT_SHORT if letter.isupper() else 0
            ways.append((REROLE + extra, "R", AFTER_NEW[state]))
            if (to := AFTER_KEPT[state].get(letter.lower())) is not None:
                ways.append((KEEP + extra, "K", to))
        return [(cost + self.then.best[to][0], edit, to) for cost, edit, to in ways]

    def repair(self) -> tuple[int, str]:
        """The cost and the edits' initials of a whole conversation that begins here."""
        node, state, edits = self, 0, []
        while node is not None:
            _, some, state = node.best[state]
            edits.append(some)
            node = node.then
        return self.best[0][0], "".join(edits)


class Repairs:
    """Solves reversed signatures. If they come in sorted order, every ending is solved once."""

    def __init__(self) -> None:
        self.path, self.last, self.found = [Ending()], "", (0, "")

    def cheapest(self, signature: str) -> tuple[int, str]:
        """The cost and the edits' initials of a conversation."""
        if signature != self.last:
            shared = len(commonprefix([signature, self.last]))
            del self.path[shared + 1 :]
            for letter in signature[shared:]:
                self.path.append(Ending(letter, self.path[-1]))
            self.last, self.found = signature, self.path[-1].repair()
        return self.found


def _messages(rows: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """conv_id, turn, role, text, and the text's beginning and digest, which order messages of one turn."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")) for name in (role_col, text_col))
    named = rows.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return named.select("*", F.substring("text", 1, 32).alias("lead"), F.unhex(F.sha2("text", 256)).alias("digest"))


def _fault(text: Column) -> Column:
    space = r"\x20\x09-\x0D"
    return F.when(~text.rlike(f"[^{space}]"), BLANK).when(~text.rlike(rf"[.!?][{space}]*+\z"), TRUNCATED).otherwise(SOUND)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(records: Iterable[tuple], schema: StructType, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """``records`` as batches of up to 4,096 rows, or of about ``size`` characters."""
    types, some, held = to_arrow_schema(schema).types, [], 0
    for record in records:
        some.append(record)
        held += sum(len(x) for x in record if isinstance(x, str))
        if len(some) == 4096 or held > size:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*some), types)], schema.names)
            some, held = [], 0
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*some), types)], schema.names)


def _signature(messages: Iterable[tuple]) -> tuple:
    """COUNTS of a conversation's (turn, initial, fault) in order, and its reversed signature."""
    counts, illegal, last, turns, first, letters = [0] * 4, 0, None, 0, None, []
    newest = None
    for turn, initial, fault in messages:
        counts[fault] += 1
        illegal += last is not None and last + initial not in ("su", "ua", "au")
        last = initial
        if turn is not None and turn != newest:
            first, newest, turns = turn if first is None else first, turn, turns + 1
        known = initial if initial in ("s", "u", "a") else "o"
        letters.append("x" if fault in (BLANK, DUPLICATE) else known.upper() if fault == TRUNCATED else known)
    gaps = newest - first + 1 - turns if turns else 0
    return gaps, *counts[1:], illegal, "".join(reversed(letters))


def diagnose(
    rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: conv_id, COUNTS, cost and audit.

    Messages are taken by turn, null turns first; those of one turn by role and text. A
    message's first fault counts: ``blank`` texts have nothing but white space,
    ``duplicate`` ones repeat an earlier role and text, and ``truncated`` ones don't end in
    a full stop, exclamation or question mark. ``gaps`` are missing turns, ``illegal``
    neighbours whose roles can't follow each other. ``audit`` has the initials of the
    cheapest edits: keep, rerole, delete, insert. Null texts are blank, and a null role is
    none of the three; a null id is a conversation too. An empty table gives no rows.
    """
    messages = _messages(rows, conv_col, turn_col, role_col, text_col)
    # Texts stay where they are; a row for each message with its digest moves.
    narrow = messages.select("conv_id", *ORDER, _fault(F.col("text")).alias("fault")).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    judged = narrow.withColumn("again", (F.col("fault") != BLANK) & again).sortWithinPartitions("conv_id", *ORDER, "again")
    fault = F.when(F.col("again"), DUPLICATE).otherwise(F.col("fault"))
    judged = judged.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    schema = StructType([judged.schema["conv_id"], *StructType.fromDDL(f"{COUNTS}, signature string")])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = groupby(_records(batches), itemgetter(0))
        yield from _batches(((name, *_signature(x[1:] for x in messages)) for name, messages in own), schema)

    signed = stage(judged.mapInArrow(sign, schema), "signatures")
    # One signature may belong to many conversations; their ids spread them over tasks.
    ordered = signed.repartitionByRange("signature", "conv_id").sortWithinPartitions("signature")
    solved = StructType([*schema[:-1], *StructType.fromDDL("cost long, audit string")])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solver = Repairs()
        yield from _batches(((*known, *solver.cheapest(signature)) for *known, signature in _records(batches)), solved)

    return ordered.mapInArrow(solve, solved)


def edited(audit: str, messages: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The (role, text) of a conversation after the edits of ``audit``; new messages have no text."""
    state, messages = 0, iter(messages)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(messages)
        if edit == "K":
            state = AFTER_KEPT[state][role[:1]]
        elif edit != "D":
            state = AFTER_NEW[state]
            role = ROLES[state]
        if edit != "D":
            yield role, text


def repair(
    rows: DataFrame, reports: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The messages of all conversations after the edits that ``reports`` of ``diagnose`` names:
    conv_id, place, role, text.

    A conversation's messages lie in one partition, side by side and by ``place`` from 0.
    One of which nothing is left has no rows.
    """
    messages = _messages(rows, conv_col, turn_col, role_col, text_col).withColumn("told", F.lit(1))
    # Each conversation's edits travel ahead of its messages, so texts are read one by one.
    ahead = reports.select("conv_id", F.col("audit").alias("text"), F.lit(0).alias("told"))
    every = messages.unionByName(ahead, allowMissingColumns=True).repartition("conv_id")
    every = every.sortWithinPartitions("conv_id", "told", *ORDER).select("conv_id", "role", "text")
    schema = StructType([every.schema["conv_id"], *StructType.fromDDL("place long, role string, text string")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for name, own in groupby(_records(batches), itemgetter(0)):
                audit = next(own)[2]
                for place, message in enumerate(edited(audit, (x[1:] for x in own))):
                    yield name, place, *message

        yield from _batches(repaired(), schema)

    return every.mapInArrow(run, schema)


def digests(messages: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256, the digest of each conversation's ``role:text`` lines, for
    ``messages`` as ``repair`` leaves them."""
    schema = StructType([messages.schema["conv_id"], *StructType.fromDDL("repaired_sha256 string")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digested() -> Iterator[tuple]:
            for name, own in groupby(_records(batches), itemgetter(0)):
                digest = hashlib.sha256()
                for _, place, role, text in own:
                    digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
                yield name, digest.hexdigest()

        yield from _batches(digested(), schema)

    return messages.mapInArrow(run, schema)


def repair_reports(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``diagnose`` the ``rows`` (conv_id, turn, role, text) and add the digest of the repaired
    conversation. ``conversations`` may name ids to report even if they have no rows: they
    have nothing to count or repair."""
    reports = stage(diagnose(rows), "conversation-reports")
    found = _beside(reports, digests(repair(rows, reports)))
    if conversations is not None:
        found = _beside(conversations.select("conv_id").distinct(), found)
    counts = [name for name, kind in found.dtypes if kind == "bigint" and name != "conv_id"]
    empty = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))
    return found.fillna(0, counts).fillna("", ["audit"]).withColumn("repaired_sha256", empty)


def _beside(left: DataFrame, right: DataFrame) -> DataFrame:
    """``left`` with the columns that ``right`` has for the same conversation, null ids included."""
    other = right.withColumnRenamed("conv_id", "other_id")
    return left.join(other, F.col("conv_id").eqNullSafe(F.col("other_id")), "left").drop("other_id")
