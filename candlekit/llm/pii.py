"""Personal data by patterns, and by contexts learned from what the patterns find.

Four kinds have a fixed form: email, ip, card and phone. They seed a search for
identifiers of other forms. The two words before each identifier-like token are its
context; contexts and tokens form a graph. A context is trusted for a kind if nearly all
of its tokens are of that kind, a token takes the kind of a trusted context, and that in
turn supports more contexts. The scores are plain joins and aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .rows import stage

KINDS = ("email", "ip", "card", "phone")

# For each kind: what must be there, what to pass over before a match, and the match.
# Possessive steps read a text once, whatever it holds, and never grow the regex stack.
_NAME, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
FORMS = {
    "email": ("@", rf"{_NAME}++(?!@{_HOST}++\.{_HOST})|[^A-Za-z0-9._%+-]++", rf"{_NAME}++@{_HOST}++(?:\.{_HOST}++)++"),
    "ip": (r"[0-9]\.[0-9]", r"[0-9]++(?!\.[0-9]++\.[0-9]++\.[0-9])|[^0-9]++", r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){15}", r"[0-9](?![\x20-]?[0-9])|[^0-9]++", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": (r"\+[0-9]", rf"\+(?!{_PHONE[2:]})|[^+]++", _PHONE),
}
#: Any token with a digit or an at sign, with groups of digits that follow it.
TOKEN = (r"[0-9@]", r"\s++|[^\s0-9@]++(?!\S)", r"\S++(?:\x20[0-9().+-]++(?!\S))*+")

#: A context needs so many different tokens of a kind, and such a share of all its tokens.
SUPPORT, CONFIDENCE, ROUNDS = 5, 0.8, 3


def _matches(text: Column, form: tuple[str, str, str]) -> Column:
    """Every match in order, as (length of the text before it, its text).

    Tokens also have ``left``, the last two words between the token before and this one.
    """
    needed, passed, match = form
    pattern = F.lit(rf"\G((?:{passed})*+)({match})")
    gaps, found = F.regexp_extract_all(text, pattern, F.lit(1)), F.regexp_extract_all(text, pattern, F.lit(2))

    def pair(gap: Column, own: Column) -> Column:
        left = F.reverse(F.regexp_extract(F.reverse(gap), r"^\s*+(\S*+(?:\s++\S++)?+)", 1))
        return F.struct(F.length(gap).cast("long").alias("gap"), own.alias("text"), *[left.alias("left")] * (form is TOKEN))

    return F.when(text.rlike(needed), F.zip_with(gaps, found, pair))


def _valid(kind: Column, text: Column) -> Column:
    """Whether a match of a kind's form is of that kind."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    luhn = F.aggregate(
        F.transform(F.transform(F.split(F.reverse(F.substring(digits, 1, 19)), ""), lambda d: d.try_cast("int")), doubled),
        F.lit(0),
        lambda total, d: total + F.coalesce(d, F.lit(0)),
    )
    return (
        F.when(kind == "ip", text.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == "card", F.length(digits).between(16, 19) & (luhn % 10 == 0))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _located(found: DataFrame) -> DataFrame:
    """One row per match with its ``start`` and ``end``, from the lengths of all before it."""
    before = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    one = found.select("row", "kind", F.posexplode("matches").alias("place", "match")).select("row", "kind", "place", "match.*")
    end = F.sum(F.col("gap") + F.length("text")).over(before)
    return one.withColumn("end", end).withColumn("start", F.col("end") - F.length("text"))


def _context() -> Column:
    """The two words before a located token, in lower case, or nothing if the text has fewer there.

    Earlier tokens count as the word ``@``, which no other word can be.
    """
    earlier = F.lag("left").over(Window.partitionBy("row", "kind").orderBy("place"))
    parts = F.when(F.col("place") > 1, "@"), F.nullif(earlier, F.lit("")), F.when(F.col("place") > 0, "@"), F.nullif("left", F.lit(""))
    return F.array_join(F.slice(F.split(F.lower(F.concat_ws(" ", *parts)), r"\s+"), -2, 2), " ")


def _kind_of(text: Column) -> Column:
    """The kind of the first form that occurs in an identifier-like token."""
    kinds = []
    for kind in KINDS:
        own = F.regexp_extract(text, rf"^(?:{FORMS[kind][1]})*+({FORMS[kind][2]})", 1)
        kinds.append(F.when((own != "") & _valid(F.lit(kind), own), F.lit(kind)))
    return F.coalesce(*kinds)


def _trusted_contexts(tokens: DataFrame, support: int, confidence: float, rounds: int) -> DataFrame:
    """(context, kind) of the contexts that ``tokens`` (context, text, kind) support."""
    ensure_checkpoint_dir(tokens.sparkSession)
    graph = tokens.filter("context != ''").groupBy("context", "text").agg(F.max("kind").alias("seed")).checkpoint()
    sizes = graph.groupBy("context").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") >= support)
    scores = graph.filter("seed IS NOT NULL").select("text", F.col("seed").alias("kind"), F.lit(1.0).alias("score")).distinct()
    for _ in range(rounds):
        held = graph.join(scores, "text").groupBy("context", "kind")
        held = held.agg(F.sum("score").alias("mass"), F.count(F.lit(1)).alias("n")).filter(F.col("n") >= support)
        trusted = held.join(sizes, "context").withColumn("trust", F.col("mass") / F.col("size"))
        trusted = trusted.filter(F.col("trust") >= confidence).select("context", "kind", "trust").checkpoint()
        spread = graph.filter("seed IS NULL").join(trusted, "context").select("text", "kind", F.col("trust").alias("score"))
        scores = scores.filter("score = 1.0").unionByName(spread).groupBy("text", "kind").agg(F.max("score").alias("score"))
    return trusted


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    support: int = SUPPORT,
    confidence: float = CONFIDENCE,
    rounds: int = ROUNDS,
) -> DataFrame:
    """One row per document: doc_id, base and learned, arrays of (order, start, end, kind, text).

    ``base`` holds the matches of fixed form, leftmost first for each kind; ``learned``
    holds other identifiers in trusted contexts that overlap none of them. Positions are
    code points, end exclusive; ``order`` is the kind's place in ``KINDS``. A null text is
    empty and has none, and so has an empty table. Repeated rows are judged alike.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), text.alias("text"))
    forms = FORMS | {"token": TOKEN}
    found = stage(rows.select("row", "doc_id", *[_matches(F.col("text"), form).alias(kind) for kind, form in forms.items()]), "personal-data")

    def located(kinds: tuple[str, ...]) -> DataFrame:
        each = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("matches")) for kind in kinds])).alias("own")
        return _located(found.select("row", each).select("row", "own.*").filter("matches IS NOT NULL"))

    base = located(KINDS).filter(_valid(F.col("kind"), F.col("text"))).select("row", "start", "end", "kind", "text")
    lead = F.length(F.regexp_extract("text", r"^[^0-9A-Za-z@+]*+", 0))
    core = F.reverse(F.regexp_replace(F.reverse(F.substr("text", lead + 1)), r"^[^0-9A-Za-z]++", ""))
    tokens = located(("token",)).withColumn("context", _context())
    tokens = tokens.select("row", (F.col("start") + lead).alias("start"), core.alias("text"), "context")
    tokens = stage(tokens.withColumn("kind", _kind_of(F.col("text"))), "identifier-tokens")
    trusted = _trusted_contexts(tokens, support, confidence, rounds)
    learned = tokens.filter("kind IS NULL AND length(text) > 4").drop("kind").join(trusted, "context")
    best = F.max_by("kind", F.struct("trust", "kind")).alias("kind")
    learned = learned.groupBy("row", "start", "text").agg(best).withColumn("end", F.col("start") + F.length("text"))
    spans = base.withColumn("base", F.lit(True)).unionByName(learned.withColumn("base", F.lit(False)))
    # Of all base spans that begin up to a learned one, the farthest end; of those after it, the nearest start.
    earlier, later = (Window.partitionBy("row").orderBy(order).rangeBetween(Window.unboundedPreceding, 0) for order in (F.asc("start"), F.desc("start")))
    end, start = F.max(F.when(F.col("base"), F.col("end"))).over(earlier), F.min(F.when(F.col("base"), F.col("start"))).over(later)
    spans = spans.withColumn("free", F.coalesce(end <= F.col("start"), F.lit(True)) & F.coalesce(start >= F.col("end"), F.lit(True))).filter("base OR free")
    order = reduce(lambda out, i: out.when(F.col("kind") == KINDS[i], i), range(len(KINDS)), F.when(F.lit(False), 0))
    span = F.struct(order.alias("order"), "start", "end", "kind", "text")
    every = spans.groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(F.col("base"), span))).alias("base"),
        F.array_sort(F.collect_list(F.when(~F.col("base"), span))).alias("learned"),
    )
    none = F.array().cast(every.schema["base"].dataType)
    return found.select("row", "doc_id").join(every, "row", "left").select(
        "doc_id", F.coalesce("base", none).alias("base"), F.coalesce("learned", none).alias("learned")
    )
