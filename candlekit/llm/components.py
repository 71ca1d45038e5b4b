"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to its smallest one: the larger neighbours, or the others."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    near = edges.join(least, "a")
    if larger:
        near = near.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        near = near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return near.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node in ``links`` (a, b); component is its smallest node.

    Each round shortens all paths at once, so the number of rounds grows with the
    logarithm of the longest one. Every round is checkpointed to the shared folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.filter("a != b").select("a", "b").distinct().checkpoint()
    mark = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        mark = state
        edges = _star(_star(edges, True), False).checkpoint()
