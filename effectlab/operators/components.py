"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.store import TableStore


def component_roots(links: DataFrame, *, store: TableStore) -> DataFrame:
    """(node, root) for every node of the links (a, b): root is the smallest node it can reach.

    In each pass every node hands its neighbours, and itself, to the smallest of them, first for the larger
    neighbours and then for the smaller ones. Components shrink to stars in a few passes, each of which is written.
    """
    pairs = store.table("links", lambda: links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, done = None, _digest(pairs)
    while done != before:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        up = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = up.join(up.groupBy("a").agg(F.min("b").alias("low")), "a")
        ties = down.select(F.inline(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
        pairs = store.table(f"pass_{done[0]}_{done[1]}", lambda t=ties: t.filter("a <> b").distinct())
        before, done = done, _digest(pairs)
    return pairs.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("root")),
                                         F.struct(F.col("b").alias("node"), F.col("b").alias("root"))))).distinct()


def _digest(pairs: DataFrame) -> tuple[int, int]:
    """Count and digest of the links, whatever their order."""
    row = pairs.agg(F.count(F.lit(1)).alias("n"), F.expr("bit_xor(xxhash64(a, b))").alias("digest")).first()
    return row.n, row.digest
