"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root): every linked node with the smallest node it can reach.

    `links` has two columns a and b of one orderable type; direction, repeats and links of a
    node to itself do not matter; an empty table gives an empty result. Alternates two steps
    that keep components but flatten them into stars: every node's larger neighbours are tied
    to its smallest neighbour, then every node's smaller neighbours are. The number of passes
    grows with the logarithm of the component size. Each pass is written to shared files.
    """
    pairs = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = written(pairs.distinct(), "links")
    state = _state(pairs)
    while state[0]:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = (both.filter("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        small = (small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(small.select("a", F.col("low").alias("b"))).filter("a <> b").distinct())
        pairs = written(small, "stars")
        before, state = state, _state(pairs)
        if state == before:
            break
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()


def _state(pairs: DataFrame) -> tuple[int, int]:
    """Count and order-free digest of the links; equal when a pass has changed nothing."""
    row = pairs.agg(F.count(F.lit(1)).alias("n"), F.expr("bit_xor(xxhash64(a, b))").alias("digest")).first()
    return row["n"], row["digest"]
