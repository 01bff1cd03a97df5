"""Approximate statistics in bounded memory, built on Spark's sketch aggregates.

``theta_sketch_agg`` (distinct counts) and ``percentile_approx`` (Greenwald-Khanna) keep a
fixed-size sketch per group and merge sketches, so their cost does not depend on how
many rows or distinct values a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Hashes that a distinct-count sketch keeps, as a power of two. Up to so many values the count is exact; above,
#: its standard error is one over the square root, here 0.8 %.
SKETCH_BITS = 14


def approx_distinct_counts(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """(term, n_levels_est): estimated distinct values per key, a null counting as one level.

    Every task hands on one sketch per key, never the values themselves.
    """
    # Sketches leave out nulls and empty texts, so every value gets a mark in front.
    level = {k: F.coalesce(F.concat(F.lit("="), F.col(k).cast("string")), F.lit("null")) for k in keys}
    row = df.agg(*[F.theta_sketch_estimate(F.theta_sketch_agg(v, SKETCH_BITS)).alias(f"n{i}") for i, v in enumerate(level.values())])
    return row.select(F.inline(F.array(*[F.struct(F.lit(k).alias("term"), F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("bigint").alias("n_levels_est"))
                                         for i, k in enumerate(keys)])))


def approx_quantiles(df: DataFrame, column: str, probs: tuple[float, ...] = (0.0, 0.25, 0.5, 0.75, 1.0),
                     accuracy: int = 10_000) -> DataFrame:
    """(p, value): approximate quantiles (rank error about n / accuracy); p = 0 and p = 1
    are the exact minimum and maximum."""
    x = F.col(column)
    row = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi"),
                 F.percentile_approx(x, list(probs), accuracy).alias("q")).first()
    spark = df.sparkSession
    dtype = df.schema[column].dataType.simpleString()
    if row is None or row.q is None:
        return spark.createDataFrame([], f"p double, value {dtype}")
    values = [row.lo if p == 0 else row.hi if p == 1 else v for p, v in zip(probs, row.q)]
    return spark.createDataFrame([(float(p), v) for p, v in zip(probs, values)], f"p double, value {dtype}")


def grouped_quantiles(df: DataFrame, key: str, column: str, probs: tuple[float, ...] = (0.5, 0.9),
                      names: tuple[str, ...] = ("p50", "p90"), accuracy: int = 10_000) -> DataFrame:
    """(key, n, <names>...): exact row count and approximate quantiles per group."""
    q = F.percentile_approx(F.col(column), list(probs), accuracy)
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(key, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """(value, n_est) for values holding at least `share` of the non-null rows.

    Counts are combined map-side per task, so each task ships at most one partial count per
    distinct value; the counts reported are exact, which is within any error bound.
    """
    rows = df.filter(F.col(column).isNotNull())
    total = rows.count()
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n_est"))
    return counts.filter(F.col("n_est") >= F.lit(share * total))
