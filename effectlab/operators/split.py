"""A repeatable stratified holdout that never depends on partitioning or row order.

Rows are put in strata by quantile breaks of the target. Within a stratum of n rows exactly
ceil(n * fraction) rows go to test: those with the smallest MD5 digest of ``"<seed>:<id>"``,
ties broken by id.

Ranking every row of a stratum would sort the whole table in as many tasks as there are
strata. Instead the digests are bucketed by their first hex digits: a small histogram of
(stratum, bucket) counts locates, per stratum, the one bucket where the cut falls. Rows in
lower buckets are test and rows in higher buckets are train without any shuffle; only the
rows of the edge buckets (about n / 16^digits per stratum) are ranked.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Quantiles that bound the strata: quartiles of the target.
QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)


def quantile_breaks(df: DataFrame, target: str, probs: tuple[float, ...] = QUARTILES,
                    approx_accuracy: int | None = None) -> list[float]:
    """Distinct quantile breaks of `target`, ascending.

    Exact quantiles interpolate linearly between order statistics at position (n-1)p. Spark's
    exact ``percentile`` keeps one counter per distinct value, which is small for counts; for
    continuous targets pass `approx_accuracy` to use ``percentile_approx`` instead (the end
    points then still come from exact ``min`` and ``max``).
    """
    col = F.col(target)
    if approx_accuracy is None:
        row = df.agg(F.percentile(col, list(probs)).alias("q")).first()
        values = list(row.q) if row is not None and row.q is not None else []
    else:
        row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"),
                     F.percentile_approx(col, list(probs), approx_accuracy).alias("q")).first()
        if row is None or row.q is None:
            return []
        values = [float(row.lo) if p == 0 else float(row.hi) if p == 1 else float(v)
                  for p, v in zip(probs, row.q)]
    out: list[float] = []
    for v in values:
        if v is not None and (not out or float(v) != out[-1]):
            out.append(float(v))
    return out


def stratum_of(value, breaks: list[float]):
    """Number of interior breaks strictly below the value (a value on a break goes lower)."""
    interior = breaks[1:-1]
    expr = F.lit(0)
    for b in interior:
        expr = expr + (F.lit(b) < value).cast("int")
    return expr.cast("int")


def _holdout_count(n, fraction: str | float | Fraction):
    """ceil(n * fraction) in exact integer arithmetic."""
    f = Fraction(str(fraction)) if not isinstance(fraction, Fraction) else fraction
    return F.expr(f"({n} * {f.numerator} + {f.denominator - 1}) div {f.denominator}")


def stratified_holdout(df: DataFrame, id_col: str | tuple[str, ...], target: str, *, fraction: str | float = "0.1",
                       seed: int | str = 1, breaks: list[float] | None = None,
                       bucket_digits: int = 4, by: tuple[str, ...] = ()) -> DataFrame:
    """All columns of `df` plus ``stratum`` (0-based) and ``is_test``.

    Rows known by several columns give them all as id_col; their values are joined by colons.

    seed may name a column instead of giving a number, to draw several splits in one pass
    over rows repeated per seed; `by` then lists the columns (such as that seed column)
    that separate the draws.
    """
    if breaks is None:
        breaks = quantile_breaks(df, target)
    prefix = F.lit(f"{seed}:") if isinstance(seed, int) else F.concat(F.col(seed).cast("string"), F.lit(":"))
    ids = (id_col,) if isinstance(id_col, str) else tuple(id_col)
    parts = [p for c in ids for p in (F.lit(":"), F.col(c).cast("string"))][1:]
    digest = F.md5(F.concat(prefix, *parts))
    scored = df.select("*", stratum_of(F.col(target), breaks).alias("stratum"),
                       digest.alias("_digest")).withColumn(
        "_bucket", F.substring("_digest", 1, bucket_digits))
    strata = [*by, "stratum"]
    hist = scored.groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*strata).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hist = (hist.withColumn("_cum", F.sum("_c").over(w))
                .withColumn("_n", F.sum("_c").over(Window.partitionBy(*strata)))
                .withColumn("_k", _holdout_count("_n", fraction)))
    # At most one edge bucket per stratum, and there are at most len(breaks) - 1 strata per
    # draw, so the edge table is as small as the number of draws times four.
    edges = hist.filter((F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_cum") >= F.col("_k"))) \
        .select(*strata, F.col("_bucket").alias("_edge"),
                (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_need"))
    classified = scored.join(F.broadcast(edges), strata, "left")
    out_cols = [c for c in df.columns] + ["stratum"]
    clear = classified.filter(F.col("_edge").isNull() | (F.col("_bucket") != F.col("_edge"))) \
        .select(*out_cols, F.coalesce(F.col("_bucket") < F.col("_edge"), F.lit(False)).alias("is_test"))
    rank = F.row_number().over(Window.partitionBy(*strata).orderBy("_digest", *ids))
    edge = classified.filter(F.col("_bucket") == F.col("_edge")) \
        .select(*out_cols, (rank <= F.col("_need")).alias("is_test"))
    return clear.unionByName(edge)
