"""Forward selection of model keys: add the key that lowers the test error most, until none does.

One aggregation scores all candidates of a step. Rows are counted once under every candidate key's level;
with S and n the residual sum and count of a level's training rows, and T, Q and m the sum, sum of squares and
count of its test residuals, a key's squared test error is the sum over levels of Q - 2bT + m b^2, with b = S / n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from effectlab.store import TableStore

#: Errors closer than this count as equal; of equal keys the first by name is taken.
TIE = 1e-9
SCHEMA = "step int, key string, rmse double, chosen boolean"


def level_scores(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of the column ``_r`` per candidate key and level: S, n (train), T, Q, m (test), and the effect b."""
    test, r = F.col("is_test"), F.col("_r")
    long = rows.select("is_test", "_r", F.explode(F.create_map(*[x for k in keys for x in (
        F.lit(k), F.col(k).cast("string"))])).alias("key", "level"))
    zero = F.lit(0.0)
    sums = long.groupBy("key", "level").agg(
        F.count_if(~test).alias("n"), F.sum(F.when(~test, r)).alias("S"), F.count_if(test).alias("m"),
        F.coalesce(F.sum(F.when(test, r)), zero).alias("T"), F.coalesce(F.sum(F.when(test, r * r)), zero).alias("Q"))
    return sums.withColumn("b", F.coalesce(F.try_divide("S", "n"), zero))


def best_key(scores: dict[str, float], before: float) -> str | None:
    """The key with the lowest error if that is below `before`, else None."""
    lowest = min(scores.values())
    return min(k for k, e in scores.items() if e - lowest < TIE) if before - lowest >= TIE else None


def forward_selection(spark: SparkSession, rows: DataFrame, keys: tuple[str, ...], target: str, mu: float | None, *,
                      store: TableStore) -> DataFrame:
    """(step, key, rmse, chosen) for every key tried at every step.

    `rows` has is_test, the keys and the target. The model starts as the mean `mu`; each step tries all keys that
    are left. It ends with the step that chooses no key or the last one. Without train or test rows, one step
    gives null errors. Only a row per key and step reaches the driver.
    """
    rows = rows.select("is_test", *keys, (F.col(target).cast("double") - F.lit(mu)).alias("_r"))
    start = rows.filter("is_test").agg(F.sqrt(F.avg(F.col("_r") * F.col("_r")))).first()[0]
    left, out, step, before = sorted(keys), [], 1, start
    if start is None:
        return spark.createDataFrame([(1, k, None, False) for k in left], SCHEMA)
    while left:
        levels = store.table(f"step_{step}", lambda: level_scores(rows, left))
        b, m = F.col("b"), F.sum("m")
        errors = levels.groupBy("key").agg(F.sqrt(F.greatest(F.sum(F.col("Q") - 2 * b * F.col("T") + F.col("m") * b * b), F.lit(0.0)) / m)
                                           .alias("rmse"), F.count(F.lit(1)).alias("levels")).collect()
        scores = {r["key"]: r["rmse"] for r in errors}
        chosen = best_key(scores, before)
        out += [(step, k, scores[k], k == chosen) for k in left]
        if chosen is None:
            break
        left, before, step = [k for k in left if k != chosen], scores[chosen], step + 1
        n_levels = next(r["levels"] for r in errors if r["key"] == chosen)
        effects = levels.filter(F.col("key") == chosen).select("level", "b")
        rows = lookup_join(rows.withColumn("_level", F.col(chosen).cast("string")), effects, "_level", {"b": "_b"}, table_rows=n_levels)
        rows = rows.select("is_test", *left, (F.col("_r") - F.col("_b")).alias("_r"))
        if n_levels > MAX_BROADCAST_ROWS:  # a shuffled join is not repeated by later steps
            rows = store.table(f"rows_{step}", lambda r=rows: r)
    return spark.createDataFrame(out, SCHEMA)
