"""The approximate reports stay within their stated error bounds of exact answers."""

import math

from pyspark.sql import functions as F

from effectlab.operators.approx import approx_distinct_counts


def _rank_ok(values, v, p, slack):
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    target = p * len(values)
    return below - slack <= target <= upto + slack


def test_distinct_counts_come_from_sketches(spark):
    rows = spark.range(0, 400_000, 1, 16).select(
        F.when(F.col("id") % 999 > 0, (F.col("id") % 999).cast("string")).alias("few"), (F.col("id") % 120_000).alias("many"),
        F.when(F.col("id") % 2 == 0, "").otherwise("x").alias("two"))
    counts = approx_distinct_counts(rows, ("few", "many", "two"))
    got = {r.term: r.n_levels_est for r in counts.collect()}
    assert got["few"] == 999 and got["two"] == 2 and abs(got["many"] - 120_000) <= 0.05 * 120_000
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan  # tasks hand on sketches, not values
    assert {r.n_levels_est for r in approx_distinct_counts(rows.limit(0), ("few", "two")).collect()} == {0}
