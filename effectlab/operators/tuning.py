"""Choosing a shrinkage penalty.

A sweep over penalties never refits row by row. With residual r = y - mu - offset, keep per
level the fitting sum S and count n, and the validation sum T, sum of squares Q and count m.
With b = S / (n + penalty), the validation squared error of the level is Q - 2bT + m b^2, so

    rmse(penalty) = sqrt( sum over levels of (Q - 2bT + m b^2) / sum over levels of m ).

The level table is expanded once per grid value (levels x grid rows, never rows x grid) and
summed per penalty, so the whole sweep is two aggregations and one join of level tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def penalty_grid(stop: float = 20.0, step: float = 0.25, start: float = 0.0) -> list[float]:
    """start, start + step, ..., stop; each value computed as start + i * step."""
    n = int(round((stop - start) / step))
    return [start + i * step for i in range(n + 1)]


def _resid(target: str, mu: float, offset: Column | str | None) -> Column:
    r = F.col(target).cast("double") - F.lit(mu).cast("double")  # null without train rows
    if offset is not None:
        r = r - (F.col(offset) if isinstance(offset, str) else offset)
    return r


def level_sums(fit_rows: DataFrame, valid_rows: DataFrame, key: str, target: str, mu: float | None, *,
               fit_offset=None, valid_offset=None) -> DataFrame:
    """Per level seen in validation: T, Q, m, and the fitting S and n (null when unseen)."""
    r = _resid(target, mu, fit_offset)
    s = fit_rows.groupBy(key).agg(F.sum(r).alias("S"), F.count(F.lit(1)).alias("n"))
    rv = _resid(target, mu, valid_offset)
    v = valid_rows.groupBy(key).agg(F.sum(rv).alias("T"), F.sum(rv * rv).alias("Q"),
                                    F.count(F.lit(1)).alias("m"), F.count(rv).alias("m_known"))
    s = s.withColumnRenamed(key, "_lvl")
    return v.join(s, v[key].eqNullSafe(s["_lvl"]), "left").drop("_lvl")


def sweep_from_sums(spark: SparkSession, sums: DataFrame, grid: list[float], *,
                    unseen: str = "zero") -> DataFrame:
    """(penalty, rmse) for every grid value, from :func:`level_sums`.

    A level absent from the fitting rows has effect 0 (``unseen="zero"``) or makes every
    rmse null (``"null"``), as does a null residual. No validation rows give null rmse.
    """
    g = sums.select("*", F.explode(F.array(*[F.lit(float(x)) for x in grid])).alias("penalty"))
    b = F.when(F.col("n").isNull(), F.lit(0.0) if unseen == "zero" else F.lit(None).cast("double")) \
        .otherwise(F.col("S") / (F.col("n") + F.col("penalty")))
    sse = F.col("Q") - F.lit(2.0) * b * F.col("T") + F.col("m") * b * b
    sse = F.when(F.col("m_known") == F.col("m"), sse)
    per = g.groupBy("penalty").agg(
        F.sum(sse).alias("_sse"), F.sum("m").alias("_m"),
        (F.count(sse) == F.count(F.lit(1))).alias("_complete"))
    curve = per.select("penalty", F.when(F.col("_complete") & (F.col("_m") > 0),
                                         F.sqrt(F.greatest(F.col("_sse"), F.lit(0.0)) / F.col("_m"))
                                         ).alias("rmse"))
    axis = spark.createDataFrame([(float(x),) for x in grid], "penalty double")
    return axis.join(F.broadcast(curve) if len(grid) <= 100_000 else curve, "penalty", "left") \
        .select("penalty", "rmse")


def penalty_sweep(spark: SparkSession, fit_rows: DataFrame, valid_rows: DataFrame, key: str,
                  target: str, mu: float, grid: list[float], *, fit_offset=None,
                  valid_offset=None, unseen: str = "zero") -> DataFrame:
    """Validation RMSE of mu + offset + shrunk effect of `key`, at every penalty of `grid`."""
    sums = level_sums(fit_rows, valid_rows, key, target, mu,
                      fit_offset=fit_offset, valid_offset=valid_offset)
    return sweep_from_sums(spark, sums, grid, unseen=unseen)


def best_penalty(curve: DataFrame, value: str = "rmse", penalty: str = "penalty") -> DataFrame:
    """The row with the smallest non-null `value`; the smaller penalty wins a tie. No row if none."""
    return curve.filter(F.col(value).isNotNull()).orderBy(value, penalty).limit(1)


def fold_of(id_col: str, k: int = 5, salt: str = "fold"):
    """Fold of a row: the first 8 hex digits of md5("<salt>:<id>") as an unsigned number, mod k."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), F.col(id_col).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(k)).cast("int")


def kfold_penalty_curve(spark: SparkSession, rows: DataFrame, key: str, target: str, id_col: str,
                        grid: list[float], k: int = 5) -> DataFrame:
    """(penalty, cv_rmse): k-fold cross-validated RMSE of mean + shrunk effect of `key`.

    For fold f the model is fitted on the rows outside f (their own mean) and scores the rows
    of f; cv_rmse pools the squared errors of all rows. Everything follows from per
    (fold, level) counts and sums: rows outside f are the level's totals minus fold f's.
    """
    y = F.col(target).cast("double")
    per = rows.select(key, y.alias("_y"), fold_of(id_col, k).alias("fold")).groupBy("fold", key).agg(
        F.count(F.lit(1)).alias("m"), F.sum("_y").alias("sy"), F.sum(F.col("_y") * F.col("_y")).alias("sy2"))
    level = per.groupBy(key).agg(F.sum("m").alias("n_all"), F.sum("sy").alias("sy_all")) \
        .withColumnRenamed(key, "_lvl")
    folds = per.groupBy("fold").agg(F.sum("m").alias("n_f"), F.sum("sy").alias("sy_f"))
    totals = folds.agg(F.sum("n_f").alias("n"), F.sum("sy_f").alias("sy")).first()
    if totals is None or not totals.n:
        return spark.createDataFrame([(float(x), None) for x in grid], "penalty double, cv_rmse double")
    # One row per fold, at most k rows.
    folds = folds.select("fold", F.try_divide(F.lit(float(totals.sy)) - F.col("sy_f"),
                                               F.lit(int(totals.n)) - F.col("n_f")).alias("mu_f"))
    j = per.join(level, per[key].eqNullSafe(level["_lvl"]), "left").join(F.broadcast(folds), "fold")
    out_n = F.col("n_all") - F.col("m")
    s = (F.col("sy_all") - F.col("sy")) - F.col("mu_f") * out_n
    g = j.select("m", "sy", "sy2", "mu_f", out_n.alias("out_n"), s.alias("s"),
                 F.explode(F.array(*[F.lit(float(x)) for x in grid])).alias("penalty"))
    b = F.when(F.col("out_n") > 0, F.col("s") / (F.col("out_n") + F.col("penalty"))).otherwise(F.lit(0.0))
    a = F.col("mu_f") + b
    sse = F.col("sy2") - F.lit(2.0) * a * F.col("sy") + F.col("m") * a * a
    curve = g.groupBy("penalty").agg(F.sum(sse).alias("_sse")).select(
        "penalty", F.sqrt(F.greatest(F.col("_sse"), F.lit(0.0)) / F.lit(int(totals.n))).alias("cv_rmse"))
    axis = spark.createDataFrame([(float(x),) for x in grid], "penalty double")
    return axis.join(F.broadcast(curve), "penalty", "left").select("penalty", "cv_rmse")
