"""Testing a model on the future: for every period, fit on all earlier ones and score that one.

Rows are first collapsed to cells: counts and sums per period and combination of keys. Each cell is
then repeated for every later period, in which it is a training cell, and all periods' models are fitted
together with the period as a grouping key. The number of jobs depends on the number of
keys alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.operators.joins import lookup_join
from effectlab.store import TableStore

#: Pairs of a fold and an effect that take the room of one row of a lookup table.
PAIRS_PER_ROW = 8


def period_cells(rows: DataFrame, period: str, keys: tuple[str, ...], target: str) -> DataFrame:
    """Cells (fold, is_test, keys, n, s, q) of every period that has earlier ones.

    The fold is the period that is tested; n, s and q are the count, sum and sum of squares of the target.
    """
    y = F.col(target).cast("double")
    cells = rows.groupBy(period, *keys).agg(F.count(y).alias("n"), F.sum(y).alias("s"), F.sum(y * y).alias("q"))
    periods = sorted(r[0] for r in rows.select(period).distinct().collect() if r[0] is not None)
    later = F.filter(F.array(*[F.lit(p) for p in periods[1:]]).cast(f"array<{rows.schema[period].dataType.simpleString()}>"),
                     lambda p: p >= F.col(period))
    return cells.select("*", F.explode(later).alias("fold")).select(
        "fold", (F.col("fold") == F.col(period)).alias("is_test"), *keys, "n", "s", "q")


def backtest(rows: DataFrame, period: str, keys: tuple[str, ...], target: str, *, store: TableStore) -> DataFrame:
    """(fold, step, n_train, n_test, rmse) of the mean, then of one more key's effects at each step.

    Effects are mean training residuals per level after all earlier terms; a level without training rows
    has effect 0. Only periods with rows and with earlier ones are tested. Later periods never change a result.
    """
    cells = store.table("cells", lambda: period_cells(rows, period, keys, target))
    n, s, q, test = F.col("n"), F.col("s"), F.col("q"), F.col("is_test")
    means = store.table("means", lambda: cells.filter(~test).groupBy("fold").agg(
        (F.sum("s") / F.sum("n")).alias("mean"), F.sum("n").cast("bigint").alias("n_train")))
    fitted = lookup_join(cells, means, "fold", {"mean": "p0", "n_train": "n_train"}, level="fold")
    for i, key in enumerate(keys, start=1):
        before = F.col(f"p{i - 1}")
        # One row per level with its effects in all folds: few enough rows to look up without shuffling the cells.
        effects = store.table(f"effects_{i}_{key}", lambda f=fitted, b=before, k=key: f.filter(~test).groupBy("fold", k).agg(
            (F.sum(s - n * b) / F.sum("n")).alias("effect")).groupBy(F.col(k).alias("level")).agg(
            F.map_from_entries(F.collect_list(F.struct("fold", "effect"))).alias("effects")))
        size = effects.agg(F.count(F.lit(1)) + F.coalesce(F.sum(F.size("effects")), F.lit(0)) / PAIRS_PER_ROW).first()[0]
        fitted = lookup_join(fitted, effects, key, {"effects": "effects"}, table_rows=size)
        fitted = fitted.withColumn(f"p{i}", before + F.coalesce(F.try_element_at("effects", F.col("fold")), F.lit(0.0))).drop("effects")
    steps = range(len(keys) + 1)
    errors = fitted.filter(test).groupBy("fold").agg(
        F.first("n_train").alias("n_train"), F.sum("n").cast("bigint").alias("n_test"),
        *[F.sum(q - 2 * F.col(f"p{i}") * s + n * F.col(f"p{i}") * F.col(f"p{i}")).alias(f"e{i}") for i in steps])
    rows_of = F.inline(F.array(*[F.struct(F.lit(i + 1).alias("step"), F.sqrt(F.greatest(F.col(f"e{i}"), F.lit(0.0)) / F.col("n_test")).alias("rmse"))
                                 for i in steps]))
    return errors.select("fold", "n_train", "n_test", rows_of).select("fold", "step", "n_train", "n_test", "rmse")
