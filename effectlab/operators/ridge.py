"""Jointly fitted additive effects: penalised least squares over all keys at once.

Minimise  sum over rows (r - sum_k b_k[row])^2 + penalty * sum of all b^2,  r = y - mu.

With A the one-hot design (one column per (key, level), one 1 per key in each row), the
minimiser solves (A'A + penalty I) b = A'r. It is found by conjugate gradients with the
Jacobi preconditioner (level count + penalty), without ever forming A'A:

* rows are first compressed to distinct key combinations with their weight and residual sum
  (the exact sufficient statistics of the loss), written once;
* levels are numbered, and the combinations are kept in the tasks as arrays of these numbers. One product
  A'A v is then a lookup and a sum inside each task, and a sum of one short vector per task;
* next to the level counts, the preconditioner solves a small coarse problem: one unknown for each of the most
  frequent levels, and one per key and level of the first key, shared by the other levels that mostly occur there.
  Frequent levels that occur together, and levels nested in others, like places in countries, otherwise need many
  times the iterations as counts grow.

Vectors of one number per level are short as long as the levels could also be broadcast. With more levels than
that, the vectors are columns of a table with one row per (key, level), written each iteration to a new folder
under the store, and each product is a join and an aggregation.

Because A'A is positive semi-definite, the smallest eigenvalue of the system is at least the
penalty, so |b - b*| <= |residual| / penalty. Iteration stops once that bound is below `tol`.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from effectlab.store import TableStore

#: Levels of the first key, the most frequent ones, that have their own unknowns in the coarse problem.
COARSE_LEVELS = 200
#: Levels of any key, the most frequent ones, that have an unknown of their own there.
OWN_LEVELS = 2000
#: Vectors of up to this many numbers are collected from every task.
SHORT_VECTOR = 100_000


def _solve_in_arrays(combos: DataFrame, params: DataFrame, keys: list[str], penalty: float, n_params: int,
                     store: TableStore, tol: float, max_iter: int) -> DataFrame:
    """(term, level, effect, n), with one number per level on the driver and all combinations in tasks."""
    spark = params.sparkSession
    levels = store.table("levels", lambda: spark.createDataFrame(
        params.select("term", "level", "n", "res").rdd.zipWithIndex().map(lambda p: (*p[0], p[1])),
        "term string, level string, n bigint, rhs double, id int"))

    def numbered() -> DataFrame:
        rows = combos
        for i, k in enumerate(keys):
            rows = lookup_join(rows, levels.filter(F.col("term") == k), f"_l{i}", {"id": f"i{i}"}, table_rows=n_params)
        return rows.select(*[f"i{i}" for i in range(len(keys))], F.col("w").cast("double").alias("w"))
    rows = store.table("numbered", numbered)
    # Where each level mostly occurs, by the first key.
    met = rows.select("w", F.col("i0").alias("home"), F.explode(F.array(*[f"i{i}" for i in range(len(keys))])).alias("id"))
    homes = met.groupBy("id", "home").agg(F.sum("w").alias("w")).groupBy("id").agg(F.max_by("home", F.struct("w", "home")).alias("home"))
    place = F.array_position(F.array(*map(F.lit, keys)), F.col("term"))
    found = np.array(levels.join(homes, "id").select("id", place, "home", "n", "rhs").collect(), dtype=float)
    _, place, home, n, rhs = found[found[:, 0].argsort()].T
    first = np.flatnonzero(place == 1)
    home[~np.isin(home, first[np.argsort(-n[first])][:COARSE_LEVELS])] = -1
    group = place * (n_params + 1) + home
    own = np.argsort(-n)[:OWN_LEVELS]
    group[own] = -1 - np.arange(len(own))
    _, group = np.unique(group, return_inverse=True)
    n_groups, n_keys = int(group.max()) + 1, len(keys)

    def packed(batches):
        for b in batches:
            *at, w = (c.to_numpy() for c in b.columns)
            yield pa.RecordBatch.from_pydict({"at": [np.stack(at).tobytes()], "w": [w.tobytes()]})

    def joined(parts):
        parts = list(parts)
        if parts:
            yield (np.concatenate([np.frombuffer(r.at, "int32").reshape(n_keys, -1) for r in parts], axis=1),
                   np.concatenate([np.frombuffer(r.w) for r in parts]))
    context = spark.sparkContext
    blocks = rows.repartition(context.defaultParallelism).mapInArrow(packed, "at binary, w binary").rdd.mapPartitions(
        joined).persist(StorageLevel.MEMORY_AND_DISK)

    def summed(values: np.ndarray, part) -> np.ndarray:
        """The sum over all blocks of part(levels, weights, values)."""
        shared = context.broadcast(values)
        # Short vectors go straight to the driver; long ones are first added up in tasks.
        depth = 1 if n_params <= SHORT_VECTOR else 2
        total = blocks.map(lambda block: part(*block, shared.value)).treeReduce(np.add, depth)
        shared.destroy()
        return total

    def product(at, w, v):
        each = w * sum(v[a] for a in at)
        return sum(np.bincount(a, each, n_params) for a in at)

    def coarse(block):
        at, w = block
        met = sum(np.bincount(group[a] * n_groups + group[b], w, n_groups ** 2) for a in at for b in at)
        return [(i, row) for i, row in enumerate(met.reshape(n_groups, n_groups)) if row.any()]

    diag = n + penalty
    diag[own] = math.inf  # solved in the coarse problem alone
    # Its rows are added up in tasks, so that the driver gets one matrix, not one for every block.
    lines = dict(blocks.flatMap(coarse).reduceByKey(np.add).collect())
    inverse = np.linalg.inv(np.stack([lines[i] for i in range(n_groups)]) + penalty * np.diag(np.bincount(group)))
    x, res, p, rz, it = np.zeros(n_params), rhs, np.zeros(n_params), math.inf, 0
    while np.linalg.norm(res) / penalty > tol:
        if it == max_iter:
            raise RuntimeError(f"not solved to {tol:g} after {max_iter} iterations")
        it += 1
        z = res / diag + (inverse @ np.bincount(group, res, n_groups))[group]
        rz, before = res @ z, rz
        p = z + rz / before * p
        q = summed(p, product) + penalty * p
        alpha = rz / (p @ q)
        x, res = x + alpha * p, res - alpha * q
    blocks.unpersist()
    effects = spark.createDataFrame(list(enumerate(x.tolist())), "id int, effect double")
    return levels.join(effects, "id").select("term", "level", "effect", "n")


def _matvec(combos: DataFrame, params: DataFrame, keys: list[str], col: str, penalty: float,
            n_params: int) -> DataFrame:
    """(term, level, q): (A'A + penalty I) v for v = params[col]."""
    rows = combos
    total = F.lit(0.0)
    for i, k in enumerate(keys):
        v = params.filter(F.col("term") == k).select("level", F.col(col).alias("_v"))
        rows = lookup_join(rows, v, f"_l{i}", {"_v": f"_v{i}"}, table_rows=n_params)
        total = total + F.coalesce(F.col(f"_v{i}"), F.lit(0.0))
    weighted = rows.select((F.col("w") * total).alias("_ws"), F.inline(F.array(*[
        F.struct(F.lit(k).alias("term"), F.col(f"_l{i}").alias("level")) for i, k in enumerate(keys)])))
    back = weighted.groupBy("term", "level").agg(F.sum("_ws").alias("_ata"))
    return params.join(back, ["term", "level"], "left").select(
        "term", "level", (F.coalesce(F.col("_ata"), F.lit(0.0)) + F.lit(penalty) * F.col(col)).alias("q"))


def fit_ridge(train: DataFrame, target: str, keys, penalty: float, *, store: TableStore,
              mu: float, tol: float = 1e-8, max_iter: int = 5000, max_levels: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """(term, level, effect, n) minimising the penalised squared error; see module doc.

    With more than `max_levels` levels, vectors are kept in tables. Raises if `max_iter` iterations do not reach `tol`.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    keys = list(keys)
    r = F.col(target).cast("double") - F.lit(mu)
    combos = store.table("combos", lambda: train.groupBy(
        *[F.col(k).cast("string").alias(f"_l{i}") for i, k in enumerate(keys)]).agg(
        F.count(F.lit(1)).alias("w"), F.sum(r).alias("sr")))
    long = combos.select("w", "sr", F.inline(F.array(*[
        F.struct(F.lit(k).alias("term"), F.col(f"_l{i}").alias("level")) for i, k in enumerate(keys)])))
    base = long.groupBy("term", "level").agg(F.sum("w").alias("n"), F.sum("sr").alias("rhs"))
    # x = 0, residual = rhs, z = residual / diag, direction = z.
    params = store.table("start", lambda: base.select(
        "term", "level", F.col("n").cast("bigint").alias("n"),
        (F.col("n") + F.lit(penalty)).alias("diag"), F.lit(0.0).alias("x"),
        F.col("rhs").alias("res"), (F.col("rhs") / (F.col("n") + F.lit(penalty))).alias("z"),
        (F.col("rhs") / (F.col("n") + F.lit(penalty))).alias("p")))
    n_params = params.count()
    if 0 < n_params <= max_levels:
        return _solve_in_arrays(combos, params, keys, penalty, n_params, store, tol, max_iter)
    s = params.agg(F.sum(F.col("res") * F.col("z")).alias("rz"),
                   F.sum(F.col("res") * F.col("res")).alias("rr")).first()
    rz, rr = float(s.rz or 0.0), float(s.rr or 0.0)
    spark = train.sparkSession
    scratch = f"{store.root}/iterates-{uuid.uuid4().hex}"
    schema = params.schema

    def written(df: DataFrame, name: str, df_schema=None) -> DataFrame:
        # A written table, read back with its schema, ends the plan: checkpoint() would keep
        # the origin plan and let it grow with every iteration.
        path = f"{scratch}/{name}"
        df.write.parquet(path)
        return spark.read.schema(df_schema or df.schema).parquet(path)

    it = 0
    while math.sqrt(rr) / penalty > tol:
        if it == max_iter:
            raise RuntimeError(f"not solved to {tol:g} after {max_iter} iterations")
        it += 1
        q = written(_matvec(combos, params, keys, "p", penalty, n_params), f"q{it:05d}")
        j = params.join(q, ["term", "level"])
        alpha = rz / float(j.agg(F.sum(F.col("p") * F.col("q"))).first()[0])
        res = F.col("res") - F.lit(alpha) * F.col("q")
        upd = j.select("term", "level", "n", "diag", (F.col("x") + F.lit(alpha) * F.col("p")).alias("x"),
                       res.alias("res"), (res / F.col("diag")).alias("z"), "p")
        s = upd.agg(F.sum(F.col("res") * F.col("z")).alias("rz"),
                    F.sum(F.col("res") * F.col("res")).alias("rr")).first()
        rz_new, rr = float(s.rz), float(s.rr)
        beta = rz_new / rz
        rz = rz_new
        params = written(upd.select("term", "level", "n", "diag", "x", "res", "z",
                                    (F.col("z") + F.lit(beta) * F.col("p")).alias("p")),
                         f"x{it:05d}", schema)
    return params.select("term", "level", F.col("x").alias("effect"), "n")
