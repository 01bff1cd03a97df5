"""Latent factors on top of the additive model, with Spark MLlib's ALS.

The additive model explains a level's average; latent factors explain how a pair of keys
interacts (a country with an actor, say). ALS factorises the train residuals of the additive
model over (row key, column key) pairs, alternating distributed least-squares solves over
blocks of both sides. Prediction is the additive prediction plus the dot product of the two
factor vectors, 0 for a level unseen in train.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectlab.operators.joins import lookup_join
from effectlab.store import TableStore

#: Groups in which levels are numbered side by side.
BUCKETS = 4096


def level_ids(rows: DataFrame, key: str) -> DataFrame:
    """Every distinct value of `key` as level, with an integer id counted from 0 without gaps.

    ALS needs integers. Levels are numbered within hash buckets, and only the sizes of the
    buckets are added up in one place, so labels stay on the executors. Ids do not depend on
    partitioning. A null is a level like any other.
    """
    bucket = F.pmod(F.xxhash64("level"), F.lit(BUCKETS)).alias("bucket")
    levels = rows.select(F.col(key).alias("level")).distinct().select("level", bucket)
    before = F.sum("count").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = levels.groupBy("bucket").count().select("bucket", F.coalesce(before, F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("level")) - 1
    return levels.select("level", "bucket", place.alias("place")).join(F.broadcast(starts), "bucket").select(
        "level", (F.col("start") + F.col("place")).cast("int").alias("id"))


def fit_factors(train: DataFrame, row_key: str, col_key: str, residual: str, *, store: TableStore,
                rank: int = 4, reg: float = 0.5, iterations: int = 10, seed: int = 1):
    """Fit ALS to `residual` on (row_key, col_key); returns a scoring function.

    The tables of level ids are written to `store`.
    """
    ids = {k: store.table(f"ids-{k}", lambda k=k: level_ids(train, k)) for k in (row_key, col_key)}
    counts = {k: t.count() for k, t in ids.items()}

    def indexed(rows: DataFrame) -> DataFrame:
        for k, name in ((row_key, "_u"), (col_key, "_i")):
            rows = lookup_join(rows, ids[k], k, {"id": name}, table_rows=counts[k])
        return rows.withColumns({c: F.coalesce(c, F.lit(-1)) for c in ("_u", "_i")})  # -1 has no factors

    als = ALS(userCol="_u", itemCol="_i", ratingCol=residual, rank=rank, regParam=reg,
              maxIter=iterations, seed=seed, coldStartStrategy="nan", nonnegative=False)
    model = als.fit(indexed(train).select("_u", "_i", F.col(residual).cast("float").alias(residual)))

    def score(rows: DataFrame, output: str = "factor") -> DataFrame:
        pred = model.transform(indexed(rows)).withColumnRenamed("prediction", "_f")
        return pred.withColumn(output, F.when(F.isnan("_f"), F.lit(0.0)).otherwise(F.col("_f").cast("double"))) \
            .drop("_u", "_i", "_f")
    return score
