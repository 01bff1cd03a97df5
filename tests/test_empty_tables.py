"""Reports over empty tables, and groups without any known value, have defined results."""

import tempfile

import pytest
from pyspark.sql import functions as F

from effectlab.operators import tuning
from effectlab.plans import queries as Q


@pytest.fixture(scope="module")
def empty(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="empty-", dir="/tmp")
    for name in ("conflict_events", "countries"):
        rows = spark.read.parquet(f"{sf_small}/{name}.parquet")
        (rows.limit(0) if name == "conflict_events" else rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_models_without_events(spark, empty):
    assert [r.rmse for r in Q.country_effect_model(spark, empty).collect()] == [None, None]
    curve = Q.penalty_sweep(spark, empty).collect()
    assert len(curve) == 81 and all(r.rmse is None for r in curve)
    assert Q.best_penalty(spark, empty).count() == 0
    assert [r.rmse for r in Q.model_comparison(spark, empty).collect()] == [None] * 10
    assert Q.effect_model_per_continent(spark, empty).count() == 0


def test_all_rows_in_one_fold(spark):
    rows = spark.range(1).select(F.col("id").alias("event_id"), F.lit("a").alias("country"), F.lit(3).alias("y"))
    curve = tuning.kfold_penalty_curve(spark, rows, "country", "y", "event_id", [0.0, 1.0]).collect()
    assert [r.penalty for r in sorted(curve)] == [0.0, 1.0]
