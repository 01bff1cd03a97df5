"""Latent factors: level ids, and a planted interaction that additive effects cannot explain."""

from effectlab.operators.factors import fit_factors, level_ids
from effectlab.store import TableStore


def test_level_ids_have_no_gaps(spark):
    rows = [(f"place {i % 5000}",) for i in range(12000)] + [(None,), (None,)]
    df = spark.createDataFrame(rows, "place string")
    got = {r.level: r.id for r in level_ids(df, "place").collect()}
    assert sorted(got.values()) == list(range(5001)) and None in got
    assert got == {r.level: r.id for r in level_ids(df.repartition(3), "place").collect()}


def test_factors_find_an_interaction(spark, tmp_path):
    rows = [(f"r{i}", f"c{j}", 5.0 if (i + j) % 2 else -5.0) for i in range(12) for j in range(12)]
    train = spark.createDataFrame(rows, "r string, c string, y double")
    score = fit_factors(train, "r", "c", "y", store=TableStore(spark, str(tmp_path)), rank=2, reg=0.01)
    assert all(abs(x.f - x.y) < 1 for x in score(train, "f").collect())
    unseen = spark.createDataFrame([("new", "c1"), ("r1", None)], "r string, c string")
    assert [x.f for x in score(unseen, "f").collect()] == [0.0, 0.0]
