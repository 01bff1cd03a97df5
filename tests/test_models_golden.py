"""The ten models, the sweep and the histograms on a twelve-row table with a given split,
against values worked out with exact fractions."""

import pytest
from pyspark.sql import functions as F

from effectlab.operators import tuning
from effectlab.plans.study import FatalityStudy
from effectlab.store import TableStore

ROWS = [
    (1, False, "A", "battle", "L1", "X", "P", 0), (2, False, "A", "riot", "L1", "Y", "Q", 2),
    (3, False, "A", "battle", "L2", "X", "Q", 4), (4, False, "B", "battle", "L3", "Y", "P", 10),
    (5, False, "B", "riot", "L3", "Z", "P", 6), (6, False, "C", "riot", "L4", "Z", "Q", 2),
    (7, True, "A", "battle", "L1", "X", "P", 1), (8, True, "A", "riot", "L1", "Y", "Q", 4),
    (9, True, "A", "battle", "L2", "Y", "Q", 3), (10, True, "B", "battle", "L3", "X", "Q", 9),
    (11, True, "B", "riot", "L3", "Z", "P", 5), (12, True, "C", "riot", "L2", "Z", "P", 3),
]
SCHEMA = ("event_id bigint, is_test boolean, country string, event_type string, location string, "
          "actor1 string, actor2 string, fatalities int")

EXPECTED = {
    "train": [2.483277, 1.683251, 1.748015, 1.850926, 1.638653, 1.657382, 1.467250, 1.920211, 1.592115, 1.540430],
    "holdout": [2.483277, 1.683251, 1.666667, 1.433721, 1.278381, 1.137533, 1.467250, 1.449396, 1.190395, 1.037672],
    "as_written": [2.483277, 1.683251, 1.666667, 1.433721, 1.278381, 1.137533, 1.467250, 1.449396, 1.254800, 1.047486],
}


class GivenSplit(FatalityStudy):
    """The study's models over a table whose split is given."""

    def __init__(self, spark, rows, root):
        super().__init__(spark, root, base_store=TableStore(spark, root))
        self._rows = rows

    def split_rows(self):
        return self._rows


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    rows = spark.createDataFrame(ROWS, SCHEMA).withColumn("stratum", F.lit(0))
    return GivenSplit(spark, rows, str(tmp_path_factory.mktemp("golden")))


@pytest.mark.parametrize("mode", ["train", "holdout", "as_written"])
def test_ten_models(study, mode):
    got = {r.step: r.rmse for r in study.comparison(mode).collect()}
    assert [round(got[i], 6) for i in range(1, 11)] == pytest.approx(EXPECTED[mode], abs=1e-6)


def test_mean_and_country_effects(study):
    assert study.mu == pytest.approx(4.0)
    country = {r.level: r.effect for r in study.ladder_a("train").tables[0].collect()}
    assert country == pytest.approx({"A": -2.0, "B": 4.0, "C": -2.0})


def test_event_type_effects_train_and_holdout(study):
    train = {r.level: r.effect for r in study.ladder_a("train").tables[1].collect()}
    hold = {r.level: r.effect for r in study.ladder_a("holdout").tables[1].collect()}
    assert train == pytest.approx({"battle": 2 / 3, "riot": -2 / 3})
    assert hold == pytest.approx({"battle": 1 / 3, "riot": 0.0}, abs=1e-12)


def test_sweep_and_best_penalty(study):
    curve = {r.penalty: r.rmse for r in study.sweep().collect()}
    assert len(curve) == 81
    for pen, value in [(0.0, 1.683251), (0.5, 1.488464), (0.75, 1.467250), (1.0, 1.470387), (20.0, 2.267033)]:
        assert curve[pen] == pytest.approx(value, abs=1e-6)
    assert study.best_penalty == 0.75
    shrunk = {r.level: r.effect for r in study.ladder_b("train").tables[0].collect()}
    assert shrunk == pytest.approx({"A": -8 / 5, "B": 32 / 11, "C": -8 / 7})


def test_unseen_country_zero_or_null(spark, tmp_path):
    extra = ROWS + [(13, True, "D", "riot", "L9", "W", "P", 7)]
    rows = spark.createDataFrame(extra, SCHEMA).withColumn("stratum", F.lit(0))
    study = GivenSplit(spark, rows, str(tmp_path))
    assert {r.step: r.rmse for r in study.comparison("train").collect()}[2] == pytest.approx(1.927248, abs=1e-6)
    assert {r.step: r.rmse for r in study.comparison("as_written").collect()}[2] is None
    curve = tuning.penalty_sweep(spark, study.train(), study.test(), "country", "fatalities", study.mu,
                                 [0.0, 1.0], unseen="null")
    assert all(r.rmse is None for r in curve.collect())
    assert tuning.best_penalty(curve).count() == 0


def test_shrinkage_never_grows_and_equals_plain_at_zero(study, spark):
    train = study.train()
    plain = {r.level: r.effect for r in study.ladder_a("train").tables[0].collect()}
    curve = tuning.level_sums(train, study.test(), "country", "fatalities", study.mu)
    for r in curve.collect():
        if r.n:
            assert abs(r.S / (r.n + 3.0)) <= abs(plain[r.country]) + 1e-12
            assert r.S / r.n == pytest.approx(plain[r.country])
