"""The stratified holdout: exact counts, repeatability and independence from partitioning."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from effectlab.operators.split import quantile_breaks, stratified_holdout


def _split(spark, targets, parts=3, **kw):
    df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(targets)], "id bigint, y int").repartition(parts)
    return {r.id: (r.stratum, r.is_test) for r in stratified_holdout(df, "id", "y", **kw).collect()}


def test_golden_breaks_and_strata(spark):
    targets = [0, 2, 4, 10, 6, 2, 1, 4, 3, 9, 5, 3]
    df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(targets)], "id bigint, y int")
    assert quantile_breaks(df, "y") == [0, 2, 3.5, 5.25, 10]
    got = _split(spark, targets)
    sizes = [sum(1 for s, _ in got.values() if s == k) for k in range(4)]
    assert sizes == [4, 2, 3, 3]
    assert [sum(1 for s, t in got.values() if s == k and t) for k in range(4)] == [1, 1, 1, 1]


def test_tied_quantiles_collapse(spark):
    targets = [0] * 12 + [1] * 3 + [2] * 2 + [5, 9, 30]
    df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(targets)], "id bigint, y int")
    assert quantile_breaks(df, "y") == [0, 1.25, 30]
    got = _split(spark, targets)
    assert sorted(sum(1 for s, t in got.values() if s == k and t) for k in (0, 1)) == [1, 2]


def test_matches_md5_order(spark):
    import hashlib
    targets = [7] * 50
    got = _split(spark, targets)
    order = sorted(range(1, 51), key=lambda i: (hashlib.md5(f"1:{i}".encode()).hexdigest(), i))
    assert {i for i, (_, t) in got.items() if t} == set(order[:5])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(-3, 40), min_size=1, max_size=120), st.integers(1, 6))
def test_exact_counts_and_partitioning(spark, targets, parts):
    one = _split(spark, targets, parts=1)
    many = _split(spark, targets, parts=parts, bucket_digits=1)
    assert one == many
    assert set(one) == set(range(1, len(targets) + 1))
    for k in {s for s, _ in one.values()}:
        n = sum(1 for s, _ in one.values() if s == k)
        assert sum(1 for s, t in one.values() if s == k and t) == math.ceil(n / 10)


def test_constant_target_is_one_stratum(spark):
    got = _split(spark, [3] * 25)
    assert {s for s, _ in got.values()} == {0}
    assert sum(t for _, t in got.values()) == 3


def test_changing_test_targets_never_changes_train_fit(spark, tmp_path):
    from effectlab.operators.effects import Term, fit_additive
    from effectlab.store import TableStore
    train = spark.createDataFrame([("a", 1), ("a", 3), ("b", 5)], "k string, y int")
    t1 = spark.createDataFrame([("a", 100)], "k string, y int")
    t2 = spark.createDataFrame([("a", -7)], "k string, y int")
    fits = [fit_additive(train, "y", [Term("k")], store=TableStore(spark, str(tmp_path / n)), holdout=h)
            for n, h in (("one", t1), ("two", t2))]
    a, b = ({r.level: r.effect for r in f.tables[0].collect()} for f in fits)
    assert a == b
