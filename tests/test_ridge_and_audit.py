"""The joint penalised fit against a dense solve, and spelling variants against pandas."""

import unicodedata

import numpy as np

from effectlab.operators import audit, ridge
from effectlab.store import TableStore


def test_ridge_matches_dense_solve(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(f"c{rng.integers(4)}", f"t{rng.integers(3)}", f"a{rng.integers(9)}", float(rng.integers(0, 20)))
            for _ in range(80)]
    df = spark.createDataFrame(rows, "c string, t string, a string, y double")
    mu = float(np.mean([r[3] for r in rows]))
    got = ridge.fit_ridge(df, "y", ["c", "t", "a"], 5.0, store=TableStore(spark, str(tmp_path)), mu=mu)
    got = {(r.term, r.level): r.effect for r in got.collect()}
    idx = {k: i for i, k in enumerate(sorted(got))}
    A = np.zeros((len(rows), len(idx)))
    for n, r in enumerate(rows):
        for term, v in zip(["c", "t", "a"], r[:3]):
            A[n, idx[(term, v)]] = 1
    b = np.linalg.solve(A.T @ A + 5.0 * np.eye(len(idx)), A.T @ (np.array([r[3] for r in rows]) - mu))
    assert max(abs(got[k] - b[i]) for k, i in idx.items()) < 1e-6


def test_ridge_needs_few_iterations_for_nested_levels(spark, tmp_path):
    # Made-up places nested in countries, with counts far above the penalty.
    rng = np.random.default_rng(5)
    rows = [(f"c{p % 12}", f"p{p}", f"a{rng.integers(5) + p % 12}", float(rng.integers(0, 20)), int(10 ** rng.uniform(1, 4)))
            for p in range(150) for _ in range(3)]
    df = spark.createDataFrame(rows, "c string, p string, a string, y double, n int").selectExpr("c", "p", "a", "y", "explode(sequence(1, n))")
    mu = df.agg({"y": "avg"}).first()[0]
    got = ridge.fit_ridge(df, "y", ["c", "p", "a"], 5.0, store=TableStore(spark, str(tmp_path)), mu=mu, max_iter=60)
    got = {(r.term, r.level): r.effect for r in got.collect()}
    idx = {k: i for i, k in enumerate(sorted(got))}
    A = np.zeros((len(rows), len(idx)))
    for n, r in enumerate(rows):
        for term, v in zip(["c", "p", "a"], r[:3]):
            A[n, idx[(term, v)]] = 1
    w = np.array([r[4] for r in rows])
    b = np.linalg.solve(A.T @ (w[:, None] * A) + 5.0 * np.eye(len(idx)), A.T @ (w * (np.array([r[3] for r in rows]) - mu)))
    assert max(abs(got[k] - b[i]) for k, i in idx.items()) < 1e-6


def test_ridge_is_the_same_with_vectors_in_tables(spark, tmp_path):
    df = spark.createDataFrame([(f"c{i % 3}", f"a{i % 5}", float(i * i % 17)) for i in range(40)], "c string, a string, y double")
    fits = [{(r.term, r.level, r.n): r.effect for r in ridge.fit_ridge(
        df, "y", ["c", "a"], 5.0, store=TableStore(spark, f"{tmp_path}/{m}"), mu=7.0, max_levels=m).collect()} for m in (0, 100)]
    assert fits[0].keys() == fits[1].keys()
    assert max(abs(fits[0][k] - fits[1][k]) for k in fits[0]) < 1e-6


def test_spelling_variants_match_pandas(spark):
    # Made-up place names with padding, case and decomposed accents.
    names = ["Fetü", "Fetü", "FETÜ ", "Fetü", "Nora", "nora\t", "Solo", "Straße", "STRASSE"]
    rows = [("X", n) for n in names] + [("Y", "Nora")]
    df = spark.createDataFrame(rows, "country string, location string")
    got = {(r.country, r.canonical, r.variant): r.n for r in audit.spelling_variants(df, "country", "location").collect()}
    import collections
    counts = collections.Counter(rows)
    forms = collections.defaultdict(set)
    for (c, v) in counts:
        forms[(c, unicodedata.normalize("NFC", v.strip(" \t\r\n")).casefold())].add(v)
    want = {(c, k, v): counts[(c, v)] for (c, k), vs in forms.items() if len(vs) >= 2 for v in vs}
    assert got == want
    assert ("X", "strasse", "Straße") in got


def test_ridge_needs_few_iterations_for_frequent_levels_that_overlap(spark, tmp_path):
    # Made-up opponents in a long chain: each one meets only the next, and often.
    df = spark.range(120).selectExpr("'c' AS c", "concat('a', id div 2) AS a", "concat('b', (id + 1) div 2) AS b",
                                     "cast(id * id % 17 AS double) AS y", "explode(sequence(1, 500))")
    got = ridge.fit_ridge(df, "y", ["c", "a", "b"], 5.0, store=TableStore(spark, str(tmp_path)), mu=7.0, max_iter=25)
    got = {(r.term, r.level): r.effect for r in got.collect()}
    idx = {k: i for i, k in enumerate(sorted(got))}
    A = np.zeros((120, len(idx)))
    for i in range(120):
        for level in (("c", "c"), ("a", f"a{i // 2}"), ("b", f"b{(i + 1) // 2}")):
            A[i, idx[level]] = 1
    b = np.linalg.solve(500 * A.T @ A + 5.0 * np.eye(len(idx)), 500 * A.T @ (np.array([i * i % 17 for i in range(120)]) - 7.0))
    assert max(abs(got[k] - b[i]) for k, i in idx.items()) < 1e-6
