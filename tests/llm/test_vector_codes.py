"""Vector codes against a plain search of all entries."""

import math

import numpy as np
import pytest

from effectlab.llm.ball_codes import Codebook, encode_vectors


def _plain(rows, parts, entries, rounds):
    """rows: (id, vector), ascending. Codes, errors and codebooks by comparing every part with every entry."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            taken = [[] for _ in book]
            for v in cut.values():
                taken[best(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(t) for c in zip(*t)] if t else e for t, e in zip(taken, book)]
    found = {i: [best(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("spread", [1.0, 0.002, 1000.0])
def test_codes_match_a_plain_search(spark, spread):
    # Made-up vectors around few centres; a small spread gives many ties and equal entries.
    make = np.random.default_rng(3)
    vectors = (make.normal(size=(12, 8))[make.integers(0, 12, 400)] + make.normal(scale=0.1, size=(400, 8))) * spread
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(5)
    coded, books = encode_vectors(df, entries=20, rounds=3)
    want, want_books = _plain(rows, 4, 20, 3)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == want
    assert books.tolist() == want_books


def test_balls_skip_no_nearer_entry():
    make = np.random.default_rng(0)
    entries, parts = make.integers(-9, 9, (30, 3)), make.integers(-12, 12, (500, 3))
    all_away = ((parts[:, None] - entries) ** 2).sum(2)
    for start in range(0, 30, 7):
        codes, away = Codebook(entries).nearest(parts, np.full(500, start))
        assert (codes == all_away.argmin(1)).all() and (away == all_away.min(1)).all()


def test_odd_vectors(spark):
    rows = [(1, [0.5] * 8, "a"), (1, [0.5] * 8, "a"), (2, None, "b"), (3, [1.0, None] * 4, "c"), (4, [float("nan")] * 8, "d"),
            (5, [float("inf")] * 8, "e"), (None, [1e30] * 8, None), (6, [0.5] * 3, "f"), (7, [], "g")]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, code string")
    coded, _ = encode_vectors(df.withColumnRenamed("code", "rows"))
    got = coded.collect()
    assert sorted((r.vec_id or 0, r.rows or "") for r in got) == [(0, ""), (1, "a"), (1, "a"), (6, "f"), (7, "g")]
    assert {r.error for r in got} == {0}
    assert encode_vectors(df.limit(0))[0].collect() == []
