"""Classifiers by held-out accuracy, vector search by recall, personal data by plain patterns."""

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from effectlab.llm import byte_cnn, multi_index, nb_svm, pii_segments
from effectlab.llm.pii_patterns import pattern_spans


def _documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").withColumn(
        "held_out", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0)


def test_language_of_held_out_texts(spark, sf_mid):
    docs = _documents(spark, sf_mid)
    network = byte_cnn.fit_languages(docs.filter("not held_out"))
    got = byte_cnn.with_language(docs.filter("held_out"), network).select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "x" * 100_000)], "doc_id int, text string")
    rows = {r.doc_id: r for r in byte_cnn.with_language(odd, network).collect()}
    assert all(rows[i].lang_pred == "und" for i in (1, 2, 3)) and 0 <= rows[4].score <= 1
    assert byte_cnn.fit_languages(docs.limit(0)).languages == ["und"]


def test_quality_of_held_out_texts(spark, sf_mid):
    docs = _documents(spark, sf_mid)
    model = nb_svm.fit_quality(docs.filter("not held_out"))
    got = nb_svm.with_score(docs.filter("held_out"), model).select("quality", "score").collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in got) >= 0.95 * len(got)
    odd = spark.createDataFrame([(None,), ("",), ("é" * 50_000,)], "text string")
    assert all(0 <= r.score <= 1 for r in nb_svm.with_score(odd, model).collect())
    assert nb_svm.fit_quality(docs.limit(0)).score("any text") == 0.5
    labelled = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "good words", 1), (4, "more good words", 1)],
                                     "doc_id int, text string, quality int")
    assert spark.conf.get("spark.sql.execution.arrow.pyspark.enabled") == "false"
    few = nb_svm.fit_quality(labelled)
    assert few.score("good words") > 0.5 > few.score("")


def test_dual_solver_against_plain_descent():
    make = np.random.default_rng(1)
    points, good = make.normal(size=(60, 4)), make.integers(0, 2, 60)
    weights = nb_svm.fit_hinge([np.arange(4)] * 60, list(points), good, 4, passes=2000, tolerance=1e-9)

    def loss(w):
        return w @ w / 2 + np.maximum(0, 1 - np.where(good, 1, -1) * (points @ w)).sum()

    assert all(loss(weights) <= loss(weights + make.normal(scale=s, size=4)) for s in (1, 0.1, 0.01, 1e-3) for _ in range(200))


def test_every_language_is_learned(spark, monkeypatch):
    # Made-up texts in three scripts, one of them rare.
    texts = [("de", "der die das und ")] * 300 + [("ru", "это так и вот ")] * 300 + [("el", "αυτό είναι ένα ")] * 3
    docs = spark.createDataFrame([(i, x, t * 40) for i, (x, t) in enumerate(texts)], "doc_id int, lang string, text string")
    network = byte_cnn.fit_languages(docs, max_rows=60)
    assert network.languages == ["de", "el", "ru"]


def test_neighbours(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16)).round(3)
    vectors[100:400] = vectors[0]  # one vector with many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [None] * 16), (9400, [1.0])]
    table = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<double>")
    got = multi_index.nearest_neighbours(table, F.col("vec_id") % 100 == 0, k=10).toPandas()
    assert len(got) == 300 and not set(got.query_id) & {r[0] for r in odd}
    hits = 0
    for query, found in got.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        found = found.sort_values("rank")
        assert np.allclose(found.score, distance[found.vec_id])
        if query < 400:  # ties between copies go to the smaller id
            assert query in (0, 100, 200, 300) and found.vec_id.tolist() == best.tolist()
        hits += len(set(best) & set(found.vec_id))
    assert hits >= 0.9 * 300
    exact = multi_index.nearest_neighbours(table, F.col("vec_id") % 100 == 0, k=10, visit_share=1.0).toPandas()
    for query, found in exact.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        assert found.sort_values("rank").vec_id.tolist() == np.lexsort((np.arange(3000), distance))[:10].tolist()
    assert multi_index.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_patterns_equal_plain_search():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def passes(kind, text):
        digits = [int(c) for c in text if c in "0123456789"]
        if kind == "ip":
            return all(int(p) < 256 for p in text.split("."))
        if kind == "card":
            total = sum(d if i % 2 == 0 else sum(map(int, str(2 * d))) for i, d in enumerate(reversed(digits)))
            return 16 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    rng = random.Random(0)
    parts = ["1", "22", "255", "4111111111111111", "@", "a", ".", ".", "-", " ", "+", "+1", "(", ")", "b.c", "é", "256", "0005"]
    for _ in range(20_000):  # made-up mixtures of digits and marks
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        want = [(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text) if passes(k, m[0])]
        assert pattern_spans(text) == want, text


def test_personal_data_is_masked(spark, sf_mid):
    model = pii_segments.fit_segments(spark.read.parquet(f"{sf_mid}/documents.parquet"))
    # Made-up addresses and numbers.
    rows = [(1, "write a.b@c.example.org or +1 (555) 555-0100", "s"), (2, "from 10.0.0.1 to", "s"), (3, None, "s"), (4, "", "s"),
            (5, "no data here, 12 pages", "s"), (6, "a1" * 20_000, "s")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, spans string")
    found = {r.doc_id: r.spans for r in pii_segments.with_personal_data(docs, model).collect()}
    assert [(s.kind, s.start, s.end) for s in found[1]] == [("email", 6, 23), ("phone", 27, 44)]
    assert found[3] == found[4] == found[5] == []
    clean = pii_segments.mask_personal_data(docs, model)
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == docs.columns
    assert texts[1] == "write <email> or <phone>" and texts[2] == "from <ip> to"
    assert texts[3] is None and texts[4] == "" and texts[5] == rows[4][1]


def test_rare_kinds_are_learned_among_many_plain_numbers(spark, monkeypatch):
    given = []
    monkeypatch.setattr(pii_segments.SegmentModel, "fit", lambda self, examples, counts: given.extend(examples))
    marks = ["".join(m) for m in itertools.product("#%&=~^", repeat=4)]
    # Made-up texts: frequent plain numbers in many shapes, then single addresses and cards.
    texts = [" words ".join(f"1{m}2" for m in marks[i:i + 50]) for i in range(0, 1000, 50)] * 2
    texts += [f"{texts[0]} from 10.0.0.{i}" for i in range(3)] + [f"{texts[0]} paid 4111 1111 1111 1111", f"{texts[0]} a.b@c.example"]
    pii_segments.fit_segments(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {pii_segments.LABELS[label] for _, gold in given for *_, label in gold} == {"none", "email", "ip", "card"}
    assert len(given) <= len(pii_segments.LABELS) * pii_segments.TRAIN_EXAMPLES


def test_addresses_without_digits_that_patterns_miss(spark):
    # Made-up addresses.
    texts = [f"{a} write to {b}{i}@mail.example.{c} {d}" for i, (a, b, c, d) in enumerate(itertools.product(
        ["12 pages", "we"], ["jo.do", "ann"], ["org", "com"], ["", "or call 12 34"]))]
    finder = pii_segments.Finder(pii_segments.fit_segments(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    for text, address in (("write jane@exämple.org now", "jane@exämple.org"), ("(jane.doe@ücher.example), ok", "jane.doe@ücher.example")):
        assert pattern_spans(text) == []
        assert pii_segments.masked(text, finder.find(text)) == text.replace(address, "<email>")
    assert finder.find("see @home or a @ b") == []
