"""Every operator on documents with odd rows and with columns named like the operators' own."""

import random

import pytest

import corpus_pipeline
from effectlab.llm import bpe_stream, byte_cnn, mixing, nb_svm, pii_segments, quality_rules, recompression, simhash

NAMES = ["fields", "fields_", "masked", "whole", "draw", "bar", "row", "marks", "id", "_id", "_text", "votes_", "place"]


@pytest.fixture(scope="module")
def odd(spark):
    # Made-up rows: null and empty texts, a repeated row, one long text, and varied plain ones.
    pick = random.Random(0)
    words = ["".join(pick.choices("aeioubdlmnrst", k=pick.randint(2, 8))) for _ in range(500)]
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, "call +1 555 555 0100 today " * 30, "en", "a"), (3, "call +1 555 555 0100 today " * 30, "en", "a"),
            (4, "\n\t", None, None), (5, "one two three four five six. " * 3_000, "de", "b")] + [
            (i, " ".join(pick.choices(words, k=150)) + ".", "en", "b") for i in range(10, 40)]
    rows = [(*r, len(r[1] or ""), *range(len(NAMES))) for r in rows]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int, " + ", ".join(f"`{n}` int" for n in NAMES))


def operators():
    return {
        "quality": quality_rules.with_quality, "good": quality_rules.keep_good,
        "language": lambda d: byte_cnn.with_language(d, byte_cnn.fit_languages(d)),
        "score": lambda d: nb_svm.with_score(d, nb_svm.QualityModel([], [])),
        "round trip": bpe_stream.with_round_trip, "distinct": lambda d: simhash.drop_near_duplicates(d, shingle_words=4, radius=4),
        "copies": lambda d: mixing.with_copies(d, (2, 1)), "mix": lambda d: mixing.mix_sources(d, (2, 1)),
        "masked": lambda d: pii_segments.mask_personal_data(d, pii_segments.fit_segments(d)),
        "passages": recompression.drop_repeated_passages}


@pytest.mark.parametrize("name", list(operators()))
def test_operator_keeps_odd_rows_and_columns(odd, name):
    got = operators()[name](odd)
    rows = got.collect()
    assert set(NAMES) <= set(got.columns)
    assert all(r[n] == i for r in rows for i, n in enumerate(NAMES))
    if name not in ("good", "distinct", "mix"):
        assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in odd.collect())
    assert operators()[name](odd.limit(0)).collect() == []


def test_pipeline_stages_keep_columns(spark, odd):
    docs = odd
    for _, stage in corpus_pipeline.STAGES:
        assert set(odd.columns) <= set(docs.columns)
        docs = stage(spark, docs, "")
        assert docs.count() > 0
