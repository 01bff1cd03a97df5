"""Repeated passages against plain loops over all windows."""

import random

import pytest

from effectlab.llm.recompression import drop_repeated_passages


def _plain(docs: list[tuple[int, str | None]], window: int) -> dict[int, tuple[int, int, str]]:
    texts = {d: (t or "").encode().split() for d, t in docs}
    seen, out = set(), {}
    for d in sorted(texts):
        words, gone = texts[d], set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out[d] = (len(words), len(gone), kept.decode())
    return out


def _found(spark, docs, window):
    df = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    return {r.doc_id: (r.n_words, r.n_removed, r.text)
            for r in drop_repeated_passages(df, window=window).collect()}


@pytest.mark.parametrize("window", [1, 2, 5, 20])
def test_made_up_texts_match_plain_loops(spark, window):
    # Made-up texts: few words, so that runs, periods and shared passages of all lengths occur.
    pick = random.Random(window)
    passages = [[pick.choice("abcdefgh") for _ in range(pick.choice([19, 20, 21, 60]))] for _ in range(6)]
    docs = [(0, None), (1, ""), (2, " \n\t"), (3, "x " * 100), (4, "x " * 50 + "y"), (5, "x y " * 30), (6, "ä b " * 25)]
    for d in range(7, 90):
        words = []
        for _ in range(pick.randint(0, 5)):
            words += pick.choice(passages) if pick.random() < 0.5 else [pick.choice("abcdefghijklmnop") for _ in range(pick.randint(1, 40))]
        docs.append((d, pick.choice([" ", "\n ", "\t"]).join(words)))
    docs += [(d + 100, t) for d, t in docs[:40]]
    assert _found(spark, docs, window) == _plain(docs, window)


def test_a_very_long_text_and_copies(spark):
    pick = random.Random(1)
    long = " ".join(str(pick.randint(0, 10**6)) for _ in range(300_000))
    docs = [(5, long), (9, long), (7, "start " + long[:5_000] + " end"), (1, "only here")]
    assert _found(spark, docs, 20) == _plain(docs, 20)


def test_other_columns_repeated_ids_and_an_empty_table(spark):
    text = " ".join(map(str, range(30)))
    rows = [(1, text, "a", 7), (1, text, "b", 8), (2, text, "c", 9), (None, None, None, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, marks string, n_words int")
    got = {(r.doc_id, r.marks, r.n_removed) for r in drop_repeated_passages(df).collect()}
    assert got == {(1, "a", 0), (1, "b", 0), (2, "c", 30), (None, None, 0)}
    assert drop_repeated_passages(df.limit(0)).collect() == []
