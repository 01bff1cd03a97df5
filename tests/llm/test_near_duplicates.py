"""Covering hash tables against comparing all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from effectlab.llm.components import connected_components
from effectlab.llm.simhash import (covering_masks, drop_near_duplicates, fingerprint, fingerprint_links,
                                   near_duplicates)


def _roots(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b) and find(a) != find(b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


def test_masks_cover_the_radius():
    masks = np.array(covering_masks(4)).view(np.uint64)
    rng = random.Random(0)
    for _ in range(3000):
        bits = np.uint64(sum(1 << b for b in rng.sample(range(64), 4)))
        assert ((masks & bits) == 0).any()


def test_links_join_what_all_pairs_join(spark):
    rng = random.Random(1)
    prints = set()
    for _ in range(12):  # chains of small steps around random centres
        value = rng.getrandbits(64)
        for _ in range(25):
            prints.add(value)
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                value ^= 1 << bit
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    want = _roots(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4)
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for bucket_rows in (20_000, 3):  # small buckets are split by further masks
        links = fingerprint_links(table, 4, bucket_rows=bucket_rows)
        found = {r.node: r.root for r in connected_components(links).collect()}
        assert {p: found.get(p, p) for p in signed} == want


def test_components_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, "x"), (3, text.upper(), "y"), (9, text + " more", "z"), (7, None, "a"), (6, "", "b"), (6, "", "b"),
            (None, text, "c"), (1, "something else altogether, short", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = near_duplicates(docs).collect()
    prints = {r.doc_id: r.fingerprint for r in got}
    assert prints[7] == prints[6] == 0 and prints[3] == prints[5]
    assert (fingerprint(text) ^ fingerprint(text + " more")).bit_count() <= 4
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [
        (0, 3), (1, 1), (3, 3), (5, 3), (6, 6), (6, 6), (7, 6), (9, 3)]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 6]
    assert near_duplicates(docs.limit(0)).count() == drop_near_duplicates(docs.limit(0)).count() == 0


def test_fingerprint_hash_is_that_of_spark(spark):
    value = spark.range(1).select(F.xxhash64(F.lit("one two three four"))).first()[0]
    assert np.uint64(fingerprint("One two\tTHREE  four")).view(np.int64) == value
