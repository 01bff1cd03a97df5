"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Two fingerprints are linked when they differ in at most `radius` bits. Candidate pairs come
from hash tables whose bit masks cover the radius: every bit position gets a vector of
``radius + 1`` bits, and table v keeps the positions whose vector has an odd product with v.
At most `radius` positions differ in a linked pair, their vectors cannot span all dimensions,
so some v is orthogonal to all of them and the pair agrees on every bit which that table
keeps. No linked pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.llm.common import per_text, with_fields, written
from effectlab.llm.components import connected_components

BITS = 64
#: Fingerprints of one bucket that are compared with each other in memory. A larger bucket is
#: split by further masks over the bits on which its members may still differ.
BUCKET_ROWS = 20_000
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """64-bit SimHash of a text's word shingles, repeats counted; 0 if it has no word.

    Words are separated by ASCII white space and A-Z are lower-cased. A text with fewer words
    than a shingle is one shingle. A bit is set if it is set in more than half the hashes.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths).tolist(), ends.tolist()
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(joined[s:e], 42) for s, e in zip(starts, ends[width - 1:])], np.uint64)
    # Count bytes by place and value, then turn the counts into counts of set bits.
    places = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(2 * ones.ravel() > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, *, text_col: str = "text", shingle_words: int = 4,
                     output: str = "fingerprint") -> DataFrame:
    """`docs` plus each text's SimHash as a signed 64-bit integer (null text: 0)."""
    def start():
        return lambda texts: pd.DataFrame({output: np.array(
            [fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)})

    return with_fields(docs, per_text(docs[text_col], f"`{output}` bigint", start), [output])


def covering_masks(radius: int, seed: int = 0) -> list[int]:
    """The bit masks of the tables, as signed integers."""
    # Every non-zero vector is dealt to about equally many positions, in shuffled order.
    vectors = np.random.default_rng(seed).permutation(np.arange(BITS) % (2 ** (radius + 1) - 1) + 1)
    tables = np.arange(1, 2 ** (radius + 1))
    odd = np.bitwise_count(vectors[None, :] & tables[:, None]) % 2
    return [int(np.packbits(row.astype(np.uint8), bitorder="little").view("<i8")[0]) for row in odd]


def _bucket_links(keys: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the members of every bucket (run of equal keys) as its close pairs do.

    Pairs are compared exactly; of the close ones, only those that join two groups not joined
    yet are returned, so a bucket never gives more links than it has members.
    """
    edges = np.flatnonzero(np.diff(keys)) + 1
    starts, stops = np.r_[0, edges], np.r_[edges, len(keys)]
    def distance(a, b):
        return np.bitwise_count((a ^ b).view(np.uint64))

    two = stops - starts == 2
    a, b = prints[starts[two]], prints[starts[two] + 1]
    near = distance(a, b) <= radius
    yield from zip(a[near].tolist(), b[near].tolist())
    for s, e in zip(starts[stops - starts > 2], stops[stops - starts > 2]):
        members, group = prints[s:e], np.arange(e - s)
        for i in range(len(members) - 1):
            close = np.flatnonzero(distance(members[i + 1:], members[i]) <= radius) + i + 1
            others, first = np.unique(group[close], return_index=True)
            for g, j in zip(others, close[first]):
                if g != group[i]:
                    group[group == g] = group[i]
                    yield int(members[i]), int(members[j])


def fingerprint_links(prints: DataFrame, radius: int = 4, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints exactly as all pairs within `radius` do.

    `prints` has one bigint column, fingerprint, without repeats. Every fingerprint goes to one
    bucket per table; rows are streamed bucket by bucket. Buckets above `bucket_rows` come back
    unsolved and are dealt anew with further masks, which keep all earlier bits and half of
    the rest, so that after a few levels a bucket cannot hold more than 256 fingerprints.
    """
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def unsolved(rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"mask": rows["mask"], "a": rows["fingerprint"], "b": 0})

        def links_of(rows: pd.DataFrame) -> pd.DataFrame:
            links = list(_bucket_links(rows["bucket"].to_numpy(), rows["fingerprint"].to_numpy(), radius))
            return pd.DataFrame({"mask": pd.array([None] * len(links), "Int64"),
                                 "a": [x[0] for x in links], "b": [x[1] for x in links]})

        open_rows, large = None, None  # the last bucket so far, or its number if it is too large
        for batch in batches:
            if large is not None:
                same = batch["bucket"] == large
                yield unsolved(batch[same])
                batch = batch[~same]
            if not len(batch):
                continue
            rows = batch if open_rows is None else pd.concat([open_rows, batch])
            large, last = None, rows["bucket"].iloc[-1]
            same = rows["bucket"] == last
            yield links_of(rows[~same])
            open_rows = rows[same]
            if len(open_rows) > bucket_rows:
                yield unsolved(open_rows)
                open_rows, large = None, last
        if open_rows is not None:
            yield links_of(open_rows)

    found, level = None, 0
    todo = prints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    while True:
        masks = F.array(*[F.lit(m) for m in covering_masks(radius, level)])
        dealt = todo.select("fingerprint", F.col("mask").alias("kept"), F.explode(masks).alias("mask"))
        dealt = dealt.select("fingerprint", F.col("mask").bitwiseOR(F.col("kept")).alias("mask"))
        dealt = dealt.distinct() if level else dealt
        dealt = dealt.withColumn("bucket", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        solved = written(dealt.repartition("bucket").sortWithinPartitions("bucket")
                         .mapInPandas(solve, "mask long, a long, b long"), "bucket-links")
        links = solved.filter("mask is null").select("a", "b")
        found = links if found is None else found.unionByName(links)
        todo, level = solved.filter("mask is not null").select(F.col("a").alias("fingerprint"), "mask"), level + 1
        if todo.isEmpty():
            return found


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) for every row: its SimHash and the smallest id reachable.

    Documents are linked when their fingerprints differ in at most `radius` bits; a component
    is a set of documents joined by links. Copies share a fingerprint and are handled once.
    Null and empty texts have fingerprint 0 and are linked like any other. Repeated ids are
    kept as separate rows; a null id never names a component that has another id. The id
    column keeps its name; other columns of `docs` are left out.
    """
    texts = docs.select(docs[id_col].alias("_id"), docs[text_col].alias("_text"))
    marked = written(with_fingerprint(texts, text_col="_text", shingle_words=shingle_words)
                     .select("_id", "fingerprint"), "fingerprints")
    groups = written(marked.groupBy("fingerprint").agg(F.min("_id").alias("first_id")), "fingerprint-groups")
    nodes = connected_components(fingerprint_links(groups.select("fingerprint"), radius))
    linked = groups.join(nodes, groups["fingerprint"] == nodes["node"]).select("fingerprint", "root", "first_id")
    roots = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(roots, "root").select("fingerprint", "component_id")
    components = written(groups.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")), "fingerprint-components")
    return marked.join(components, "fingerprint").select(
        F.col("_id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One document of each component, with the columns of `docs`: the one with the smallest id.

    Repeated rows of that id are copies too, so one of them stays; null ids come last.
    """
    place = F.struct(docs[id_col].isNull().alias("no_id"), docs[id_col].alias("id"),
                     F.monotonically_increasing_id().alias("row"))
    numbered = written(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                                   place.alias("place")), "numbered")
    marked = near_duplicates(numbered.select("place", F.col("doc")[text_col].alias("text")), id_col="place",
                             text_col="text", shingle_words=shingle_words, radius=radius)
    first = marked.filter("place = component_id").select(F.col("place.row").alias("_row"))
    return numbered.join(first, numbered["place.row"] == first["_row"], "left_semi").select("doc.*")
