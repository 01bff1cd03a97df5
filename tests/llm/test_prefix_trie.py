"""The tree of conversation beginnings against a plain dictionary of all beginnings."""

import hashlib
import random

import pytest

from effectlab.llm import prefix_trie as trie


def _plain(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        out.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children), len(leaves), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_turns", [1, 7, 1 << 19])
def test_made_up_chats_match_plain_dictionary(spark, shard_turns, monkeypatch):
    # Made-up chats of few different turns, among them many copies, some empty ones and a long one.
    pick = random.Random(shard_turns)
    chats = {c: [(pick.choice(["user", ""]), pick.choice(["a", "bb", "", "ä€"])) for _ in range(pick.randint(0, 4))] for c in range(60)}
    chats |= {c: [("user", "hello"), ("assistant", "hi")] for c in range(100, 130)} | {200: [("user", "a")] * 90}
    rows = [(c, t, r or None, x or None) for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id bigint")
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    shards = trie._shards
    monkeypatch.setattr(trie, "_shards", lambda batches: _with_size(shards, shard_turns, batches))
    got = [tuple(r) for r in trie.prefix_trie(turns, ids).collect()]
    want = _plain(chats)
    assert set(got) == want and len(got) == len(want)


def _with_size(shards, size, batches):
    """Run a task's function with another shard size than the module's own."""
    from effectlab.llm import prefix_trie
    prefix_trie.SHARD_TURNS = size
    yield from shards(batches)


def test_odd_rows(spark):
    rows = [(1, None, None, None, 5), (1, 0, "user", "x", 5), (2, None, None, None, 5), (None, 0, "user", "x", 5)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, digest int")
    got = {tuple(r)[:7] for r in trie.prefix_trie(turns).collect()}
    assert got == {(1, 0, None, 2, 1, 1, 0), (1, 1, 1, 2, 1, 1, 0), (1, 2, 1, 1, 0, 1, 0)}
    assert trie.prefix_trie(turns.limit(0)).collect() == []
