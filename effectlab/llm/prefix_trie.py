"""The tree of conversation beginnings: which conversations share their first turns, and what that saves.

Every different turn gets a number from a dictionary, so a conversation is a row of numbers.
Conversations are sorted by these rows and cut into shards, each a range of at most SHARD_TURNS
turns. A task puts a shard's different rows into a ternary search tree, the middle one first so
that the tree stays balanced, and adds up its nodes from the leaves to the root.

Only the beginnings of a shard's first and last row can occur in other shards too. These open
nodes, two paths a shard, are merged in order by a single task, which holds one path at a time.
Many equal conversations spread over as many shards as they need.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.llm.common import ship_library, written
from effectlab.operators.joins import lookup_join

#: Turns (and conversations) of a shard; a longer conversation is a shard by itself.
SHARD_TURNS = 1 << 19
_SUMS = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


class TurnTree:
    """A ternary search tree of rows of turn numbers; node 0 is the root, before any turn.

    Each node has links to the next turn's tree (down) and to nodes with smaller and larger numbers in its own place.
    """

    def __init__(self):
        self.turn, self.size, self.above = [-1], [0], [-1]
        self.down, self.smaller, self.larger = [0], [0], [0]
        self.ends: dict[int, list[int]] = {}

    def insert(self, turns: list[int], sizes: list[int], conversations: list[int]) -> None:
        """Add a row that `conversations` consist of."""
        node = 0
        for turn, size in zip(turns, sizes):
            links, at = self.down, node
            while links[at] and self.turn[links[at]] != turn:
                at = links[at]
                links = self.smaller if turn < self.turn[at] else self.larger
            if not links[at]:
                links[at] = len(self.turn)
                for values, value in ((self.turn, turn), (self.size, size), (self.above, node),
                                      (self.down, 0), (self.smaller, 0), (self.larger, 0)):
                    values.append(value)
            node = links[at]
        self.ends[node] = conversations

    def path(self, turns: list[int]) -> list[int]:
        """The nodes of a row in the tree, from the root on."""
        nodes = [0]
        for turn in turns:
            node = self.down[nodes[-1]]
            while self.turn[node] != turn:
                node = self.smaller[node] if turn < self.turn[node] else self.larger[node]
            nodes.append(node)
        return nodes


def middle_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every range before its halves."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


class Node:
    """What is known of a node: its conversations, children, leaves and saved tokens so far."""

    def __init__(self, size: int):
        self.size = size
        self.smallest, self.members, self.children, self.leaves, self.saved = None, 0, 0, 0, 0

    def add(self, smallest: int | None, members: int, children: int, leaves: int, saved: int) -> None:
        if smallest is not None:
            self.smallest = smallest if self.smallest is None else min(self.smallest, smallest)
        self.members, self.children = self.members + members, self.children + children
        self.leaves, self.saved = self.leaves + leaves, self.saved + saved

    def close(self) -> None:
        """Count the node itself, after everything below it."""
        self.leaves += not self.children
        self.saved += (self.members - 1) * self.size

    def sums(self) -> list[int | None]:
        return [self.smallest, self.members, self.children, self.leaves, self.saved]


def _shard_rows(number: int, rows: list[tuple[list[int], list[int], list[int]]]) -> list[tuple]:
    """Nodes of a shard of sorted different rows (turns, sizes, conversations).

    Open nodes come with their step in the order of their merging, and the others with their parent's
    conversation, or with its step if the parent is open.
    """
    tree = TurnTree()
    for i in middle_first(len(rows)):
        tree.insert(*rows[i])
    steps = {node: step for step, node in enumerate(dict.fromkeys(tree.path(rows[0][0]) + tree.path(rows[-1][0])))}
    depth = [0] * len(tree.turn)
    for node in range(1, len(depth)):
        depth[node] = depth[tree.above[node]] + 1
    nodes = [Node(size) for size in tree.size]
    for at in range(len(nodes) - 1, -1, -1):  # a node always comes after the one above it
        node, ends = nodes[at], tree.ends.get(at)
        if ends:
            node.add(ends[0], len(ends), 0, 0, 0)
        if at not in steps:
            node.close()
            nodes[tree.above[at]].add(node.smallest, node.members, 1, node.leaves, node.saved)
    out = []
    for at, node in enumerate(nodes):
        above, ends = tree.above[at], ",".join(map(str, tree.ends.get(at, ())))
        if at in steps:
            out.append((number, steps[at], depth[at], tree.turn[at], node.size, None, None, *node.sums(), ends))
        else:
            known = None if above in steps else nodes[above].smallest
            out.append((number, None, depth[at], None, None, steps.get(above), known, *node.sums(),
                        sha256(ends.encode()).hexdigest()))
    return out


_SHARD_SCHEMA = ("shard bigint, step int, depth bigint, turn bigint, size bigint, parent_step int, parent_conv_id bigint, "
                 "conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends string")
_MERGED_SCHEMA = ("node bigint, parent bigint, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
                  "saved_tokens bigint, ends string, steps array<struct<shard:bigint,step:int>>")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(),
             "array<struct<shard:bigint,step:int>>": pa.list_(pa.struct([("shard", pa.int64()), ("step", pa.int32())]))}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split(" ") for c in ddl.split(", "))])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the shards of one sorted partition."""
    schema, number = _arrow(_SHARD_SCHEMA), TaskContext.get().partitionId() << 32
    rows, size = [], 0
    for batch in batches:
        for turns, sizes, conversation in zip(*(batch.column(c).to_pylist() for c in ("turns", "sizes", "id"))):
            if size and size + len(turns) >= SHARD_TURNS:
                yield _batch(_shard_rows(number, rows), schema)
                rows, size, number = [], 0, number + 1
            if rows and rows[-1][0] == turns:
                rows[-1][2].append(conversation)
                size += 1
            else:
                rows.append((turns, sizes, [conversation]))
                size += len(turns) + 1
    if rows:
        yield _batch(_shard_rows(number, rows), schema)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes from the open ones of all shards, sorted by shard and step.

    Holds the nodes of the latest path. A node is finished when a path without it begins.
    """
    schema, path, made, done = _arrow(_MERGED_SCHEMA), [], 0, []

    def finish(depth: int) -> None:
        while len(path) > depth:
            number, _, node, digest, _, steps = path.pop()
            node.close()
            if path:
                path[-1][2].add(node.smallest, node.members, 1, node.leaves, node.saved)
            done.append((number, path[-1][0] if path else None, len(path), *node.sums(), digest.hexdigest(), steps))

    for batch in batches:
        for row in batch.to_pylist():
            depth = row["depth"]
            if len(path) <= depth or path[depth][1] != row["turn"]:
                finish(depth)
                path.append([made, row["turn"], Node(row["size"]), sha256(), False, []])
                made += 1
            entry = path[depth]
            entry[2].add(*(row[c] for c in _SUMS))
            if row["ends"]:
                entry[3].update(("," * entry[4] + row["ends"]).encode())
                entry[4] = True
            entry[5].append({"shard": row["shard"], "step": row["step"]})
        if done:
            yield _batch(done, schema)
            done.clear()
    finish(0)
    if done:
        yield _batch(done, schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, *, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each different beginning of conversations, the empty one included.

    `turns` has a row a turn; `conversations` may add ids of conversations without turns. A node at
    `depth` stands for the first `depth` turns (role and text) of conversation `conv_id`, the smallest
    that begins so. `n_convs` conversations do; `n_children` turns can follow, and its subtree has
    `n_leaves` nodes that nothing follows. `saved_tokens` adds up, over the subtree, the last turn's
    characters times the conversations that need not repeat it. `parent_conv_id` is the conv_id of
    the node one turn shorter. `ends_sha256` digests the comma-joined ids, ascending, of the conversations that
    end there.

    A null role or text counts as empty, and a null turn comes first. Turns with the same number, repeated rows
    too, all count, in an order that depends on their role and text alone. Rows without a conversation id take no
    part, nor do other columns, whatever their names. An empty table gives no rows. Texts of any length are
    compared by SHA-256; a conversation's turn numbers, but not its texts, must fit in a task.
    """
    ship_library(turns.sparkSession)
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in (role_col, text_col))
    slim = turns.select(turns[id_col].cast("bigint").alias("id"), turns[turn_col].alias("at"), F.length(text).alias("size"),
                        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)).alias("digest"))
    if conversations is not None:
        slim = slim.unionByName(conversations.select(conversations[id_col].cast("bigint").alias("id")), allowMissingColumns=True)
    slim = written(slim.filter("id is not null"), "turns")
    dictionary = written(slim.filter("digest is not null").select("digest").distinct()
                         .withColumn("turn", F.monotonically_increasing_id()), "turn-numbers")
    numbered = lookup_join(slim, dictionary, "digest", {"turn": "turn"}, level="digest")
    ordered = F.sort_array(F.collect_list(F.when(F.col("digest").isNotNull(), F.struct("at", "digest", "turn", "size"))))
    rows = written(numbered.groupBy("id").agg(ordered.alias("turns")).select(
        "id", F.col("turns.turn").alias("turns"), F.col("turns.size").alias("sizes")), "conversations")

    nodes = written(rows.repartitionByRange("turns", "id").sortWithinPartitions("turns", "id").mapInArrow(
        _shards, _SHARD_SCHEMA), "shard-nodes")
    merged = written(nodes.filter("step is not null").select("shard", "step", "depth", "turn", "size", *_SUMS, "ends")
                     .repartition(1).sortWithinPartitions("shard", "step").mapInArrow(_merged, _MERGED_SCHEMA), "merged-nodes")

    closed = nodes.filter("step is null")
    below_open = closed.filter("parent_step is not null").drop("parent_conv_id").withColumn("parent", F.struct("shard", F.col("parent_step").alias("step")))
    parents = merged.select(F.explode("steps").alias("place"), "conv_id")
    tops = lookup_join(merged, merged.select("node", "conv_id"), "parent", {"conv_id": "parent_conv_id"}, level="node")
    inner = lookup_join(below_open, parents, "parent", {"conv_id": "parent_conv_id"}, level="place")
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS[1:], F.col("ends").alias("ends_sha256")]
    return tops.select(columns).unionByName(inner.select(columns)).unionByName(
        closed.filter("parent_step is null").select(columns))
