"""The prefix trie of conversations: which beginnings they share, and what sharing saves.

A conversation is a path of turns. Paths are sorted over ranges, one to a task, so the
members of a node lie side by side. A node lies in several ranges only if a path that splits
two ranges runs through it. The trie of those splitters, the skeleton, is small and goes to
every task. A task finishes all nodes off the skeleton by itself, in one walk over its
sorted paths, and adds up what hangs from each skeleton node. Those sums are reduced, and
then added up along the skeleton.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.llm.digests import joined_digests
from sheetwise.llm.tables import sized, stored
from sheetwise.session import materialize

TURN = 16  # bytes of a turn in a path
ROWS = 10_000  # rows that leave a task at once
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]


class Skeleton:
    """The trie of the splitters; nodes are numbered from the root, 0, parents first."""

    def __init__(self, splitters: list[tuple[bytes, list[int]]]):
        self.children: list[dict[bytes, int]] = [{}]
        self.parent, self.depth, self.words = [-1], [0], [0]
        for path, words in splitters:
            at = 0
            for d, count in enumerate(words):
                turn = path[d * TURN:(d + 1) * TURN]
                if turn not in self.children[at]:
                    self.children[at][turn] = len(self.parent)
                    self.children.append({})
                    self.parent.append(at)
                    self.depth.append(d + 1)
                    self.words.append(count)
                at = self.children[at][turn]

    def deepest(self, path: bytes) -> int:
        """The last skeleton node on a path."""
        at = 0
        for d in range(0, len(path), TURN):
            below = self.children[at].get(path[d:d + TURN])
            if below is None:
                break
            at = below
        return at


@dataclass(slots=True)
class Node:
    """A node whose members are still coming; ``below`` holds its finished children."""

    words: int
    first: object = None
    sums: list = field(default_factory=lambda: [0, 0, 0, 0])
    ends: object = None
    below: list = field(default_factory=list)

    def met(self, conversation: object, n: int) -> None:
        self.first = conversation if self.first is None else min(self.first, conversation)
        self.sums[0] += n

    def ended(self, conversation: object) -> None:
        self.met(conversation, 1)
        text = str(conversation)
        if self.ends is None:
            self.ends = hashlib.sha256(text.encode())
        else:
            self.ends.update(f",{text}".encode())

    def take(self, child: Node) -> None:
        """Add a finished child's sums."""
        self.met(child.first, child.sums[0])
        self.sums[1] += 1
        self.sums[2] += child.sums[2]
        self.sums[3] += child.sums[3]


def _walk(paths: Iterator[tuple], skeleton: Skeleton) -> Iterator[tuple]:
    """Rows of the nodes off the skeleton, then one for each skeleton node that was met.

    A row is a skeleton node or None, that of the parent or None, and the values of ``NODE``.
    """
    none = hashlib.sha256().hexdigest()
    hung: dict[int, Node] = {}
    open_nodes: list[Node] = []  # those of the last path off the skeleton, from the top
    last, at = None, 0

    def row(node: Node, depth: int, parent: object, above: int | None) -> tuple:
        digest = node.ends.hexdigest() if node.ends else none
        return None, above, node.first, depth, parent, *node.sums, digest

    def close(keep: int) -> Iterator[tuple]:
        while len(open_nodes) > keep:
            node = open_nodes.pop()
            depth = skeleton.depth[at] + len(open_nodes) + 1
            node.sums[2] = node.sums[2] or 1
            node.sums[3] += (node.sums[0] - 1) * node.words
            yield from (row(child, depth + 1, node.first, None) for child in node.below)
            node.below = []
            if open_nodes:
                open_nodes[-1].take(node)
                open_nodes[-1].below.append(node)
            else:
                hung[at].take(node)
                yield row(node, depth, None, at)

    for conversation, path, words in paths:
        if path != last:
            now = skeleton.deepest(path)
            same = 0
            if last is not None and now == at:
                top = skeleton.depth[at]
                while same < len(open_nodes) and (path[(top + same) * TURN:(top + same + 1) * TURN]
                                                  == last[(top + same) * TURN:(top + same + 1) * TURN]):
                    same += 1
            yield from close(same)
            at, last = now, path
            hung.setdefault(at, Node(0))
            open_nodes += [Node(count) for count in words[skeleton.depth[at] + same:]]
        if open_nodes:
            open_nodes[-1].ended(conversation)
        else:
            hung[at].met(conversation, 1)
    yield from close(0)
    for number, node in hung.items():
        yield number, None, node.first, skeleton.depth[number], None, *node.sums, None


def conversation_trie(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                      text: str = "text") -> DataFrame:
    """Every beginning that conversations have, with those that share it.

    A node is a sequence of turns (role and text) that some conversation begins with; the
    root is the empty one. Turns are taken by number, nulls first, then by role. Null roles
    and texts count as empty. A row that is null but for its ``key`` adds no turn,
    only its conversation; rows without ``key`` are left out.

    Returns for each node ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``;
    ``n_convs``; ``n_children``; ``n_leaves`` below it or itself; ``saved_tokens``, the words that
    need no second reading if each node of the subtree is read once; and ``ends_sha256``,
    the digest of the ids, in order, of the conversations that end there. Without
    conversations there are no nodes.

    Texts never gather by conversation, but 20 bytes for each turn do.
    """
    kind = turns.schema[key].dataType.simpleString()
    own = turns.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
        (F.col(turn).isNull() & F.col(role).isNull() & F.col(text).isNull()).alias("none"))
    said = F.struct("turn", "role", F.md5(F.concat_ws(":", F.length("role"), "role", "text")).alias("said"),
                    F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    listed = F.sort_array(F.collect_list(F.when(~F.col("none"), said)))
    paths = own.groupBy("id").agg(listed.alias("turns")).select(
        "id", F.unhex(F.array_join("turns.said", "")).alias("path"), F.col("turns.words").alias("words"))
    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The id is part of the order, so that many equal conversations spread over ranges.
    laid = materialize(paths.repartitionByRange(ranges, "path", "id").sortWithinPartitions("path", "id"))
    return _finished(laid, key, kind)


def _finished(laid: DataFrame, key: str, kind: str) -> DataFrame:
    spark = laid.sparkSession
    # One splitter for each range, whatever the number of conversations.
    first = laid.groupBy(F.spark_partition_id()).agg(F.min(F.struct("path", "words")).alias("s"))
    skeleton = Skeleton([(bytes(r.s.path), r.s.words) for r in first.collect()])
    shared = spark.sparkContext.broadcast(skeleton)
    number = laid.schema["id"].dataType
    types = {"conv_id": kind, "parent_conv_id": kind, "ends_sha256": "string"}
    schema = ", ".join(f"{n} {types.get(n, 'bigint')}" for n in ["skeleton", "above", *NODE])

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def paths() -> Iterator[tuple]:
            for batch in batches:
                ids.append(batch[0].type)
                yield from zip(*(column.to_pylist() for column in batch.columns))

        def batch_of(rows: list) -> pa.RecordBatch:
            kinds = [ids[0] if types.get(n) == kind else pa.string() if n == "ends_sha256" else pa.int64()
                     for n in names]
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

        ids: list[pa.DataType] = []
        names = ["skeleton", "above", *NODE]
        rows: list[tuple] = []
        for row in _walk(paths(), shared.value):
            rows.append(row)
            if len(rows) == ROWS:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    nodes = stored(laid.mapInArrow(local, schema), "trie")
    met = nodes.filter("skeleton is not null").groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS])
    smallest, sums = {}, {n: [0, 0, 0, 0] for n in range(len(skeleton.parent))}
    for r in met.collect():  # no more rows than the skeleton has nodes
        smallest[r.skeleton], sums[r.skeleton] = r.conv_id, [r[c] for c in SUMS]
    for n in reversed(range(len(skeleton.parent))):
        own, up = sums[n], skeleton.parent[n]
        own[2] = own[2] or 1
        own[3] += (own[0] - 1) * skeleton.words[n]
        if up >= 0:
            sums[up] = [sums[up][0] + own[0], sums[up][1] + 1, sums[up][2] + own[2], sums[up][3] + own[3]]
            smallest[up] = min(smallest.get(up, smallest[n]), smallest[n])
    rows = [(n, smallest[n], skeleton.depth[n], smallest.get(skeleton.parent[n]), *sums[n]) for n in smallest]
    bones = spark.createDataFrame(rows, ", ".join(f"{n} {types.get(n, 'bigint')}" for n in ["skeleton", *NODE[:-1]]))

    @F.arrow_udf("bigint")
    def end_node(path: pa.Array, depth: pa.Array) -> pa.Array:
        found = [shared.value.deepest(p) for p in path.to_pylist()]
        return pa.array([n if shared.value.depth[n] == d else None for n, d in zip(found, depth.to_pylist())],
                        pa.int64())

    ends = laid.select("id", end_node("path", F.size("words")).alias("skeleton")).filter("skeleton is not null")
    ends = joined_digests(ends.withColumn("text", F.col("id").cast("string")), "skeleton", ["id"], "text", ",")
    none = F.lit(hashlib.sha256().hexdigest())
    bones = stored(bones.join(ends, "skeleton", "left").withColumn("ends_sha256", F.coalesce("sha256", none)), "skeleton")
    above = bones.select(F.col("skeleton").alias("above"), F.col("conv_id").alias("upper"))
    rest = nodes.filter("skeleton is null").join(sized(above), "above", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "upper"))
    out = rest.select(*NODE).unionByName(bones.select(*NODE))
    return out.withColumnsRenamed({"conv_id": key, "parent_conv_id": f"parent_{key}"})
