"""Prefix tree of conversations: which openings they share, and what sharing them saves.

A turn's id is a 128-bit digest of its role and text, so a conversation is a string of
fixed-width, big-endian ids. These strings are sorted over the whole cluster, and every
Arrow batch of them goes into an adaptive radix tree. Only byte depths at which a turn ends
are nodes of the result. Batches that share a node each report their part of it, and the
parts are added up. For that, a batch knows how much of its first conversation the one just
before it had already opened: those nodes, and the leaf that may have grown, don't count twice.

Null roles and texts count as empty. Turns are ordered by number, nulls first; equal numbers
go by role, then by the text's first characters, then by its digest. Repeated rows are turns
of their own, rows without a conversation id are left out, and other columns are ignored. An
empty table has no nodes. A conversation's ids must fit a task's memory, its texts need not.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricedocs.llm.batches import prepare_session

WIDTH = 16
WORD = r"[^\x20\x09-\x0D]+"
ORDERING_CHARS = 32
NODE_PARTS = ("key binary, parent_key binary, depth long, conv_id long, n_convs long, "
              "n_children long, n_leaves long, saved_tokens long")


def turn_sequences(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns in order, as digests and numbers of words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    identity = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, ORDERING_CHARS).alias("start"),
                    identity.alias("id"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    return (turns.where(F.col("conv_id").isNotNull())
            .select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["id"], t["words"])).alias("turns")))


class Branches:
    """Nodes by their first byte, in a layout that grows with their number.

    Up to 4 and up to 16 nodes, ``index`` lists their bytes. Up to 48, it holds each byte's
    place in ``nodes``, counted from 1. Beyond that, ``nodes`` has a place for every byte.
    """

    __slots__ = ("index", "nodes", "room")

    def __init__(self):
        self.index, self.nodes, self.room = bytearray(), [], 4

    def get(self, byte: int) -> RadixNode | None:
        if self.room == 256:
            return self.nodes[byte]
        at = self.index.find(byte) if self.room <= 16 else self.index[byte] - 1
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: RadixNode) -> None:
        """Set the node of ``byte``, which may replace one."""
        if self.room == 256:
            self.nodes[byte] = node
            return
        at = self.index.find(byte) if self.room <= 16 else self.index[byte] - 1
        if at >= 0:
            self.nodes[at] = node
        elif len(self.nodes) == self.room:
            self._grow()
            self.put(byte, node)
        else:
            self.nodes.append(node)
            if self.room <= 16:
                self.index.append(byte)
            else:
                self.index[byte] = len(self.nodes)

    def _grow(self) -> None:
        if self.room == 4:
            self.room = 16
        elif self.room == 16:
            places = bytearray(256)
            for at, byte in enumerate(self.index, 1):
                places[byte] = at
            self.index, self.room = places, 48
        else:
            self.nodes = [self.nodes[at - 1] if at else None for at in self.index]
            self.room = 256

    def __iter__(self) -> Iterator[RadixNode]:
        return (node for node in self.nodes if node is not None)


class RadixNode:
    """A node reached by the bytes ``start`` to ``end`` of ``path``, which any member provides."""

    __slots__ = ("path", "words", "start", "end", "opens", "members", "branches")

    def __init__(self, path: bytes, words, start: int, end: int, opens: bool):
        self.path, self.words, self.start, self.end = path, words, start, end
        self.opens = opens  # the tree's first conversation runs through it
        self.members: list[int] = []
        self.branches = Branches()


@dataclass
class Sums:
    """What a node passes up to the one above it."""
    count: int
    smallest: float
    children: int = 0
    leaves: int = 0
    saved: int = 0
    continued: bool = False

    def add(self, below: Sums) -> None:
        self.count += below.count
        self.smallest = min(self.smallest, below.smallest)
        self.children += below.children
        self.leaves += below.leaves
        self.saved += below.saved
        self.continued = True


class ConversationTree:
    """An adaptive radix tree over conversations that arrive in the order of their paths."""

    def __init__(self):
        self.root = RadixNode(b"", (), 0, 0, True)
        self.empty = True

    def insert(self, path: bytes, words, conv_id: int) -> None:
        parent, node, depth = None, self.root, 0
        while node is not None:
            edge = node.path[node.start:node.end]
            if not path.startswith(edge, depth):
                node = self._split(parent, node, path)
            parent, depth = node, node.end
            node = node.branches.get(path[depth]) if depth < len(path) else None
        if depth < len(path):
            leaf = RadixNode(path, words, depth, len(path), self.empty)
            parent.branches.put(path[depth], leaf)
            parent = leaf
        parent.members.append(conv_id)
        self.empty = False

    def _split(self, parent: RadixNode, node: RadixNode, path: bytes) -> RadixNode:
        """Cut the node's compressed path where ``path`` leaves it; returns the upper part."""
        at = node.start
        while at < len(path) and path[at] == node.path[at]:
            at += 1
        upper = RadixNode(node.path, node.words, node.start, at, node.opens)
        parent.branches.put(node.path[node.start], upper)
        node.start = at
        upper.branches.put(node.path[at], node)
        return upper

    def node_parts(self, shared: int, ended: bool) -> Iterator[tuple]:
        """This tree's part of every node that lies at the end of a turn.

        The conversation before this tree's first one has ``shared`` turns in common with it
        (-1: there is none) and, if ``ended``, no further turns.
        """
        visited, waiting = [], [(self.root, None, hashlib.md5())]
        while waiting:
            node, above, digest = waiting.pop()
            digest = digest.copy()
            keys = [digest.digest()]
            for depth in range(node.start // WIDTH, node.end // WIDTH):
                digest.update(node.path[depth * WIDTH:(depth + 1) * WIDTH])
                keys.append(digest.digest())
            sums = Sums(len(node.members), min(node.members, default=math.inf))
            visited.append((node, keys, sums, above))
            waiting += [(child, sums, digest) for child in node.branches]
        for node, keys, sums, above in reversed(visited):  # children before their parents
            start = node.start // WIDTH
            for depth in range(node.end // WIDTH, start if above else -1, -1):
                known = node.opens and depth <= shared
                if not sums.continued:
                    sums.leaves = 0 if known else 1
                elif known and ended and depth == shared:
                    sums.leaves -= 1
                if depth:
                    sums.saved += (sums.count - (not known)) * int(node.words[depth - 1])
                yield (keys[depth - start], keys[depth - start - 1] if depth else None, depth, sums.smallest,
                       sums.count, sums.children, sums.leaves, sums.saved)
                sums.children, sums.continued = 0 if known else 1, True
            if above:
                above.add(sums)


def _common_turns(before: bytes, path: bytes) -> tuple[int, bool]:
    """Turns that two conversations have in common, and whether the first has no others."""
    shared = 0
    while shared < len(before) and before[shared:shared + WIDTH] == path[shared:shared + WIDTH]:
        shared += WIDTH
    return shared // WIDTH, shared >= len(before)


def _trees(borders: dict[int, tuple[int, bool]]) -> Callable:
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for rows in batches:
            if rows.empty:
                continue
            border = (borders[int(rows["part"].iloc[0])] if before is None
                      else _common_turns(before, rows["path"].iloc[0]))
            tree = ConversationTree()
            for path, words, conv_id in zip(rows["path"], rows["words"], rows["conv_id"]):
                tree.insert(path, words, conv_id)
            before = path
            yield pd.DataFrame(tree.node_parts(*border), columns=[c.split()[0] for c in NODE_PARTS.split(", ")])
    return parts


def _border_of(before: pd.Series, path: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([(-1, False) if last is None else _common_turns(last, first)
                         for last, first in zip(before, path)], columns=["shared", "ended"])


def _borders(ordered: DataFrame) -> dict[int, tuple[int, bool]]:
    """For each non-empty partition, what its first conversation shares with the one before it.

    Two numbers for each partition reach the driver, never a path.
    """
    common = F.pandas_udf(_border_of, "shared int, ended boolean")
    ends = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    before = ends.select("part", "first", F.lag("last").over(Window.orderBy("part")).alias("before"))
    return {row["part"]: (row["common"]["shared"], row["common"]["ended"])
            for row in before.select("part", common("before", "first").alias("common")).collect()}


def _digests_of_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of each key's conversation ids, which arrive sorted; any number of them fits."""
    key, digest = None, None
    for rows in batches:
        done = []
        for found, ids in rows.groupby("key", sort=False)["conv_id"]:
            text = ",".join(map(str, ids)).encode()
            if found == key:
                digest.update(b"," + text)
                continue
            if key is not None:
                done.append((key, digest.hexdigest()))
            key, digest = found, hashlib.sha256(text)
        yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if key is not None:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "ends_sha256"])


def path_key(path: Column) -> Column:
    return F.unhex(F.md5(path))


def prefix_nodes(spark: SparkSession, sequences: DataFrame) -> DataFrame:
    """One row for each distinct opening of the given conversations, the empty one included.

    Takes the result of ``turn_sequences``. ``conv_id`` is the smallest of the ``n_convs``
    conversations that start this way and ``parent_conv_id`` that of the opening one turn
    shorter. ``n_leaves`` counts the openings under this one, or itself, that nothing
    continues. ``saved_tokens`` are the words that needn't be read again if each opening from
    here on is read once. ``ends_sha256`` is the digest of the ids of the conversations that
    end here, ascending and joined by commas.
    """
    prepare_session(spark)
    path = F.unhex(F.array_join("turns.id", ""))
    paths = sequences.select("conv_id", path.alias("path"), F.col("turns.words").alias("words")).checkpoint()
    # With the id in the order, copies of one conversation spread over partitions too.
    ordered = (paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
               .withColumn("part", F.spark_partition_id()).checkpoint())
    parts = ordered.mapInPandas(_trees(_borders(ordered)), NODE_PARTS)
    nodes = parts.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).checkpoint()
    ends = (paths.select(path_key(F.col("path")).alias("key"), "conv_id").repartition("key")
            .sortWithinPartitions("key", "conv_id").mapInPandas(_digests_of_ends, "key binary, ends_sha256 string"))
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(ends, "key", "left").join(parents, "parent_key", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
