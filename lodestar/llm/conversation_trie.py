"""A trie of conversations: every distinct beginning with the conversations that share it."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.tables import stored

#: Turns of a conversation that are inserted as one string; longer conversations are cut into sections.
SECTION = 1_000
#: Turns that one trie holds before its nodes are passed on and a new one is begun.
TRIE_TURNS = 200_000
#: Consecutive conversation ids joined to one text before they are hashed: 2 ** CHUNK_BITS.
CHUNK_BITS = 12

ROOT = bytes(16)


@dataclass(eq=False, slots=True)
class Node:
    """A compacted node: the edge ``start`` to ``end`` of a path, with the conversations that run along it."""

    path: list[bytes]
    start: int
    end: int
    parent: Node | None
    n: int = 0
    least: int | None = None


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """A compacted trie of key paths, in which a path's exit node is found in logarithmic time.

    ``path[d]`` is a hash of all that comes before depth d and so names a prefix. Every node is filed
    under its handle, the prefix of its two-fattest depth, and under the first prefix of its edge.
    """

    def __init__(self) -> None:
        self.handles: dict[bytes, Node] = {}
        self.edges: dict[bytes, Node] = {}
        self.nodes: list[Node] = []

    def add(self, path: list[bytes], start: int, end: int, parent: Node | None) -> Node:
        node = Node(path, start, end, parent)
        self.nodes.append(node)
        self.file(node)
        return node

    def file(self, node: Node) -> None:
        self.handles[node.path[two_fattest(node.start, node.end)]] = node
        self.edges[node.path[node.start + 1]] = node

    def locate(self, path: list[bytes]) -> Node | None:
        """The deepest node whose whole path begins ``path``, by fat binary search over the handles."""
        low, high, found = 0, len(path) - 1, None
        while low < high:
            depth = two_fattest(low, high)
            node = self.handles.get(path[depth])
            if node is None:
                high = depth - 1
            elif node.end < len(path) and node.path[node.end] == path[node.end]:
                low, found = node.end, node
            else:
                high = node.start
        return found

    def insert(self, path: list[bytes], n: int, least: int) -> None:
        """Count ``n`` conversations along ``path``, the smallest of which is ``least``."""
        last = len(path) - 1
        above = self.locate(path)
        depth = above.end if above else 0
        if depth < last:
            node = self.edges.get(path[depth + 1])
            if node:
                # The path leaves within this edge: split it there.
                same, stop = depth + 1, min(node.end, last)
                while same < stop:
                    middle = (same + stop + 1) // 2
                    same, stop = (middle, stop) if node.path[middle] == path[middle] else (same, middle - 1)
                del self.handles[node.path[two_fattest(node.start, node.end)]]
                above = self.add(path, node.start, same, node.parent)
                node.start, node.parent = same, above
                self.file(node)
            if not node or same < last:
                above = self.add(path, above.end if above else 0, last, above)
        above.n += n
        above.least = least if above.least is None else min(above.least, least)

    def prefixes(self) -> Iterator[tuple[bytes, int, int]]:
        """Every prefix along every edge with the number of conversations that begin so, and the smallest."""
        for node in sorted(self.nodes, key=lambda x: -x.end):
            if node.parent:
                above = node.parent
                above.n += node.n
                above.least = node.least if above.least is None else min(above.least, node.least)
            for depth in range(node.start + 1, node.end + 1):
                yield node.path[depth], node.n, node.least


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Per turn: ``conv_id, depth`` (from 1), ``key`` of the beginning up to there, ``above`` (that without
    this turn) and ``length`` of the text in code points.

    A key combines two 64-bit hashes of each turn with its depth. Running combinations need no more than
    a turn at a time, so a conversation may have any number of turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "conv_id", F.row_number().over(order).alias("depth"), "role", "text")
    hashed = placed.select("conv_id", "depth", F.char_length("text").cast("long").alias("length"),
                           F.xxhash64("depth", "role", "text").alias("a"), F.xxhash64("text", "role", "depth").alias("b"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    key = F.unhex(F.format_string("%016x%016x", F.bit_xor("a").over(so_far), F.bit_xor("b").over(so_far)))
    before = Window.partitionBy("conv_id").orderBy("depth")
    return hashed.select("conv_id", "depth", "length", key.alias("key")).withColumn(
        "above", F.lag("key", 1, ROOT).over(before))


def shared_prefixes(steps: DataFrame) -> DataFrame:
    """``key, n_convs, conv_id`` (the smallest) of every distinct beginning, by tries of parts of the table.

    A task inserts its conversations in batches, equal ones at once, and passes on each prefix with its
    counts, which are then added up over the tasks. A beginning that very many conversations share so
    becomes one row of each task.
    """
    section = F.floor((F.col("depth") - 1) / SECTION)
    turn = F.struct("depth", "key", "above")
    strings = steps.groupBy("conv_id", section.alias("section")).agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.concat(F.array(F.col("turns")[0]["above"]), F.col("turns.key")).alias("path"))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie, held = ZFastTrie(), 0
        for batch in batches:
            equal = batch.assign(last=[path[-1] for path in batch["path"]]).groupby("last").agg(
                path=("path", "first"), n=("conv_id", "size"), least=("conv_id", "min"))
            for path, n, least in equal.itertuples(index=False):
                trie.insert(list(path), n, least)
                held += len(path)
                if held >= TRIE_TURNS:
                    yield pd.DataFrame(trie.prefixes(), columns=["key", "n", "conv_id"])
                    trie, held = ZFastTrie(), 0
        yield pd.DataFrame(trie.prefixes(), columns=["key", "n", "conv_id"])

    return strings.mapInPandas(build, "key binary, n long, conv_id long").groupBy("key").agg(
        F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id"))


def id_digests(ends: DataFrame) -> DataFrame:
    """``key, ends_sha256``: the SHA-256 of the ids ``conv_id`` that end at each ``key``, ascending and comma-joined.

    Runs of neighbouring ids are joined first. A task then reads a key's runs in order, one at a time, as
    the hash must; so no task holds all ids of a key.
    """
    run = F.shiftright("conv_id", CHUNK_BITS).alias("run")
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string"))
    runs = ends.groupBy("key", run).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sha = None, hashlib.sha256()
        for batch in batches:
            keys, digests = [], []
            for new, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
                if new == key:
                    sha.update(b",")
                else:
                    if key is not None:
                        keys.append(key)
                        digests.append(sha.hexdigest())
                    key, sha = new, hashlib.sha256()
                sha.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], ["key", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([sha.hexdigest()])], ["key", "ends_sha256"])

    return runs.repartition("key").sortWithinPartitions("key", "run").mapInArrow(digest, "key binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations: one row for every distinct beginning, the empty one included.

    Takes ``conv_id, turn, role, text``; ``conversations`` may list further ``conv_id`` without turns. Per node:
    ``conv_id`` (the smallest conversation that begins so), ``depth`` in turns, ``parent_conv_id`` (null for
    the root), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` (each over the node and all below
    it: nodes without children, and the text that a cache of shared beginnings saves, ``n_convs - 1`` times
    the code points of a node's last text), and ``ends_sha256`` of the ids of the conversations that end there.

    Turns are ordered by ``turn``, null first, then role and text. Null roles and texts are empty. Turns
    without ``conv_id`` belong to no conversation. Without any conversation there is no node.
    """
    steps = stored(turn_prefixes(turns))
    prefixes = shared_prefixes(steps)
    lengths = ["above", "depth", "length"]
    named = stored(steps.join(prefixes, ["key", "conv_id"]).select("key", "conv_id", "n_convs", *lengths))

    # A node belongs to its smallest conversation; that owns the rest of its own path from there on.
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    saved = (F.col("n_convs") - 1) * F.col("length")
    owned = stored(named.withColumn("saved", F.sum(saved).over(below)))
    children = owned.groupBy(F.col("above").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    whole = owned.groupBy("conv_id").agg(F.min("depth").alias("owned_from"), F.max("saved").alias("more"))
    # What a conversation owns also lies below the beginnings that it shares with smaller ones. Its own
    # path ends in a leaf unless others go on from there, and those own nothing above.
    last = steps.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    leaves = last.join(children, "key", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    whole = stored(whole.join(leaves, "conv_id", "left").withColumn("leaf", F.coalesce("leaf", F.lit(0)).cast("long")))
    inherited = (steps.select("conv_id", "depth", "key").join(whole, "conv_id").where("depth < owned_from")
                 .groupBy("key").agg(F.sum("more").alias("more"), F.sum("leaf").alias("leaves")))

    ids = steps.select("conv_id").distinct()
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null")).distinct()
    ids = stored(ids)
    ends = ids.join(last, "conv_id", "left").select("conv_id", F.coalesce("key", F.lit(ROOT)).alias("key"))
    totals = whole.agg(F.coalesce(F.sum("more"), F.lit(0)).alias("saved"), F.sum("leaf").alias("leaves"))
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").crossJoin(totals).select(
        F.lit(ROOT).alias("key"), F.lit(None).cast("binary").alias("above"), F.lit(0).alias("depth"), "conv_id", "n_convs",
        "saved", F.greatest(F.coalesce("leaves", F.lit(0)), F.lit(1)).alias("n_leaves"))
    nodes = (owned.join(whole.select("conv_id", "leaf"), "conv_id").join(inherited, "key", "left")
             .select("key", "above", "depth", "conv_id", "n_convs", (F.col("saved") + F.coalesce("more", F.lit(0))).alias("saved"),
                     (F.col("leaf") + F.coalesce("leaves", F.lit(0))).alias("n_leaves")))
    nodes = stored(nodes.unionByName(root))
    parents = nodes.select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "above", "left").join(children, "key", "left").join(id_digests(ends), "key", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
