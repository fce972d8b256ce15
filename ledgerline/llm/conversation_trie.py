"""The tree of conversation beginnings, for training that reads a shared beginning only once.

Every distinct run of first turns is a node. Spark deals out the conversations, and each task puts its
own, batch by batch, into a compacted trie whose edges span many turns. An edge is found by the hash
of the beginning at its handle, the depth within the edge that the highest power of two divides. So
the place where a conversation leaves the trie takes a binary search over its depths, not a walk.

A full trie, and the last one of a task, gives up its edges as one row for each node. Rows of one node
from several tasks are added up by a shuffle. So a beginning that a third of all conversations share
leaves each task as one row. Sums over subtrees need no walk either. Each node belongs to its smallest
conversation, whose nodes always form the end of its own path: each conversation adds what it owns to
the nodes on its path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import lists, settled, whole_text

ROOT = bytes(16)
#: Turns that a trie holds before it gives up its nodes.
TRIE_TURNS = 200_000
#: Of all nodes, a parent with more than one in so many as children is joined by broadcast. There
#: can't be more such parents than this number.
BUSY_PARENTS = 10_000


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & -1 << ((low ^ high).bit_length() - 1)


class Edge:
    """The nodes of depths ``low`` + 1 to ``high`` on ``path``; none but the last branches or ends a
    conversation. ``ended`` conversations end there, ``least`` is the smallest."""

    __slots__ = ("low", "high", "path", "rest", "ended", "least")

    def __init__(self, low: int, high: int, path: list[bytes], rest: list[int]):
        self.low, self.high, self.path, self.rest = low, high, path, rest
        self.ended, self.least = 0, None


class Trie:
    """Conversations by the hashes of their beginnings: ``path[d]`` stands for the first d turns."""

    def __init__(self):
        self.root = Edge(-1, 0, [ROOT], [0])
        self.edges = [self.root]
        self.handles: dict[bytes, Edge] = {}
        self.tops: dict[bytes, Edge] = {}
        self.turns = 0

    def _link(self, edge: Edge) -> None:
        self.handles[edge.path[fattest(edge.low, edge.high)]] = edge
        self.tops[edge.path[edge.low + 1]] = edge

    def exit(self, path: list[bytes]) -> tuple[Edge, int]:
        """The last edge that ``path`` enters, and the depth to which it follows it."""
        found, low, high = self.root, 0, len(path) - 1
        while low < high:
            at = fattest(low, high)
            edge = self.handles.get(path[at])
            if edge is None:
                high = at - 1
            elif edge.high < len(path) and edge.path[edge.high] == path[edge.high]:
                found, low = edge, edge.high
            else:
                return edge, self._shared(edge, path, at)
        if found.high + 1 < len(path):
            edge = self.tops.get(path[found.high + 1])
            if edge:
                return edge, self._shared(edge, path, found.high + 1)
        return found, found.high

    @staticmethod
    def _shared(edge: Edge, path: list[bytes], low: int) -> int:
        """The last depth, from ``low`` on, at which ``edge`` and ``path`` still agree."""
        high = min(edge.high, len(path) - 1)
        while low < high:
            at = (low + high + 1) // 2
            if edge.path[at] == path[at]:
                low = at
            else:
                high = at - 1
        return low

    def add(self, path: list[bytes], rest: list[int], conversation: int) -> None:
        edge, depth = self.exit(path)
        if depth < edge.high:
            upper = Edge(edge.low, depth, edge.path, edge.rest)
            edge.low = depth
            self._link(upper)
            self._link(edge)
            self.edges.append(upper)
            edge = upper
        if depth < len(path) - 1:
            edge = Edge(depth, len(path) - 1, path, rest)
            self._link(edge)
            self.edges.append(edge)
            self.turns += len(path) - 1 - depth
        edge.ended += 1
        edge.least = conversation if edge.least is None else min(edge.least, conversation)

    def nodes(self) -> Iterator[tuple]:
        """Each node: its hash and its parent's, depth, conversations through it, how many end there,
        the smallest one, and the bytes of all their texts from here on."""
        below: dict[bytes, list] = {}
        for edge in sorted(self.edges, key=lambda edge: -edge.high):
            count, least, weight = below.pop(edge.path[edge.high], (0, None, 0))
            count += edge.ended
            least = min(x for x in (least, edge.least) if x is not None)
            for depth in range(edge.high, edge.low, -1):
                weight += count * (edge.rest[depth] - sum(edge.rest[depth + 1:depth + 2]))
                yield (edge.path[depth], edge.path[depth - 1] if depth else None, depth, count,
                       edge.ended if depth == edge.high else 0, least, weight)
            if edge.low >= 0:
                others = below.get(edge.path[edge.low], (0, least, 0))
                below[edge.path[edge.low]] = (others[0] + count, min(others[1], least), others[2] + weight)


NODE_FIELDS = {"node": pa.binary(), "parent": pa.binary(), "depth": pa.int64(), "n_convs": pa.int64(),
               "ended": pa.int64(), "conv_id": pa.int64(), "weight": pa.int64()}
NODE_SCHEMA = ("node binary, parent binary, depth long, n_convs long, ended long, conv_id long, "
               "weight long")


def _local_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of the tries that a task builds."""
    def rows(trie: Trie) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*trie.nodes()), NODE_FIELDS.values())], list(NODE_FIELDS))

    trie = Trie()
    for batch in batches:
        for conversation, path, rest in zip(*(batch[name] for name in ("conv_id", "path", "rest"))):
            trie.add(path.as_py(), rest.as_py(), conversation.as_py())
            if trie.turns >= TRIE_TURNS:
                yield rows(trie)
                trie = Trie()
    if trie.root.ended or len(trie.edges) > 1:
        yield rows(trie)


def _beginnings(keys: pa.Array, sizes: pa.Array) -> pa.Array:
    """For each conversation the hashes of its first 0, 1, 2 ... turns, and the bytes of the texts from
    the last of these turns on."""
    paths, rests, offsets = [], [], [0]
    for conversation, bytes_ in zip(keys, sizes):
        paths.append(ROOT)
        for key in conversation:
            paths.append(xxhash.xxh3_128_digest(paths[-1] + key.as_py()))
        rests += reversed([*accumulate(reversed([0, *bytes_.as_py()]))])
        offsets.append(len(paths))
    return pa.StructArray.from_arrays([lists(paths, offsets, pa.binary()), lists(rests, offsets, pa.int64())],
                                      ["path", "rest"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (hashes of its first 0, 1, 2 ... turns) and ``rest`` (bytes of the texts
    from the last of these turns on)."""
    role, text = whole_text("role"), whole_text("text")
    key = F.substr(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)
                                  .cast("binary"), 256)), F.lit(1), F.lit(16))
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", key.alias("key"), F.octet_length(text).cast("long").alias("size")).alias("turn"))
    paths = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        every = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter(
            "conv_id IS NOT NULL").distinct()
        paths = every.join(paths, "conv_id", "full").select(
            "conv_id", F.coalesce("turns", F.array().cast(paths.schema["turns"].dataType)).alias("turns"))
    hashed = F.arrow_udf(_beginnings, "path array<binary>, rest array<long>")
    return paths.select("conv_id", hashed(F.col("turns")["key"], F.col("turns")["size"]).alias("found")).select(
        "conv_id", "found.*")


def _id_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows of one node as one text of ids, or several where they fill several batches."""
    for batch in batches:
        rows: dict[bytes, list[int]] = {}
        for node, conversation in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
            rows.setdefault(node, []).append(conversation)
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.binary()), pa.array([ids[0] for ids in rows.values()], pa.int64()),
             pa.array([",".join(map(str, ids)) for ids in rows.values()], pa.string())],
            ["node", "first", "ids"])


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of the ids of each node, whose texts follow each other."""
    current, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"]):
            if node == current:
                digest.update(b",")
            else:
                if digest:
                    nodes.append(current)
                    digests.append(digest.hexdigest())
                current, digest = node, hashlib.sha256()
            digest.update(ids.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())],
                                         ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays(
            [pa.array([current], pa.binary()), pa.array([digest.hexdigest()], pa.string())],
            ["node", "ends_sha256"])


def _end_digests(paths: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` of the nodes at which conversations end.

    The sorted ids are joined to texts before those of one node meet, and a task reads the texts one
    after another, so that it never holds the ids of a node.
    """
    ends = paths.select(F.element_at("path", -1).alias("node"), "conv_id")
    texts = (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
             .mapInArrow(_id_texts, "node binary, first long, ids string"))
    return (texts.repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(_id_digests, "node binary, ends_sha256 string"))


def _below(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """``node``, ``n_children``, ``n_leaves`` and ``distinct``, the bytes of the last texts of all
    nodes in the subtree.

    A conversation owns the nodes of depth ``top`` and more on its path, and adds them to those above.
    """
    owners = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.max((F.col("n_convs") == F.col("ended")).cast("long")).alias("leaf"))
    shares = paths.join(owners, "conv_id").select(
        "top", "leaf", (F.size("path") - 1).alias("last"), F.get("rest", F.col("top")).alias("own"),
        F.posexplode(F.arrays_zip("path", "rest")).alias("at", "step"))
    child = (F.col("at") + 1 >= F.col("top")) & (F.col("at") < F.col("last"))
    return shares.groupBy(F.col("step.path").alias("node")).agg(
        F.sum(child.cast("long")).alias("n_children"), F.sum("leaf").alias("n_leaves"),
        F.sum(F.when(F.col("at") >= F.col("top"), F.col("step.rest")).otherwise(F.col("own"))).alias("distinct"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``."""
    names = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    busy = F.broadcast(names.filter(F.col("n_children") > nodes.count() / BUSY_PARENTS)
                       .select(F.col("above").alias("parent"), F.col("parent_conv_id").alias("busy")))
    marked = nodes.join(busy, "parent", "left")
    near = marked.filter("busy IS NOT NULL OR parent IS NULL").withColumn("parent_conv_id", F.col("busy"))
    far = marked.filter("busy IS NULL AND parent IS NOT NULL").join(
        names.drop("n_children"), F.col("parent") == F.col("above")).drop("above")
    return near.unionByName(far)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct run of first turns, the empty one included.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``. Turns are equal if role and
    text are; NULL counts as empty. They stand in the order of ``turn``, NULL first, and in a fixed order
    by content where that ties. Repeated rows are repeated turns. Rows without a conv_id belong to no
    conversation. ``conversations`` may list further conv_ids, which have no turns. Without any
    conversation the result is empty. Further columns are not read. A task holds one conversation at a
    time, as 24 bytes for each turn.

    Returns for each node ``conv_id`` (the smallest conversation through it), ``depth`` (turns),
    ``parent_conv_id`` (the parent's conv_id), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children in its subtree, itself included), ``saved_tokens`` (bytes of text in its subtree that needn't
    be read again) and ``ends_sha256`` (of the ids that end there, ascending, joined by commas).
    """
    paths = settled(conversation_paths(turns, conversations))
    parts = paths.mapInArrow(_local_nodes, NODE_SCHEMA)
    nodes = settled(parts.groupBy("node", "parent", "depth").agg(
        F.sum("n_convs").alias("n_convs"), F.sum("ended").alias("ended"),
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("weight")))
    whole = settled(nodes.join(_below(nodes, paths), "node"))
    return (_with_parents(whole).join(_end_digests(paths), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("weight") - F.col("distinct")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
