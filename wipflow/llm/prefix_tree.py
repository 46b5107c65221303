"""The tree of conversation openings: how many conversations share each sequence of first turns.

A node stands for a sequence of first turns and is named by a digest of it. Conversations are
worked off in shards. A shard lists the distinct digests of its conversations, gives each a
slot by a minimal perfect hash, adds its figures up in flat arrays at these slots, and carries
them from the deepest nodes to the root through an array of parent slots. Figures of one node
from several shards are then summed, so a shard may hold any conversations.

It takes two such passes. The first counts the conversations of every node. The second starts
from the nodes: each hands what it saves, and whether it is a leaf, to all nodes above it,
along the turns of its smallest conversation.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wipflow.session import materialize

#: Turns of a shard, unless one conversation holds more, and ids that are joined to text at a time (as a power of two).
SHARD, ID_BITS = 200_000, 12

ROOT = bytes(16)


class Slots:
    """A minimal perfect hash of distinct 16-byte digests, which tells other digests apart.

    Digests that are alone in their place of a first, sparse array get its slots in order; the
    rest go on to the next array.
    """

    def __init__(self, digests: np.ndarray):
        self.arrays, self.held, rest = [], np.zeros((len(digests), 2), np.uint64), digests
        base = 0
        while len(rest):
            at = self._place(rest, len(self.arrays), 2 * len(rest))
            alone = np.bincount(at, minlength=2 * len(rest)) == 1
            slots = np.where(alone, base + np.cumsum(alone) - 1, -1)
            self.arrays.append(slots)
            placed = alone[at]
            self.held[slots[at[placed]]] = rest[placed]
            base, rest = base + int(placed.sum()), rest[~placed]

    @staticmethod
    def _place(digests: np.ndarray, turn: int, size: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            x = (digests[:, 0] + np.uint64(turn) * digests[:, 1]) * np.uint64(0x9E3779B97F4A7C15)
        return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Slots of digests; a digest that was not among the first ones is an error."""
        out, rest = np.full(len(digests), -1), np.arange(len(digests))
        for turn, slots in enumerate(self.arrays):
            out[rest] = slots[self._place(digests[rest], turn, len(slots))]
            rest = rest[out[rest] < 0]
        if (self.held[out] != digests).any():
            raise KeyError("digest without a slot")
        return out


class Shard:
    """The nodes that a few conversations pass, given the digests of each one's nodes from the root."""

    def __init__(self, paths: list[bytes]):
        self.lengths = np.array([len(p) // 16 for p in paths], np.int64)
        digests = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
        self.first = np.cumsum(self.lengths) - self.lengths
        names = np.unique(digests.view([("a", np.uint64), ("b", np.uint64)]).ravel()).view(np.uint64).reshape(-1, 2)
        table = Slots(names)
        self.digests, self.slot = table.held, table.find(digests)
        depth = np.arange(len(digests)) - np.repeat(self.first, self.lengths)
        self.depth, self.parent = np.zeros(len(names), np.int64), np.full(len(names), -1)
        self.depth[self.slot] = depth
        self.parent[self.slot[depth > 0]] = self.slot[np.flatnonzero(depth > 0) - 1]
        order = np.argsort(-self.depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(self.depth[order])) + 1)

    def carry(self, figures: np.ndarray, ufunc=np.add) -> np.ndarray:
        """Figures of each slot with those of all nodes below."""
        for level in self.levels[:-1]:
            ufunc.at(figures, self.parent[level], figures[level])
        return figures

    def names(self, slots=slice(None)) -> pa.Array:
        return pa.array([x.tobytes() for x in self.digests[slots]], pa.binary())


def _shards(batches):
    """Rows of batches in runs of about ``SHARD`` turns, as lists of columns."""
    held, turns = [], 0
    for b in batches:
        paths = b.column("path").to_pylist()
        lo = 0
        for hi, path in enumerate(paths, 1):
            turns += len(path) // 16
            if turns >= SHARD:
                yield pa.concat_batches([*held, b.slice(lo, hi - lo)])
                held, turns, lo = [], 0, hi
        held.append(b.slice(lo))
    if any(len(b) for b in held):
        yield pa.concat_batches(held)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (digests of its nodes from the root, 16 bytes each) and ``sizes`` (bytes of each turn's text)."""
    part = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    told = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct(
            "turn", F.unhex(F.sha2(F.concat_ws(":", F.octet_length(part("role")), part("role"), part("text")), 256)).alias("digest"),
            F.octet_length(part("text")).cast("long").alias("size")).alias("said"))
    if conversations is not None:
        told = told.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")), allowMissingColumns=True)

    def run(batches):
        for b in batches:
            paths = []
            for digests in b.column("digests").to_pylist():
                path = [ROOT]
                for d in digests:
                    path.append(hashlib.blake2b(path[-1] + d, digest_size=16).digest())
                paths.append(b"".join(path))
            yield pa.RecordBatch.from_arrays([b.column("conv_id"), pa.array(paths, pa.binary()), b.column("sizes")],
                                             ["conv_id", "path", "sizes"])

    return told.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        "conv_id", F.col("said.digest").alias("digests"), F.col("said.size").alias("sizes")).mapInArrow(
        run, "conv_id long, path binary, sizes array<long>")


def _count(batches):
    """The nodes of each shard: conversations that pass, the smallest of them, and the bytes of the last text."""
    for b in _shards(batches):
        s = Shard(b.column("path").to_pylist())
        ids, end = b.column("conv_id").to_numpy(), s.slot[s.first + s.lengths - 1]
        convs, least, size = np.zeros(len(s.depth), np.int64), np.full(len(s.depth), np.iinfo(np.int64).max), np.zeros(len(s.depth), np.int64)
        np.add.at(convs, end, 1)
        np.minimum.at(least, end, ids)
        told = np.ones(len(s.slot), bool)
        told[s.first] = False
        size[s.slot[told]] = b.column("sizes").flatten().to_numpy()
        above = s.names(s.parent).to_pylist()
        above = pa.array([None if p < 0 else d for p, d in zip(s.parent, above)], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [s.names(), above, *map(pa.array, (s.depth, s.carry(convs), s.carry(least, np.minimum), size))],
            ["node", "parent", "depth", "n_convs", "conv_id", "size"])


def _collect(batches):
    """What the nodes of each shard, and those below them, save in all, and their leaves."""
    for b in _shards(batches):
        s = Shard(b.column("path").to_pylist())
        own = b.column("own")
        row = np.repeat(s.first, np.diff(own.offsets.to_numpy()))
        at = s.slot[row + own.flatten().field("depth").to_numpy()]
        figures = []
        for name in ("saved", "leaf"):
            x = np.zeros(len(s.depth), np.int64)
            np.add.at(x, at, own.flatten().field(name).to_numpy())
            figures.append(pa.array(s.carry(x)))
        yield pa.RecordBatch.from_arrays([s.names(), *figures], ["node", "saved_tokens", "n_leaves"])


def _hash_ends(batches):
    """SHA-256 of each node's texts in the order of rows."""
    node, digest = None, None
    for b in batches:
        done = []
        for name, text in zip(b.column("node").to_pylist(), b.column("text").to_pylist()):
            if name != node:
                done += [] if node is None else [(node, digest.hexdigest())]
                node, digest = name, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                         ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns that some conversation starts with, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name, by
    ``conv_id``, others that have no turns. Turns are ordered by ``turn``, null first, and those
    that share one by a digest of role and text; repeated rows are turns of their own. A null
    role or text counts as empty, rows without a ``conv_id`` are left out, other columns are
    ignored, and no conversations give no rows. Columns, all of them about the conversations
    that start with the sequence or the nodes that continue it:

    ``conv_id`` the smallest conversation; ``depth`` turns; ``parent_conv_id`` the ``conv_id`` of
    the node one turn shorter (null at the root); ``n_convs`` conversations; ``n_children`` nodes
    one turn longer; ``n_leaves`` nodes that nothing continues; ``saved_tokens`` bytes of text that
    need not be read again if shared turns are read once; ``ends_sha256`` digest of the ids,
    ascending and joined by commas, of the conversations that end here.
    """
    paths = materialize(conversation_paths(turns, conversations), "paths")
    nodes = materialize(paths.mapInArrow(
        _count, "node binary, parent binary, depth long, n_convs long, conv_id long, size long").groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"), F.min("size").alias("size")), "nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")
    own = nodes.groupBy("conv_id").agg(F.collect_list(F.struct(
        "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf"))).alias("own"))
    sums = paths.select("conv_id", "path").join(own, "conv_id").mapInArrow(
        _collect, "node binary, saved_tokens long, n_leaves long").groupBy("node").agg(
        F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))
    # Ids are joined to text a range at a time, so one node's many ids are never in one place.
    block = F.shiftright("conv_id", ID_BITS)
    ends = paths.groupBy(F.substring("path", -16, 16).alias("node"), block.alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("text"))
    ends = ends.repartition("node").sortWithinPartitions("node", "block").mapInArrow(_hash_ends, "node binary, ends_sha256 string")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, "parent", "left").join(sums, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
