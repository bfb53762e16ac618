"""The tree of conversation beginnings: how many conversations share each, and what sharing saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_NODES = 500_000  # nodes that a task holds at a time
FANOUT = 64  # values under one minimum of the excess

ROOT = bytes(16)
_PART = pa.schema(
    {
        "node": pa.binary(), "parent": pa.binary(), "depth": pa.int64(), "conv_id": pa.int64(), "parent_conv_id": pa.int64(),
        "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "spine": pa.bool_(),
    }
)
_PART_DDL = (
    "node binary, parent binary, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, spine boolean"
)


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Position of the parenthesis that closes each of ``opens``.

    ``excess`` is the number of open parentheses after each position. The partner is the next
    position with an excess below that of the opening one. Minima over blocks, and over blocks
    of blocks, let the search skip whatever stays above it: it climbs until a block to the
    right holds the partner and then descends into it.
    """
    top = np.iinfo(np.int64).max
    levels = [excess]
    while len(levels[-1]) > FANOUT or len(levels) == 1:
        padded = np.full(-(-len(levels[-1]) // FANOUT) * FANOUT, top)
        padded[: len(levels[-1])] = levels[-1]
        levels[-1] = padded.reshape(-1, FANOUT)
        levels.append(levels[-1].min(axis=1))
    levels[-1] = np.pad(levels[-1], (0, FANOUT - len(levels[-1])), constant_values=top).reshape(1, FANOUT)
    target, at, found = excess[opens] - 1, opens.copy(), np.full(len(opens), -1)
    climbing = np.arange(len(opens))
    for level, blocks in enumerate(levels):
        block, place = np.divmod(at[climbing], FANOUT)
        hit = (blocks[block] <= target[climbing, None]) & (np.arange(FANOUT) > place[:, None])
        here = hit.any(axis=1)
        found[climbing[here]] = level
        at[climbing[here]] = block[here] * FANOUT + hit[here].argmax(axis=1)
        at[climbing[~here]] = block[~here]
        climbing = climbing[~here]
    for level in range(len(levels) - 2, -1, -1):
        down = np.flatnonzero(found > level)
        at[down] = at[down] * FANOUT + (levels[level][at[down]] <= target[down, None]).argmax(axis=1)
    return at


class Shard:
    """Balanced parentheses of the beginnings in a run of sorted, distinct conversations.

    Beginnings that the conversation before the shard has too are opened again but marked as
    known, so that sums over all shards count every beginning once.
    """

    def __init__(self, before: list[tuple] | None):
        self.bits: list[int] = []
        self.key, self.parent, self.depth, self.bytes = [ROOT], [-1], [0], [0]
        self.known, self.path_bytes = [before is not None], [0]
        self.ends, self.least = [0], [None]
        self.before, self.open, self.last = before, [0], None
        self.bits.append(1)
        self.retracted = -1  # depth of a leaf of an earlier shard that goes on here

    def add(self, path: list[tuple], conversations: int, least: int) -> None:
        previous = self.before if self.last is None else self.last
        shared = 0
        while previous is not None and shared < min(len(path), len(previous)) and path[shared] == previous[shared]:
            shared += 1
        if self.last is None:
            if self.before is not None and shared == len(self.before):
                self.retracted = shared
        else:
            self.bits += [0] * (len(self.last) - shared)
            del self.open[shared + 1 :]
        for depth in range(len(self.open), len(path) + 1):
            turn, top = path[depth - 1], self.open[-1]
            self.open.append(len(self.key))
            self.key.append(hashlib.md5(self.key[top] + turn[0]).digest())
            self.parent.append(top)
            self.depth.append(depth)
            self.bytes.append(turn[1])
            self.path_bytes.append(self.path_bytes[top] + turn[1])
            self.known.append(depth <= shared)
            self.ends.append(0)
            self.least.append(None)
            self.bits.append(1)
        self.ends[self.open[-1]], self.least[self.open[-1]] = conversations, least
        self.last = path

    def summarise(self) -> pa.RecordBatch:
        """One row per beginning: what this shard knows of it and of all that follows it."""
        bits = np.array(self.bits + [0] * len(self.open), np.int8)
        opens = np.flatnonzero(bits)
        close = find_close(np.cumsum(2 * bits.astype(np.int64) - 1), opens)
        until = np.cumsum(bits)[close]  # beginnings opened before a subtree closes
        first = np.arange(len(opens))
        leaf = (np.append(bits[1:], 0)[opens] == 0).astype(np.int64)
        parent, depth = np.array(self.parent), np.array(self.depth)
        known, ends = np.array(self.known), np.array(self.ends, np.int64)
        path_bytes = np.array(self.path_bytes, np.int64)

        def below(values: np.ndarray) -> np.ndarray:
            running = np.concatenate([[0], np.cumsum(values)])
            return running[until] - running[first]

        n_convs, n_leaves = below(ends), below(leaf)
        if self.retracted >= 0:
            n_leaves[: self.retracted + 1] -= 1  # the shared beginnings come first
        above = np.where(parent < 0, 0, path_bytes[parent])
        told = below(ends * path_bytes) - n_convs * above  # bytes of all conversations from here on
        saved = told - below(np.where(known, 0, np.array(self.bytes, np.int64)))
        n_children = np.bincount(parent[1:][~known[1:]], minlength=len(opens))
        highest = np.iinfo(np.int64).max
        least = np.array([highest if x is None else x for x in self.least], np.int64)
        for level in range(depth.max(), 0, -1):
            at = np.flatnonzero(depth == level)
            np.minimum.at(least, parent[at], least[at])
        spine = known.copy()
        spine[self.open] = True  # the next shard may go on with these
        columns = [
            self.key, [None] + [self.key[p] for p in parent[1:]], depth, least,
            pa.array(least[parent], mask=spine[parent] | (parent < 0)),
            n_convs, n_children, n_leaves, saved, spine,
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, t) if not isinstance(c, pa.Array) else c for c, t in zip(columns, _PART.types)], schema=_PART)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, path``: digest and byte length of each turn of a conversation, in order."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes")
    )
    order = F.sort_array(F.collect_list(F.struct("turn", "digest", "bytes")))
    paths = said.groupBy("conv_id").agg(F.transform(order, lambda t: F.struct(t["digest"], t["bytes"])).alias("path"))
    if conversations is None:
        return paths
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    nothing = F.array().cast("array<struct<digest:binary,bytes:bigint>>")
    return ids.join(paths, "conv_id", "full").select("conv_id", F.coalesce("path", nothing).alias("path"))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the sorted ids of each node, joined by commas, fed id by id."""
    node = running = None
    for batch in batches:
        nodes, hashes = [], []
        for this, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if this == node:
                running.update(b",%d" % conv_id)
                continue
            if node is not None:
                nodes.append(node)
                hashes.append(running.hexdigest())
            node, running = this, hashlib.sha256(b"%d" % conv_id)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(hashes, pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([running.hexdigest()])], ["node", "ends_sha256"])


def conversation_tree(
    turns: DataFrame, conversations: DataFrame | None = None, shard_nodes: int = SHARD_NODES
) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``conv_id, turn, role, text``.

    A beginning of ``depth`` turns is a node of a tree, from the empty one at depth 0, and its
    members are the conversations that start with it. Returns ``conv_id`` (the smallest member),
    ``depth``, ``parent_conv_id`` (that of the beginning one turn shorter), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes that follow, itself included), ``saved_tokens``
    (bytes of last turns that need not be stored again because members share them, summed over
    the node and all that follow) and ``ends_sha256`` (of the sorted ids of members without
    further turns, joined by commas).

    Turns are ordered by ``turn``, null first, equal ones by content. A null role or text is
    empty. Rows without ``conv_id`` belong to no conversation. ``conversations`` may list further
    ids, which have no turns. Without any conversation there are no rows.

    Equal conversations are counted first. The distinct ones are sorted and cut into shards of
    up to ``shard_nodes`` nodes, each written as balanced parentheses. Nodes at the edge of a
    shard go on in the next one. They are few, and their parts are added up. A conversation's
    turns are gathered in one row as 24 bytes each, and the ids of equal conversations pass
    through one task in order, as the hash needs them. The session needs a checkpoint folder.
    """
    spark = turns.sparkSession
    paths = _paths(turns, conversations)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        paths.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"))
        .repartitionByRange(parts, "path").sortWithinPartitions("path")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    # The last conversation of each partition, for the start of the next one.
    lasts = {r.part: [tuple(t) for t in r.path] for r in ordered.groupBy("part").agg(F.max("path").alias("path")).collect()}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for row in batch.to_pylist():
                path = [(t["digest"], t["bytes"]) for t in row["path"]]
                if shard is None:
                    earlier = [p for p in lasts if p < row["part"]]
                    shard = Shard(lasts[max(earlier)] if earlier else None)
                elif len(shard.key) >= shard_nodes:
                    yield shard.summarise()
                    shard = Shard(shard.last)
                shard.add(path, row["n"], row["least"])
        if shard is not None:
            yield shard.summarise()

    known = ordered.mapInArrow(build, _PART_DDL).checkpoint()
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = known.where("spine").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    columns = ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    inner = known.where("not spine").select(*columns, "parent_conv_id")
    nodes = inner.unionByName(merged.select(*columns, F.lit(None).cast("long").alias("parent_conv_id")))

    chain = lambda node, turn: F.unhex(F.md5(F.concat(node, turn["digest"])))
    ends = paths.select(F.aggregate("path", F.lit(ROOT), chain).alias("node"), "conv_id")
    hashed = ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_hash_ends, "node binary, ends_sha256 string")
    return (
        nodes.join(above, "parent", "left").join(hashed, "node", "left")
        .select(
            "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
            "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
