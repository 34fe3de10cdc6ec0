"""Shared beginnings of conversations, as a prefix tree in balanced parentheses.

Conversations are sorted by their turns and dealt out in ranges. Every range
becomes a shard: its part of the tree, written as one opening and one closing
parenthesis for each node. Only nodes on the way to a shard's first or last
conversation can lie in other shards too; those spines are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.sinks.scratch import Scratch

KEY_BYTES = 16
SHARD_TURNS = 1 << 20
BLOCK = 64
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
SHARD = """shard long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,
saved_tokens long, ends array<long>, key binary, parent_key binary, first_path binary, last_path binary, last_words array<long>"""


class Trie(NamedTuple):
    """``nodes`` of a prefix tree, and ``ends``, the conversations that end at each node."""

    nodes: DataFrame
    ends: DataFrame


class Excess:
    """Closing parentheses found by blocks that know their lowest excess."""

    def __init__(self, steps: np.ndarray):
        blocks = 1 << (max(1, -(-len(steps) // BLOCK)) - 1).bit_length()
        self.excess = np.full(blocks * BLOCK, np.iinfo(np.int64).min)
        self.excess[: len(steps)] = np.cumsum(steps)
        self.low = np.empty(2 * blocks, np.int64)
        self.low[blocks:] = self.excess.reshape(-1, BLOCK).min(axis=1)
        while blocks > 1:
            self.low[blocks // 2 : blocks] = self.low[blocks : 2 * blocks].reshape(-1, 2).min(axis=1)
            blocks //= 2

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """The closing parenthesis of every opening one: the next place with less excess."""
        found, wanted = np.empty(len(at), np.int64), self.excess[at] - 1
        open_, here = np.arange(len(at)), at + 1
        while len(open_):  # the rest of the own block
            inside = here % BLOCK != 0
            found[open_[~inside]] = self._after(here[~inside] // BLOCK, wanted[open_[~inside]])
            open_, here = open_[inside], here[inside]
            hit = self.excess[here] <= wanted[open_]
            found[open_[hit]] = here[hit]
            open_, here = open_[~hit], here[~hit] + 1
        return found

    def _after(self, block: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The first place from the start of ``block`` on whose excess is at most ``wanted``."""
        leaves = len(self.low) // 2
        node = block + leaves
        while (far := self.low[node] > wanted).any():  # up to a range that reaches low enough
            node = np.where(far, np.where(node % 2 == 1, (node + 1) // 2, node + 1), node)
        while (inner := node < leaves).any():  # and down to its first block
            left = np.where(inner, 2 * node, node)
            node = np.where(inner & (self.low[left] > wanted), left + 1, left)
        place, todo = (node - leaves) * BLOCK, np.arange(len(node))
        while len(todo):
            todo = todo[self.excess[place[todo]] > wanted[todo]]
            place[todo] += 1
        return place


def prefix_keys(path: bytes) -> list[bytes]:
    """One key for every prefix of a path, from the empty one on."""
    digest, keys = hashlib.sha256(), []
    for at in range(0, len(path) + 1, KEY_BYTES):
        keys.append(digest.digest()[:KEY_BYTES])
        digest.update(path[at : at + KEY_BYTES])
    return keys


def common_turns(rows: np.ndarray, turns: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many leading turns each conversation shares with the one before it."""
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(rows)) - starts[rows]
    before = np.maximum(rows - 1, 0)
    same = (rows > 0) & (place < sizes[before])
    other = np.where(same, starts[before] + place, 0)
    same &= (turns == turns[other]).all(axis=1)
    shared = np.zeros(len(sizes), np.int64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        first_change = np.minimum.reduceat(np.where(same, np.iinfo(np.int64).max, place), starts[filled])
        shared[filled] = np.minimum(first_change, sizes[filled])
    return shared


def build_shard(shard: int, rows: pa.Table) -> pa.RecordBatch:
    """The nodes of one shard of sorted conversations, with what its own conversations give them."""
    paths = rows["path"].to_pylist()
    sizes = np.array([len(p) // KEY_BYTES for p in paths], np.int64)
    turns = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, KEY_BYTES // 8)
    conv, words = rows["conv_id"].to_numpy(), pa.array(rows["words"].combine_chunks()).flatten().to_numpy()

    shared = common_turns(np.repeat(np.arange(len(sizes)), sizes), turns, sizes)
    shared[0] = -1  # the first conversation opens the root, too
    opened, closed = sizes - shared, np.append(0, sizes[:-1] - shared[1:])
    counts = np.append(np.stack([closed, opened], axis=1).ravel(), sizes[-1] + 1)
    steps = np.repeat(np.where(np.arange(len(counts)) % 2, 1, -1), counts)
    at = np.flatnonzero(steps > 0)
    tree = Excess(steps)
    close = tree.find_close(at)
    depth, n = tree.excess[at] - 1, len(at)
    inside = (close - at + 1) // 2  # nodes of the subtree, which follow one another

    # A conversation stands right after the last node that it opens.
    stands = np.cumsum(counts)[1::2]
    first, last = np.searchsorted(stands, at, "right"), np.searchsorted(stands, close, "right")
    members = last - first
    smallest = np.minimum.reduceat(np.append(conv, np.iinfo(np.int64).max), np.stack([first, last], axis=1).ravel())[::2]

    pairs = np.append(0, np.cumsum((steps[:-1] > 0) & (steps[1:] < 0)))  # leaves before each place
    own_words = np.where(depth > 0, np.append(words, 0)[(np.cumsum(sizes) - sizes)[first] + depth - 1], 0)
    saved = np.append(0, np.cumsum((members - 1) * own_words))
    by_depth = np.argsort(depth, kind="stable")
    parent = by_depth[np.searchsorted((depth * n + np.arange(n))[by_depth], (depth - 1) * n + np.arange(n)) - 1]
    children = np.bincount(parent[1:], minlength=n)
    ends = np.bincount(np.cumsum(opened) - 1, minlength=n)

    left, right = prefix_keys(paths[0]), prefix_keys(paths[-1])
    keys = np.full(n, None, object)
    ending = np.flatnonzero(close >= len(steps) - len(right))
    keys[ending] = [right[d] for d in depth[ending]]
    keys[: len(left)] = left
    parent_keys = np.where(depth > 0, keys[parent], None)
    inner = (depth > 0) & np.equal(parent_keys, None)
    edge = [None] * (n - 1)
    return pa.record_batch(
        [
            pa.array(np.full(n, shard)),
            pa.array(smallest),
            pa.array(depth),
            pa.array(smallest[parent], mask=~inner),
            pa.array(members),
            pa.array(children),
            pa.array(pairs[close] - pairs[at]),
            pa.array(saved[np.arange(n) + inside] - saved[:n]),
            pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(ends)), pa.int32()), pa.array(conv)),
            pa.array(keys, pa.binary()),
            pa.array(parent_keys, pa.binary()),
            pa.array([paths[0], *edge], pa.binary()),
            pa.array([paths[-1], *edge], pa.binary()),
            pa.array([rows["words"][-1].as_py(), *edge], pa.list_(pa.int64())),
        ],
        [c.split()[0] for c in SHARD.split(",")],
    )


def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, turns, shard = [], 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            held.append(batch.slice(at, 1024))
            turns += len(held[-1]["words"].flatten()) + held[-1].num_rows
            if turns >= SHARD_TURNS:
                yield build_shard(shard, pa.Table.from_batches(held))
                held, turns, shard = [], 0, shard + 1
    if held:
        yield build_shard(shard, pa.Table.from_batches(held))


def repeated_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What neighbouring shards counted twice: the nodes that the end of one and the start of the next share."""
    for batch in batches:
        for row in batch.to_pylist():
            ended, begun, words = row["last_path"], row["first_path"], row["last_words"]
            a, b = (np.frombuffer(p, np.uint8).reshape(-1, KEY_BYTES) for p in (ended, begun))
            common = min(len(a), len(b))
            change = np.flatnonzero((a[:common] != b[:common]).any(axis=1))
            common = int(change[0]) if len(change) else common
            onward = np.append(np.cumsum(words[:common][::-1], dtype=np.int64)[::-1], 0)
            saved = np.append(onward[0], onward[:-1]) if common else onward
            columns = [
                pa.array(prefix_keys(ended[: common * KEY_BYTES]), pa.binary()),
                pa.array([-1] * common + [0], pa.int64()),
                pa.array([-int(common == len(a))] * (common + 1), pa.int64()),
                pa.array(saved),
            ]
            yield pa.record_batch(columns, ["key", *COUNTS[1:]])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Build the prefix tree of conversations from their turns.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; turns are
    ordered by ``turn``, null first, then by role and text. A null role or text
    is empty. Rows without a ``conv_id`` belong to no conversation and are left
    out, other columns are ignored. ``conversations`` may list further
    ``conv_id`` values, so that those without any turn count as well.

    Every different sequence of first turns is a node; the root stands for no
    turns. A node's members are the conversations that start with it, and its
    name is its smallest member together with its depth. Returns

    * ``nodes``: ``conv_id``, ``depth``, ``parent_conv_id`` (null for the root),
      ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes of the
      subtree, the node included) and ``saved_tokens``: the words that need no
      second reading if every node of the subtree is read once for all members.
    * ``ends``: ``conv_id`` and ``depth`` of a node, ``part`` and ``ids``: the
      conversations without further turns, ascending over ``part`` and within
      ``ids``. Nodes where none ends have no row.

    Without conversations both are empty. A task holds the keys of a shard's
    turns, some 24 bytes each, never their texts; one conversation is not cut.
    """
    scratch = Scratch(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        F.struct(
            F.col("turn").isNotNull().alias("numbered"),
            "turn",
            role.alias("role"),
            F.sha2(F.concat_ws(":", F.length(role), role, text), 256).substr(1, 2 * KEY_BYTES).alias("key"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        ).alias("t"),
    )
    if conversations is not None:
        known = conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(None).cast(hashed.schema["t"].dataType).alias("t"))
        hashed = hashed.union(known)
    listed = hashed.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    paths = listed.select("conv_id", F.unhex(F.array_join("t.key", "")).alias("path"), F.col("t.words").alias("words"))
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    built = scratch.save(ordered.mapInArrow(build_shards, SHARD), "prefix-shards")

    spine = built.where("key IS NOT NULL")
    edges = built.where("first_path IS NOT NULL").select("shard", "first_path", "last_path", "last_words")
    before = Window.orderBy("shard")  # one row for each shard
    edges = edges.select("first_path", *[F.lag(c).over(before).alias(c) for c in ("last_path", "last_words")])
    repeated = edges.where("last_path IS NOT NULL").mapInArrow(
        repeated_spines, "key binary, n_children long, n_leaves long, saved_tokens long"
    )
    parts = spine.select("key", "parent_key", "conv_id", "depth", *COUNTS).unionByName(repeated, allowMissingColumns=True)
    merged = scratch.save(
        parts.groupBy("key").agg(
            F.min("conv_id").alias("conv_id"),
            F.min("depth").alias("depth"),
            F.min("parent_key").alias("parent_key"),
            *[F.sum(c).alias(c) for c in COUNTS],
        ),
        "prefix-spines",
    )
    # Children look their parent up among the spine nodes of their own shard, so the root is no hot key.
    names = spine.select("shard", "key").join(merged.select("key", F.col("conv_id").alias("spine_id")), "key")
    whole = built.where("key IS NULL").join(names.withColumnRenamed("key", "parent_key"), ["shard", "parent_key"], "left")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    nodes = whole.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "spine_id")).unionByName(
        merged.join(parents, "parent_key", "left"), allowMissingColumns=True
    )
    ends = built.where("key IS NULL").select("conv_id", "depth", "shard", "ends").union(
        spine.join(names, ["shard", "key"]).select("spine_id", "depth", "shard", "ends")
    )
    return Trie(
        nodes.select("conv_id", "depth", "parent_conv_id", *COUNTS),
        ends.where(F.size("ends") > 0).toDF("conv_id", "depth", "part", "ids"),
    )


def digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids; the parts of a node follow one another."""
    node, digest = None, None

    def done(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*[(*key, text.hexdigest()) for key, text in found])
        return pa.record_batch([pa.array(list(c)) for c in columns], ["conv_id", "depth", "ends_sha256"])

    for batch in batches:
        found = []
        for key, ids in zip(zip(batch["conv_id"].to_pylist(), batch["depth"].to_pylist()), batch["ids"].to_pylist()):
            text = ",".join(map(str, ids)).encode()
            if key == node:
                digest.update(b"," + text)
                continue
            if node:
                found.append((node, digest))
            node, digest = key, hashlib.sha256(text)
        if found:
            yield done(found)
    if node:
        yield done([(node, digest)])


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``conversation_trie`` with ``ends_sha256``, a digest of the conversations that end there."""
    nodes, ends = conversation_trie(turns, conversations)
    by_node = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
    digests = by_node.select("conv_id", "depth", "ids").mapInArrow(digest_ids, "conv_id long, depth long, ends_sha256 string")
    none = F.lit(hashlib.sha256().hexdigest())
    return nodes.join(digests, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none))
