"""Removal of lines that many documents share, by a sharded minimal perfect hash."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.storage import Carried, documents
from reelstat.sinks.scratch import Scratch

MIN_CHARS = 40
MIN_DOCUMENTS = 5
SHARD_LINES = 1 << 19
PASS_LINES = 1 << 23
# Rows without an id count as the smallest id.
NO_ID = -(1 << 63)


def line_hashes(text: bytes, min_chars: int = MIN_CHARS) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Lines of a text, the positions of those long enough, and their 128-bit key hashes.

    A key is the line without white space at either end, A-Z lower-cased.
    """
    lines = text.split(b"\n")
    at, hashes = [], []
    for k, line in enumerate(lines):
        key = line.strip()
        if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
            at.append(k)
            hashes.append(xxhash.xxh3_128_digest(key.lower()))
    return lines, np.array(at, np.int64), np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2)


class LineIndex:
    """Minimal perfect hash over one shard's lines, with a fingerprint, a count and an owner for each.

    A key takes the first level where no other key falls on its slot. Its
    index is the number of taken slots before that one, so the arrays have no
    gaps.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray, documents: np.ndarray, owner: np.ndarray):
        self.levels, before, left = [], 0, np.arange(len(high))
        index = np.empty(len(high), np.int64)
        while len(left):
            size = max(64, 2 * len(left))
            slot = self._slot(high[left], low[left], len(self.levels), size)
            alone = np.bincount(slot, minlength=size)[slot] == 1
            taken = np.zeros(size, bool)
            taken[slot[alone]] = True
            rank = np.cumsum(taken, dtype=np.int32) - 1
            self.levels.append((taken, rank, before))
            index[left[alone]] = before + rank[slot[alone]]
            before += int(alone.sum())
            left = left[~alone]
        self.fingerprint, self.documents, self.owner = np.empty_like(low), np.empty_like(documents), np.empty_like(owner)
        self.fingerprint[index], self.documents[index], self.owner[index] = low, documents, owner

    @classmethod
    def restored(cls, arrays: bytes) -> LineIndex:
        index = cls.__new__(cls)
        vars(index).update(pickle.loads(arrays))
        return index

    @staticmethod
    def _slot(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (high ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9) + low * np.uint64(2 * level + 1)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def find(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in the arrays, and which keys are really there."""
        at, open_ = np.zeros(len(high), np.int64), np.arange(len(high))
        for level, (taken, rank, before) in enumerate(self.levels):
            slot = self._slot(high[open_], low[open_], level, len(taken))
            hit = taken[slot]
            at[open_[hit]] = before + rank[slot[hit]]
            open_ = open_[~hit]
        known = np.ones(len(high), bool)
        known[open_] = False
        if len(self.fingerprint):
            known &= self.fingerprint[at] == low
        return at, known


def drop_shared_lines(
    docs: DataFrame,
    carry: list[str],
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    pass_lines: int = PASS_LINES,
) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents, except where the largest id holds them.

    Returns the columns ``carry`` of ``docs`` with ``kept`` (the remaining
    lines joined by newlines), ``n_lines`` and ``n_dropped``. Keys shorter
    than ``min_chars`` code points always stay. A null text counts as empty
    and has one line. Every row counts as a document; of rows that repeat the
    largest id all keep their lines. A row without an id has the smallest one.
    A carried column named like a result is replaced by it.

    The index of shared lines is broadcast in parts of at most ``pass_lines``
    lines (about 40 bytes each), one pass over the documents for each part.
    """
    spark, scratch, carried = docs.sparkSession, Scratch(docs.sparkSession), Carried(docs, carry)
    names = [*carried.names]
    doc_id = F.coalesce("doc_id", F.lit(NO_ID)).alias("reader")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, keys = [], []
            for doc, text in zip(batch["reader"].to_pylist(), batch["text"]):
                _, _, found = line_hashes(text.as_py() or b"", min_chars)
                found = found if len(found) < 2 else np.unique(found, axis=0)
                owners.append(np.full(len(found), doc))
                keys.append(found)
            key = np.concatenate(keys).view(np.int64) if keys else np.zeros((0, 2), np.int64)
            owner = np.concatenate(owners).astype(np.int64) if owners else np.zeros(0, np.int64)
            yield pa.record_batch([pa.array(key[:, 0]), pa.array(key[:, 1]), pa.array(owner)], ["high", "low", "doc_id"])

    text = F.col("text").cast("binary").alias("text")
    lines = docs.select(doc_id, text).mapInArrow(hashed, "high long, low long, doc_id long")
    shared = lines.groupBy("high", "low").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("owner"))
    shared = scratch.save(shared.where(F.col("documents") >= min_documents), "shared-lines")
    shards = max(1, -(-shared.count() // SHARD_LINES))

    def indexed(rows: pa.Table) -> pa.Table:
        high, low = (rows[c].to_numpy().view(np.uint64) for c in ("high", "low"))
        index = LineIndex(high, low, rows["documents"].to_numpy(), rows["owner"].to_numpy())
        return pa.table({"shard": rows["shard"][:1], "index": pa.array([pickle.dumps(vars(index))], pa.binary())})

    shard = F.pmod(F.col("high"), F.lit(shards)).cast("int")
    built = shared.withColumn("shard", shard).groupBy("shard").applyInArrow(indexed, "shard int, index binary")
    built = scratch.save(built, "line-index")

    marked = docs.select(*carried.columns, doc_id, text.alias("lines"), F.lit(None).cast("array<int>").alias("dropped"))

    def probe(part) -> object:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            indexes = {s: LineIndex.restored(i) for s, i in part.value}
            for batch in batches:
                texts, readers = batch["lines"], batch["reader"].to_pylist()
                found = [line_hashes(t.as_py() or b"", min_chars)[1:] for t in texts]
                key = np.concatenate([f[1] for f in found]) if found else np.zeros((0, 2), np.uint64)
                count = [len(f[0]) for f in found]
                reader = np.repeat(np.array(readers, object), count)
                drop, home = np.zeros(len(key), bool), (key[:, 0].view(np.int64) % shards)
                for s, index in indexes.items():
                    own = np.flatnonzero(home == s)
                    at, known = index.find(key[own, 0], key[own, 1])
                    own, at = own[known], at[known]
                    drop[own] = index.owner[at] != reader[own]
                edges = np.append(0, np.cumsum(count)).astype(int)
                dropped = [
                    sorted({*(before or ()), *found[k][0][drop[edges[k] : edges[k + 1]]].tolist()})
                    for k, before in enumerate(batch["dropped"].to_pylist())
                ]
                columns = [*batch.columns[:-1], pa.array(dropped, pa.list_(pa.int32()))]
                yield pa.record_batch(columns, batch.schema.names)

        return run

    schema = marked.schema
    per_pass = max(1, pass_lines // SHARD_LINES)
    for first in range(0, shards, per_pass):
        rows = built.where(F.col("shard").between(first, first + per_pass - 1)).toLocalIterator()
        part = spark.sparkContext.broadcast([(r["shard"], bytes(r["index"])) for r in rows])
        marked = marked.mapInArrow(probe(part), schema)
        if first + per_pass < shards:
            marked = scratch.save(marked, "marked-lines")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, dropped in zip(batch["lines"], batch["dropped"].to_pylist()):
                lines, gone = (text.as_py() or b"").split(b"\n"), set(dropped)
                counts.append(len(lines))
                kept.append(b"\n".join(x for k, x in enumerate(lines) if k not in gone) if gone else b"\n".join(lines))
            yield pa.record_batch(
                [*batch.columns[: len(names)], pa.array(kept, pa.binary()), pa.array(counts, pa.int64()), pa.array(map(len, batch["dropped"].to_pylist()), pa.int64())],
                [*names, "kept", "n_lines", "n_dropped"],
            )

    done = marked.mapInArrow(joined, carried.with_fields(("kept", "binary"), ("n_lines", "long"), ("n_dropped", "long")))
    return carried.restored(done.withColumn("kept", F.col("kept").cast("string")), "kept", "n_lines", "n_dropped")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many are dropped as shared, and a digest of the rest."""
    kept = drop_shared_lines(documents(spark, folder), ["doc_id"])
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
