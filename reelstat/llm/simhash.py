"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.links import Forest, pairs_in_groups, tile_buckets, whole_groups
from reelstat.llm.storage import documents
from reelstat.operators.components import components
from reelstat.sinks.scratch import Scratch

SHINGLE_WORDS = 3
MAX_BITS = 3
PIVOTS = 8
BITS = np.uint64(1) << np.arange(63, -1, -1, dtype=np.uint64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles; 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space, and repeated shingles
    count each time. A bit is set if more than half the shingle hashes set it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, seed = b" ".join(words), 42
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, seed)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-shingle_words].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], seed) for s, e in zip(starts, (ends[shingle_words - 1 :] - 1).tolist())], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int(BITS[2 * ones > len(hashes)].sum(dtype=np.uint64))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.record_batch([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, fp long")


def pivot_fingerprints(count: int = PIVOTS) -> list[int]:
    """Fixed pseudo-random reference fingerprints, as signed longs."""
    return [int(np.uint64(xxhash.xxh64_intdigest(b"pivot %d" % k)).view(np.int64)) for k in range(count)]


def pivot_buckets(fp: Column, max_bits: int, pivots: list[int]) -> tuple[Column, Column]:
    """Buckets of which any two fingerprints within ``max_bits`` bits share one.

    The 64 bits are cut into ``max_bits + 3`` blocks. Every pivot comes with
    variants that have one block inverted; its distance less a variant's tells
    how far the fingerprint's block lies from the pivot's. Fingerprints that
    differ in at most ``max_bits`` bits agree on three whole blocks at least,
    hence on those distances to every pivot, so each choice of three blocks
    gives one bucket.
    """
    blocks = max_bits + 3
    edges = [64 * k // blocks for k in range(blocks + 1)]
    coordinates = []
    for low, high in zip(edges, edges[1:]):
        mask = ((1 << high) - 1) ^ ((1 << low) - 1)
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        coordinates.append(
            [F.bit_count(fp.bitwiseXOR(F.lit(p))) - F.bit_count(fp.bitwiseXOR(F.lit(p ^ signed))) for p in pivots]
        )
    cells = F.array(*[F.xxhash64(F.lit(k), *c) for k, c in enumerate(coordinates)])
    return F.transform(
        F.array(*[F.array(*map(F.lit, c)) for c in combinations(range(blocks), 3)]),
        lambda c: F.xxhash64(F.get(F.col("cells"), c[0]), F.get(F.col("cells"), c[1]), F.get(F.col("cells"), c[2])),
    ), cells


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Link documents whose fingerprints differ in at most ``max_bits`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest document id reachable over
    links. Null, empty and wordless texts have fingerprint zero and link like
    any other; repeated rows stay repeated; an empty table gives no rows.
    Other columns are ignored. Exact copies of a fingerprint are linked once,
    so groups of copies cost one row each.
    """
    scratch = Scratch(docs.sparkSession)
    marked = scratch.save(fingerprints(docs, shingle_words), "fingerprints")
    distinct = scratch.save(marked.groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    pivots = pivot_fingerprints()
    buckets, cells = pivot_buckets(F.col("fp"), max_bits, pivots)
    keyed = distinct.withColumn("cells", cells).select("node", "fp", F.explode(buckets).alias("bucket"))
    reference = np.array(pivots, np.int64).view(np.uint64)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches, ["bucket", "low", "high"]):
            fp, node = rows["fp"].to_numpy().view(np.uint64), rows["node"].to_numpy()
            table = np.bitwise_count(fp[:, None] ^ reference).astype(np.int8)
            across = rows["low"].to_numpy() != rows["high"].to_numpy()
            forest = Forest(len(fp))
            for i, j in pairs_in_groups(starts, len(fp), across, rows["side"].to_numpy()):
                for pivot in range(len(reference)):
                    near = np.abs(table[i, pivot] - table[j, pivot]) <= max_bits
                    i, j = i[near], j[near]
                near = np.bitwise_count(fp[i] ^ fp[j]) <= max_bits
                forest.link(i[near], j[near])
            root = forest.roots(np.arange(len(fp)))
            linked = root != np.arange(len(fp))
            yield pa.record_batch([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])

    links = tile_buckets(keyed, "node").mapInArrow(link, "a long, b long")
    groups = distinct.join(components(scratch, links), "node", "left")
    groups = scratch.save(groups.select("fp", F.coalesce("component", "node").alias("component_id")), "groups")
    return marked.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of a corpus."""
    return near_duplicates(documents(spark, folder))
