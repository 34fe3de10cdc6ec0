"""Removal of byte passages that occur more than once anywhere in a corpus.

A string counts as repeated if all its 200 bytes also start somewhere else.
Suffixes are only sorted where that can matter. Every 200-byte window names
one anchor, the 48-byte gram with the smallest hash inside it, so equal windows
have equal anchors at equal distance. Neighbouring windows with one anchor form
a stretch. Stretches that occur twice as a whole are repeated; the others are
sorted together with the different stretches around equal grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.links import whole_groups
from reelstat.llm.storage import documents
from reelstat.sinks.scratch import Scratch

LENGTH = 200
GRAM = 48
CHUNK_DOCUMENTS = 256
GROUP_STRETCHES = 50_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


class Anchors:
    """Finds the stretches of texts; keeps the powers that rolling hashes need."""

    def __init__(self, length: int = LENGTH, gram: int = GRAM):
        self.length, self.gram = length, gram
        self.up = self.down = np.ones(0, np.uint64)

    def stretches(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Text number, first window, windows and distance to the anchor of every stretch."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([len(t) for t in texts], np.int64)
        none = np.zeros(0, np.int64)
        if len(data) < self.length:
            return none, none, none, none
        if len(self.up) < len(data):
            self.up, self.down = (np.cumprod(np.full(len(data), b, np.uint64)) for b in (BASE, INVERSE))
        sums = np.cumsum(data * self.down[: len(data)])
        hashes = sums[self.gram - 1 :].copy()
        hashes[1:] -= sums[: -self.gram]
        hashes *= self.up[: len(hashes)]
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        # The low bits hold the place, so the smallest value also says where it lies, the first one on a tie.
        place = np.uint64((1 << int(len(data)).bit_length()) - 1)
        least = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
        width, wanted = 1, self.length - self.gram + 1
        while 2 * width <= wanted:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if wanted > width:
            least = np.minimum(least[: width - wanted], least[wanted - width :])
        anchor = (least & place).astype(np.int64)
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(texts)), sizes)[: len(anchor)]
        inside = np.arange(len(anchor)) + self.length <= ends[owner]
        change = np.ones(len(anchor) + 1, bool)
        change[1:-1] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
        edges = np.flatnonzero(change)
        first, count = edges[:-1], np.diff(edges)
        kept = inside[first]
        first, count = first[kept], count[kept]
        return owner[first], first - (ends - sizes)[owner[first]], count, anchor[first] - first


def repeated_windows(stretches: list[bytes], counts: np.ndarray, group: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which windows occur more than once among stretches of a group.

    Windows are numbered through all stretches. Suffixes start in buckets of
    equal 8-byte grams. A refinement sorts each suffix by its own bucket and
    the bucket of the suffix as many bytes later, which doubles the length
    that buckets tell apart; the new buckets serve the next refinement.
    """
    data = np.frombuffer(b"".join(stretches) + bytes(length), np.uint8)
    gram = np.zeros(len(data) - 7, np.uint64)
    for k in range(8):
        gram = (gram << np.uint64(8)) | data[k : len(data) - 7 + k]
    sizes = np.array([len(s) for s in stretches], np.int64)
    begin = np.cumsum(sizes) - sizes
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.repeat(begin, counts) + within
    bucket, reach = np.unique(gram, return_inverse=True)[1].astype(np.int64), 8
    while 2 * reach <= length:
        bucket = np.unique(bucket[:-reach] * len(data) + bucket[reach:], return_inverse=True)[1]
        reach *= 2
    pair = np.unique(bucket[start] * len(data) + bucket[start + length - reach], return_inverse=True)[1]
    _, same, times = np.unique(pair * (len(stretches) + 1) + np.repeat(group, counts), return_inverse=True, return_counts=True)
    return times[same] > 1


def _runs(flags: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags, [0]])))
    return [{"low": int(a), "high": int(b)} for a, b in zip(edges[::2], edges[1::2])]


RUNS = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))


def repeated_spans(docs: DataFrame, scratch: Scratch, length: int = LENGTH, group_stretches: int = GROUP_STRETCHES) -> DataFrame:
    """Byte ranges (``low``, ``high``) of repeated strings per document row (``doc_id``, ``row``), not merged."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, digest = Anchors(length, min(GRAM, length)), xxhash.xxh3_64_intdigest
        names = ["gram", "stretch", "doc_id", "row", "first", "windows", "ahead"]
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_DOCUMENTS):
                part = batch.slice(at, CHUNK_DOCUMENTS)
                texts = [t or b"" for t in part["text"].to_pylist()]
                owner, first, count, ahead = anchors.stretches(texts)
                places = list(zip(owner.tolist(), first.tolist(), count.tolist(), ahead.tolist()))
                grams = [digest(texts[o][f + a : f + a + anchors.gram]) for o, f, _, a in places]
                whole = [digest(texts[o][f : f + n + length - 1], a) for o, f, n, a in places]
                hashes = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (grams, whole)]
                own = pa.array(owner)
                small = [pa.array(x.astype(np.int32)) for x in (first, count, ahead)]
                yield pa.record_batch([*hashes, part["doc_id"].take(own), part["row"].take(own), *small], names)

    schema = "gram long, stretch long, doc_id long, row long, first int, windows int, ahead int"
    found = scratch.save(docs.mapInArrow(find, schema), "stretches")
    example = F.min(F.struct("doc_id", "row", "first", "windows")).alias("example")
    variants = found.groupBy("gram", "stretch").agg(F.count(F.lit(1)).alias("times"), example)
    variants = variants.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("gram")))
    variants = scratch.save(variants.where("times > 1 or variants > 1"), "variants")

    every = F.array(F.struct(F.lit(0).alias("low"), F.col("example.windows").alias("high")))
    whole = variants.where("times > 1").select("gram", "stretch", every.alias("runs"))

    wanted = variants.where("variants > 1").select(
        "example.doc_id", "example.row", F.struct("gram", "stretch", "times", "variants", "example.first", "example.windows").alias("s")
    )
    wanted = wanted.groupBy("doc_id", "row").agg(F.collect_list("s").alias("s"))
    wanted = wanted.withColumnsRenamed({"doc_id": "d", "row": "r"})
    cut = docs.join(wanted, F.expr("row = r and doc_id <=> d")).select("text", F.explode("s").alias("s"))
    cut = cut.select("s.*", F.expr(f"substring(text, s.first + 1, s.windows + {length - 1})").alias("bytes")).dropDuplicates(["gram", "stretch"])
    cut = scratch.save(cut, "cut-stretches")

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches, ["gram"]):
            counts = rows["windows"].to_numpy().astype(np.int64)
            group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, rows.num_rows)))
            flags = repeated_windows(rows["bytes"].to_pylist(), counts, group, length)
            runs = [_runs(f) for f in np.split(flags, np.cumsum(counts)[:-1])]
            some = pa.array([bool(r) and t == 1 for r, t in zip(runs, rows["times"].to_pylist())])
            out = pa.table([rows["gram"], rows["stretch"], pa.array(runs, RUNS)], ["gram", "stretch", "runs"]).filter(some)
            yield from out.combine_chunks().to_batches()

    kept = ["gram", "stretch", "times", "windows", "bytes"]
    sorted_ = cut.where(F.col("variants") <= group_stretches).select(*kept).repartition("gram").sortWithinPartitions("gram")
    parts = sorted_.mapInArrow(refine, "gram long, stretch long, runs array<struct<low:int,high:int>>")

    # Around a gram with very many different stretches, windows are counted one by one, which no task does alone.
    single = cut.where(F.col("variants") > group_stretches).withColumn("low", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)))
    window = F.expr(f"substring(bytes, low + 1, {length})")
    single = single.select("gram", "stretch", "times", "low", F.xxhash64(window).alias("a"), F.xxhash64(F.lit(1), window).alias("b"))
    common = single.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("a", "b")
    single = single.where("times = 1").join(common, ["a", "b"])
    run = F.array(F.struct(F.col("low").alias("low"), (F.col("low") + 1).alias("high")))
    covered = scratch.save(whole.union(parts).union(single.select("gram", "stretch", run)), "repeated-stretches")

    spans = found.join(covered, ["gram", "stretch"]).select("doc_id", "row", "first", F.explode("runs").alias("r"))
    return spans.select(
        "doc_id", "row", (F.col("first") + F.col("r.low")).alias("low"), (F.col("first") + F.col("r.high") + length - 1).alias("high")
    )


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH, group_stretches: int = GROUP_STRETCHES) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere.

    Texts count as UTF-8 bytes and strings never cross documents; the string
    may repeat in the same document and overlap itself. Returns ``doc_id``,
    ``kept`` (the remaining bytes, which may cut a character), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (removed runs) for every row of ``docs``.
    Null texts are empty; repeated rows are documents of their own, so texts
    long enough lose everything; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.col("text").cast("binary").alias("text"))
    spans = repeated_spans(rows, scratch, length, group_stretches)
    spans = scratch.save(spans.groupBy("doc_id", "row").agg(F.collect_list(F.struct("low", "high")).alias("spans")), "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                text, kept, at, runs = text or b"", [], 0, 0
                for low, high in sorted((s["low"], s["high"]) for s in spans or ()):
                    runs += low > at or not runs
                    kept.append(text[at:low])
                    at = max(at, high)
                kept = b"".join([*kept, text[at:]])
                out.append((kept, len(text), len(text) - len(kept), runs))
            columns = [pa.array(x, k) for x, k in zip(zip(*out), (pa.binary(), *[pa.int64()] * 3))]
            if out:
                yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = rows.join(spans.withColumnsRenamed({"doc_id": "d", "row": "r"}), F.expr("row = r and doc_id <=> d"), "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, how many repeat elsewhere, in how many runs, and a digest of the rest."""
    kept = drop_repeated_passages(documents(spark, folder))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
