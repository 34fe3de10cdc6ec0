"""Near-duplicate embeddings by cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.links import Forest, pairs_in_groups, tile_buckets, whole_groups
from reelstat.operators.components import components
from reelstat.sinks.scratch import Scratch

MIN_COSINE = 0.98
TABLES = 5
PROBES = 3


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the width is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(n, width // (2 * step), 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return x


def polytope_buckets(x: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """Buckets of unit vectors, as an array (rows, tables, probes) of longs.

    A table turns the vectors by two pseudo-random rotations (three rounds of
    random signs and a Hadamard transform each) and takes the closest signed
    axis of either as its bucket. The further probes replace the axis that was
    the closest call by the next best one.
    """
    n, dim = x.shape
    width = 1 << max(1, (dim - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :dim] = x
    random = np.random.default_rng(20)
    out = np.empty((n, tables, probes), np.int64)
    rows = np.arange(n)
    for table in range(tables):
        axes, gaps = [], []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * random.choice([-1.0, 1.0], width)) / np.sqrt(width)
            size = np.abs(turned)
            best = np.argpartition(-size, min(2, width - 1), axis=1)[:, :3]
            best = np.take_along_axis(best, np.argsort(-np.take_along_axis(size, best, 1), axis=1, kind="stable"), 1)
            if best.shape[1] < 3:
                best = np.pad(best, ((0, 0), (0, 3 - best.shape[1])), mode="edge")
            top = np.take_along_axis(size, best, 1)
            axes.append(2 * best + (np.take_along_axis(turned, best, 1) > 0))
            gaps.append(top[:, :1] - top)
        # Candidate probes: (best, best), one second axis, one third axis, both second axes.
        choices = [(0, 0), (0, 1), (1, 0), (1, 1), (0, 2), (2, 0)]
        cost = np.stack([gaps[0][:, a] + gaps[1][:, b] for a, b in choices], axis=1)
        codes = np.stack([axes[0][:, a] * 2 * width + axes[1][:, b] for a, b in choices], axis=1)
        cheap = np.argsort(cost, axis=1, kind="stable")[:, :probes]
        out[:, table] = codes[rows[:, None], cheap] + table * (2 * width) ** 2
    return out


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct (label, embedding) pairs that may link, with their smallest id and number of copies."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & x.isNotNull() & finite & F.exists(x, lambda v: v != 0))
    return usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES, probes: int = PROBES
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``min_cosine``.

    Returns one row per row of ``vectors`` (``vec_id``, ``embedding``,
    ``label``; other columns are ignored): ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest id reachable) and
    ``kept`` (true for that id). Vectors that are null, zero, not finite or
    without a label link with nothing. Equal vectors link with one another and
    are compared once. Every reported link is verified in double precision; a
    link is missed only if its vectors share no bucket in any table.
    """
    scratch = Scratch(vectors.sparkSession)
    distinct = scratch.save(usable_vectors(vectors), "distinct-vectors")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["embedding"]
            size = np.diff(lists.offsets.to_numpy())
            flat, at = lists.flatten().to_numpy().astype(float), np.append(0, np.cumsum(size))
            codes = np.empty((batch.num_rows, tables * probes), np.int64)
            for dim in np.unique(size):
                rows = np.flatnonzero(size == dim)
                x = flat[at[rows][:, None] + np.arange(dim)]
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                codes[rows] = polytope_buckets(x, tables, probes).reshape(len(rows), -1)
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * codes.shape[1])
            yield pa.record_batch(
                [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(codes.ravel()))], [*batch.schema.names, "codes"]
            )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches, ["bucket", "low", "high"]):
            n = rows.num_rows
            width = np.diff(rows["embedding"].chunk(0).offsets.to_numpy())[0] if n else 0
            x = rows["embedding"].chunk(0).flatten().to_numpy().astype(float)
            at = np.append(0, np.cumsum(np.diff(rows["embedding"].chunk(0).offsets.to_numpy())))
            codes = rows["codes"].chunk(0).flatten().to_numpy().reshape(n, tables, probes)
            code, label, copies = rows["code"].to_numpy(), rows["label"].to_numpy(), rows["copies"].to_numpy()
            node, size = rows["node"].to_numpy(), np.diff(at)
            if (size == width).all():
                x = x.reshape(n, width)
            else:
                wide = np.zeros((n, size.max()))
                wide[np.arange(size.max()) < size[:, None]] = x
                x = wide
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            links, forest = np.zeros(n, np.int64), Forest(n)
            across = rows["low"].to_numpy() != rows["high"].to_numpy()
            for i, j in pairs_in_groups(starts, n, across, rows["side"].to_numpy(), 1 << 16):
                same = (label[i] == label[j]) & (size[i] == size[j]) & (code[i] == code[j])
                i, j = i[same], j[same]
                near = np.einsum("ij,ij->i", x[i], x[j]) >= min_cosine
                i, j = i[near], j[near]
                # A pair counts in the first bucket that it shares, and only there.
                shared = codes[i][:, :, :, None] == codes[j][:, :, None, :]
                first = np.where(shared.any(axis=3), codes[i], np.iinfo(np.int64).max).min(axis=(1, 2), initial=np.iinfo(np.int64).max)
                once = first == code[i]
                i, j = i[once], j[once]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                forest.link(i, j)
            found = links > 0
            root = forest.roots(np.arange(n))
            yield pa.record_batch([pa.array(node[found]), pa.array(links[found]), pa.array(node[root[found]])], ["node", "links", "root"])

    listed = distinct.mapInArrow(hashed, distinct.schema.simpleString()[7:-1].replace(":", " ") + ", codes array<long>")
    keyed = listed.withColumn("code", F.explode("codes")).withColumn("bucket", F.xxhash64("label", F.size("embedding"), "code"))
    found = scratch.save(tile_buckets(keyed, "node").mapInArrow(compared, "node long, links long, root long"), "vector-links")
    groups = components(scratch, found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    per_vector = scratch.save(
        distinct.join(counts, "node", "left")
        .join(groups, "node", "left")
        .select(
            "label",
            "embedding",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        ),
        "vector-groups",
    )
    own = vectors.select("vec_id", "label", "embedding")
    return own.join(per_vector, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every vector of a corpus."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
