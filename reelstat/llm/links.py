"""Pairs inside buckets, without hot tasks.

Buckets come from a hashing operator. A bucket of any size is compared whole:
large ones are dealt out as pairs of bounded tiles, and a tile pair reports a
spanning forest instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 4096


def tile_buckets(rows: DataFrame, node: str, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Deal rows (with a ``bucket`` column) out to tile pairs of bounded size.

    Buckets of one row are dropped. Within a partition rows are sorted so that
    a tile pair (``bucket``, ``low``, ``high``) is contiguous; ``side`` tells
    which of the two tiles a row belongs to (0 for both sides of a tile with
    itself). Both sides of the join with the bucket sizes are shuffled: rows
    that were exploded from a small table look small to the optimizer, which
    would otherwise collect them all for a broadcast.
    """
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("bucket_rows")).where("bucket_rows > 1")
    tiles = F.ceil(F.col("bucket_rows") / tile_rows).cast("int")
    dealt = (
        rows.join(sizes.hint("merge"), "bucket")
        .withColumn("tiles", tiles)
        .withColumn("own", F.pmod(F.xxhash64(node), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .withColumn("side", (F.col("own") > F.col("other")).cast("int"))
        .drop("bucket_rows", "tiles", "own", "other")
    )
    return dealt.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no group is cut; yields (rows, group starts)."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        starts = _starts(held, keys)
        if len(starts) > 1:
            yield held.slice(0, starts[-1]).combine_chunks(), starts[:-1]
            held = held.slice(starts[-1])
    if held is not None and held.num_rows:
        yield held.combine_chunks(), _starts(held, keys)


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        column = table[key].to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def pairs_in_groups(
    starts: np.ndarray, n: int, across: np.ndarray, side: np.ndarray, block: int = 1 << 20
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All row pairs (i < j) of each group, in arrays of about ``block`` pairs.

    ``across`` marks rows of groups made of two tiles: only pairs with
    different ``side`` count there.
    """
    sizes = np.diff(np.append(starts, n))
    ends = np.repeat(starts + sizes, sizes)
    here = np.arange(n)
    left, right, held = [], [], 0
    for shift in range(1, int(sizes.max(initial=1))):
        here = here[here + shift < ends[here]]
        i, j = here, here + shift
        keep = ~across[i] | (side[i] != side[j])
        left.append(i[keep])
        right.append(j[keep])
        held += int(keep.sum())
        if held >= block:
            yield np.concatenate(left), np.concatenate(right)
            left, right, held = [], [], 0
    if held:
        yield np.concatenate(left), np.concatenate(right)


class Forest:
    """Union-find over row positions, updated with whole arrays of links."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, x: np.ndarray) -> np.ndarray:
        up = self.parent[x]
        while (higher := self.parent[up]).tobytes() != up.tobytes():
            up = higher
        return up

    def link(self, i: np.ndarray, j: np.ndarray) -> None:
        while len(i):
            a, b = self.roots(i), self.roots(j)
            apart = a != b
            i, j = i[apart], j[apart]
            np.minimum.at(self.parent, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
