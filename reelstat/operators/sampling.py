"""Exact, seeded, uniform sampling without replacement.

Every row gets a 64-bit key ``xxhash64(seed, identity)`` that depends only on
the row's identity (its file position, or its values plus a copy number), so
the key, and therefore the sample, is the same on any cluster layout. The
sample is the n rows with the smallest (key, identity); because the keys are a
seeded random permutation of the rows, each row is included with probability
n/N whatever its values or position.

Finding the n-th smallest key is a distributed selection: rows are counted
per 16-bit key prefix (at most 65,536 small rows reach the driver), the prefix
holding the n-th row is opened up by its next 16 bits, and so on until the
boundary bucket holds few rows, whose keys are then sorted. Each pass scans
only the identity columns; no pass moves rows to one task, and the final
filter keeps exactly n rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "__sample_key"
COPY = "__copy"
PREFIX_BITS = 16
# Boundary buckets at most this large are resolved by sorting their keys.
SMALL_BUCKET = 50_000


def with_copy_numbers(df: DataFrame, cols: list[str], chunk: int = 1 << 20) -> DataFrame:
    """Number identical rows 1, 2, ... so that repeated rows get distinct identities.

    Identical rows are indistinguishable, so each distinct row is counted
    (partial aggregation collapses a hot row before the shuffle) and its copy
    numbers are generated again: first in chunks of ``chunk`` copies, which are
    spread over tasks, then within each chunk. No task generates more than
    ``chunk`` copies of one row, however often it repeats.
    """
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__c"))
    last_chunk = F.floor((F.col("__c") - 1) / F.lit(chunk)).cast("long")
    chunks = counts.select(*cols, "__c", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)).alias("__k"))
    spread = chunks.repartition("__k", *cols)
    first = F.col("__k") * chunk + 1
    last = F.least(F.col("__c"), (F.col("__k") + 1) * chunk)
    return spread.select(*cols, F.explode(F.sequence(first, last)).alias(COPY))


def sample_keys(df: DataFrame, identity: list[str], seed: int) -> DataFrame:
    return df.withColumn(KEY, F.xxhash64(F.lit(seed), *[F.col(c) for c in identity]))


def _bucket(shift: int) -> Column:
    return F.shiftright(F.col(KEY), shift) if shift > 0 else F.col(KEY)


def _histogram(keyed: DataFrame, scope: Column, shift: int) -> list:
    rows = keyed.where(scope).groupBy(_bucket(shift).alias("b")).agg(F.count(F.lit(1)).alias("c")).collect()
    return sorted(rows, key=lambda r: r["b"])


def _boundary(keyed: DataFrame, identity: list[str], n: int, first_hist: list) -> Column:
    """Predicate selecting exactly the n rows with the smallest (key, identity)."""
    types = dict(keyed.dtypes)
    need = n
    taken: Column = F.lit(False)  # buckets wholly inside the sample
    scope: Column = F.lit(True)  # the bucket that holds the boundary
    shift = 64 - PREFIX_BITS
    hist = first_hist
    while True:
        cum = 0
        for row in hist:
            if cum + row["c"] >= need:
                taken = taken | (scope & (_bucket(shift) < F.lit(row["b"])))
                scope = scope & (_bucket(shift) == F.lit(row["b"]))
                need -= cum
                scope_rows = row["c"]
                break
            cum += row["c"]
        shift -= PREFIX_BITS
        if scope_rows <= SMALL_BUCKET or shift < 0:
            break
        hist = _histogram(keyed, scope, shift)
    cols = [KEY, *identity]
    ordered = keyed.where(scope).select(*cols).orderBy(*cols)
    last = ordered.limit(need).collect()[-1]
    bound = F.struct(*[F.lit(last[c]).cast(types[c]).alias(c) for c in cols])
    mine = F.struct(*[F.col(c) for c in cols])
    return taken | (scope & (mine <= bound))


def exact_sample(
    df: DataFrame,
    n: int,
    seed: int = 42,
    identity: list[str] | None = None,
    order: list[str] | None = None,
) -> DataFrame:
    """Exactly min(n, rows) rows, uniformly without replacement, repeatable per seed.

    ``identity`` columns must identify a row (default ``line_no`` when
    present). Without an identifying column every column plus a copy number
    is used, so repeated rows are distinct rows. The result keeps the input
    columns and is sorted by ``order`` (default: the identity columns).
    """
    base_cols = list(df.columns)
    if identity is None and "line_no" in df.columns:
        identity = ["line_no"]
    framed = df
    if identity is None:
        framed = with_copy_numbers(df, base_cols)
        identity = [*base_cols, COPY]
    keyed = sample_keys(framed, identity, seed)
    sort_cols = order or [c for c in identity if c in base_cols]
    if n <= 0:
        return df.where(F.lit(False)).orderBy(*sort_cols)
    first = _histogram(keyed, F.lit(True), 64 - PREFIX_BITS)
    total = sum(r["c"] for r in first)
    chosen = keyed if n >= total else keyed.where(_boundary(keyed, identity, n, first))
    return chosen.select(*base_cols).orderBy(*sort_cols)
