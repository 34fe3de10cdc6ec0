"""Periodic stretches of words, found by catchers over blocks of doubling size.

A catcher sits on a completed block of b words, b a power of two, and compares
it with the last b words each time another word is appended. A match at
distance q tells of a square: q words that repeat at once. The squares of one
period that follow one another merge into a run. Distances from 2b - 1 to
4b - 2 are watched, so the block sizes share out all periods, and any stretch
of q words holds a whole block of its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4
BATCH_BYTES = 1 << 22
COMPARED = 1 << 22
MIX = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start:long,length:long,period:long>>"


def doubled(prints: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of 2 * ``size`` words at every place from those of ``size`` words."""
    joined = prints[:-size] * MIX
    joined ^= joined >> np.uint64(29)
    joined += prints[size:]
    joined *= MIX
    return joined ^ (joined >> np.uint64(32))


def matches(prints: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(block number, distance) wherever a catcher on a block of ``size`` words meets its words again."""
    span = 2 * size
    blocks = (len(prints) - 1) // size + 1
    ahead = np.concatenate([prints, np.zeros(2 * span, np.uint64)])[span - 1 :]
    step = prints.itemsize
    appended = np.lib.stride_tricks.as_strided(ahead, (blocks, span), (size * step, step))
    found = []
    rows = max(1, COMPARED // span)
    for at in range(0, blocks, rows):
        hit = np.flatnonzero(appended[at : at + rows] == prints[at * size : (at + rows) * size : size, None])
        found.append(hit + at * span)
    hit = np.concatenate(found)
    return hit // span, hit % span + span - 1


def find_runs(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs in texts that follow one another.

    ``words`` holds a fingerprint for every word and ends each text with a
    fingerprint found nowhere else; ``lengths`` counts each text's words with
    that end, longest first. A run repeats its smallest period at least
    ``MIN_REPEATS`` times, has ``MIN_WORDS`` words or more and can't be
    extended. Fingerprints have 64 bits; equal ones count as equal words.
    """
    found, levels, size = [], [], 1
    ends = np.cumsum(lengths)
    while True:
        # Only texts that can hold a run of this size's shortest period.
        texts = np.searchsorted(-lengths, -MIN_REPEATS * (2 * size - 1), "right")
        if not texts:
            break
        upto = ends[texts - 1]
        levels.append(words if size == 1 else doubled(levels[-1][: upto + size // 2], size // 2))
        block, period = matches(levels[-1][:upto], size)
        order = np.argsort(period, kind="stable")
        block, period = block[order], period[order]
        firsts = np.flatnonzero((np.diff(period, prepend=0) != 0) | (np.diff(block, prepend=0) != 1))
        count = np.diff(np.append(firsts, len(block)))
        start, period = block[firsts] * size, period[firsts]
        # A run has at least this many matching words, fewer than two blocks of them outside whole blocks.
        long = (count + 2) * size - 2 >= (MIN_REPEATS - 1) * period
        start, period, stop = start[long], period[long], start[long] + count[long] * size
        for level in range(len(levels) - 1, -1, -1):  # the suffix comparisons at either end
            prints, part = levels[level], 1 << level
            last = len(prints) - 1
            more = (stop + period <= last) & (prints[np.minimum(stop, last)] == prints[np.minimum(stop + period, last)])
            stop += part * more
            back = np.maximum(start - part, 0)
            more = (start >= part) & (prints[back] == prints[np.minimum(back + period, last)]) & (back + period <= last)
            start -= part * more
        found.append(np.stack([start, stop + period, period]))
        size *= 2
    start, end, period = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    kept = end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
    start, end, period = start[kept], end[kept], period[kept]
    # A stretch also repeats multiples of its period; the smallest one counts.
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    first = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    return start[first], end[first], period[first]


def collapse(texts: list[bytes]) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """Every text's runs (start, length, period), and its words without the repeats."""
    split = [t.split() for t in texts]
    order = sorted(range(len(split)), key=lambda k: -len(split[k]))
    lengths = np.array([len(split[k]) + 1 for k in order], np.int64)
    ends = np.cumsum(lengths)
    words = np.fromiter((hash(w) for k in order for w in (*split[k], (k,))), np.int64, int(ends[-1])).view(np.uint64)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    start, end, period = find_runs(words, lengths)
    owner = np.searchsorted(ends, start, "right")
    begins = (ends - lengths)[owner]
    for text, s, e, q in zip(owner.tolist(), (start - begins).tolist(), (end - begins).tolist(), period.tolist()):
        runs[order[text]].append((s, e - s, q))
    out = []
    for own, found in zip(split, runs):
        if found:
            dropped = np.zeros(len(own) + 1, np.int64)
            for s, n, q in found:
                dropped[s + q] += 1
                dropped[s + n] -= 1
            own = [w for w, d in zip(own, np.cumsum(dropped).tolist()) if not d]
        out.append(b" ".join(own))
    return runs, out


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """Find the periodic stretches of every text and keep one period of each.

    Words end at ASCII white space. A run is a stretch of at least six words
    that repeats its smallest period four times or more and that no word
    beside it continues. Returns one row per row of ``docs``: ``doc_id``,
    ``runs`` (``start`` as a word number from 0, ``length`` and
    ``period`` in words; by start, then end) and ``text``: the words that no
    run holds after its first period, joined by one space. Null, empty and
    wordless texts have no words, no runs and an empty text. Repeated rows stay
    repeated, other columns are ignored, an empty table gives no rows. A task
    works on about 4 MB of texts at once, or on one longer text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy().astype(np.int64))
            cuts = np.flatnonzero(np.diff(ends // BATCH_BYTES, prepend=0))
            for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                if low == high:
                    continue
                part = batch.slice(low, high - low)
                runs, texts = collapse(part["text"].to_pylist())
                kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
                found = [[dict(zip(("start", "length", "period"), r)) for r in rows] for rows in runs]
                yield pa.record_batch([part["doc_id"], pa.array(found, kind), pa.array(texts, pa.binary())], ["doc_id", "runs", "text"])

    whole = docs.selectExpr("doc_id", "CAST(coalesce(text, '') AS BINARY) AS text")
    return whole.mapInArrow(run, f"doc_id long, runs {RUNS}, text binary").selectExpr("doc_id", "runs", "CAST(text AS STRING) AS text")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """A summary of ``collapse_repeats`` for every text.

    ``doc_id``, ``n_runs``, the run with the most repeats (``start``,
    ``length``, ``period`` and ``exponent_milli``, its thousandths of periods
    rounded down; the first and then shortest period of equals; null without
    runs), and digests of all runs, one line each by start and period, and of
    the collapsed text.
    """
    found = collapse_repeats(docs)
    ranked = F.transform(
        "runs", lambda r: F.struct((r.length / r.period).alias("times"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length"))
    )
    lines = F.transform(
        F.array_sort(F.transform("runs", lambda r: F.struct(r.start.alias("start"), r.period.alias("period"), r.length.alias("length")))),
        lambda r: F.concat(r.start.cast("string"), F.lit(","), r.length.cast("string"), F.lit(","), r.period.cast("string"), F.lit("\n")),
    )
    best = found.select("doc_id", "text", F.size("runs").cast("long").alias("n_runs"), F.array_max(ranked).alias("best"), F.array_join(lines, "").alias("lines"))
    return best.selectExpr(
        "doc_id",
        "n_runs",
        "-best.start AS start",
        "best.length AS length",
        "-best.period AS period",
        "1000 * best.length div -best.period AS exponent_milli",
        "sha2(lines, 256) AS runs_sha256",
        "sha2(text, 256) AS collapsed_sha256",
    )
