"""Benchmark decontamination with a full-text index per training shard."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.storage import documents

WINDOW_WORDS = 10
SHARD_WORDS = 1 << 20
SAMPLE_EVERY = 8
MAX_BENCHMARK_BYTES = 1 << 28

# Words are runs of digits, letters and non-ASCII bytes; A-Z count as a-z.
WORD_BYTES = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
SPACED = bytes(b if b in WORD_BYTES else 0x20 for b in bytes(range(256)).lower())
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

FOUND = "n_words long, n_hit long, items array<long>, spans array<struct<start:int,end:int>>"


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(SPACED).split()


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by doubling the length that ranks compare."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    reach, n = 1, len(text)
    while len(text) and rank.max() < n - 1:
        later = np.zeros(n, np.int64)
        later[:-reach] = rank[reach:] + 1
        rank = np.unique(rank * (n + 1) + later, return_inverse=True)[1]
        reach *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


class WaveletMatrix:
    """Ranks of symbols in a sequence, one bit vector per level."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for level in reversed(range(max(1, int(largest).bit_length()))):
            bit = (symbols >> level) & 1
            ones = np.append(0, np.cumsum(bit)).astype(np.int32)
            self.levels.append((level, ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])
        self.first = self.follow(np.arange(largest + 1), np.zeros(largest + 1, np.int64))

    def follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, ones, zeros in self.levels:
            at = np.where((symbol >> level) & 1, zeros + ones[at], at - ones[at])
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before each position."""
        return self.follow(symbol, at) - self.first[symbol]

    def access(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols at the positions, and their ranks there."""
        symbol = np.zeros(len(at), np.int64)
        for level, ones, zeros in self.levels:
            bit = ones[at + 1] - ones[at]
            symbol |= bit.astype(np.int64) << level
            at = np.where(bit, zeros + ones[at], at - ones[at])
        return symbol, at - self.first[symbol]


class ShardIndex:
    """FM-index of a shard's word sequence; word 0 ends a run and is never searched."""

    def __init__(self, words: np.ndarray, largest: int):
        ends = words == 0
        unique_ends = np.where(ends, np.cumsum(ends) - 1, words + int(ends.sum()))
        order = suffix_array(unique_ends)
        self.matrix = WaveletMatrix(words[order - 1], largest)
        self.before = np.append(0, np.cumsum(np.bincount(words, minlength=largest + 1)))[:-1]
        sampled = (np.arange(len(words)) % SAMPLE_EVERY == 0) | np.append(True, ends[:-1])
        kept = sampled[order]
        self.sampled, self.nth = kept, np.cumsum(kept) - 1
        self.positions = order[kept]
        self.size = len(words)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows (low, high) of the suffixes that start with each phrase, read from its last word."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for back in range(1, phrases.shape[1] + 1):
            open_ = np.flatnonzero((lengths >= back) & (low < high))
            word = phrases[open_, lengths[open_] - back]
            low[open_] = self.before[word] + self.matrix.rank(word, low[open_])
            high[open_] = self.before[word] + self.matrix.rank(word, high[open_])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows, walking back to the nearest sampled position."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            word, rank = self.matrix.access(rows[walking])
            rows[walking] = self.before[word] + rank
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.positions[self.nth[rows]] + steps


class Phrases:
    """The distinct windows of a benchmark, and the items that hold each."""

    def __init__(self, items: list[tuple[int | None, bytes | None]], window: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in split_words(text)]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                windows.setdefault(tuple(ids[at : at + window]), set()).add(item)
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.words = np.zeros((len(windows), window), np.int64)
        for row, ids in enumerate(windows):
            self.words[row, : len(ids)] = ids
        self.items = [sorted(x, key=lambda i: (i is None, i)) for x in windows.values()]
        self.shortest = int(self.lengths.min(initial=window))

    def find(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Occurrences in texts given as word ids: phrase, first word (counted over all texts), length."""
        words = np.concatenate([np.append(t, 0) for t in texts]) if texts else np.zeros(0, np.int64)
        # A phrase lies inside a run of benchmark words; shorter runs need no index.
        ends = np.flatnonzero(words == 0)
        runs = np.diff(np.append(-1, ends)) - 1
        long_enough = np.repeat(runs >= self.shortest, runs + 1)
        origin = np.flatnonzero(long_enough)
        none = np.zeros(0, np.int64)
        if not len(origin) or not len(self.lengths):
            return none, none, none
        index = ShardIndex(words[origin], len(self.vocabulary))
        low, high = index.search(self.words, self.lengths)
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(count)), count)
        row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
        return phrase, origin[index.locate(row)], self.lengths[phrase]

    def mark(self, texts: list[bytes | None]) -> Iterator[dict]:
        """For each text: words, hit words, items found, merged byte spans of the hits."""
        get = self.vocabulary.get
        ids = [np.array([get(w, 0) for w in split_words(t)], np.int64) for t in texts]
        phrase, first, length = self.find(ids)
        bounds = np.append(0, np.cumsum([len(i) + 1 for i in ids])).astype(np.int64)
        change = np.zeros(bounds[-1] + 1, np.int64)
        np.add.at(change, first, 1)
        np.add.at(change, first + length, -1)
        hit = np.cumsum(change) > 0
        text_of = np.searchsorted(bounds, first, "right") - 1
        found: dict[int, set] = {}
        for text, window in {*zip(text_of.tolist(), phrase.tolist())}:
            found.setdefault(text, set()).update(self.items[window])
        for k, text in enumerate(texts):
            row = {"n_words": len(ids[k]), "n_hit": 0, "items": [], "spans": []}
            if k in found:
                own = hit[bounds[k] : bounds[k + 1] - 1]
                edges = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]])))
                at = [m.span() for m in WORD.finditer(text)]
                spans = [{"start": at[a][0], "end": at[b - 1][1]} for a, b in zip(edges[::2], edges[1::2])]
                row |= {"n_hit": int(own.sum()), "items": sorted(found[k], key=lambda i: (i is None, i)), "spans": spans}
            yield row


def find_benchmark(docs: DataFrame, benchmark: DataFrame, carry: list[str], window: int = WINDOW_WORDS) -> DataFrame:
    """Find benchmark passages of ``window`` words in whole document texts.

    ``benchmark`` (``item_id``, ``text``) is the query set that every task
    holds in memory; more than 256 MB of it is refused. An item of fewer words
    is one passage; an item without words has none. Returns the columns
    ``carry`` of ``docs`` with ``n_words``, ``n_hit`` (words inside any
    passage), ``items`` (ids found) and ``spans`` (merged byte ranges of the
    UTF-8 text). Null and empty texts have no words; repeated rows give
    repeated results.
    """
    bytes_ = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if bytes_ > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark holds {bytes_} bytes of text; split it into sets of at most {MAX_BENCHMARK_BYTES}")
    items = benchmark.select("item_id", F.col("text").cast("binary")).collect()
    items = docs.sparkSession.sparkContext.broadcast([(r[0], bytes(r[1] or b"")) for r in items])
    kept = docs.select(*carry).schema
    found = pa.schema(
        [
            ("n_words", pa.int64()),
            ("n_hit", pa.int64()),
            ("items", pa.list_(pa.int64())),
            ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(items.value, window)
        for batch in batches:
            # Shards of about SHARD_WORDS words, taking six bytes a word; no text is split.
            shard = np.cumsum(pc.fill_null(pc.binary_length(batch["searched"]), 0).to_numpy()) // (6 * SHARD_WORDS)
            cuts = np.unique([0, *(np.flatnonzero(np.diff(shard)) + 1), batch.num_rows])
            for low, high in zip(cuts, cuts[1:]):
                part = batch.slice(low, high - low)
                marks = pa.Table.from_pylist(list(phrases.mark(part["searched"].to_pylist())), found).combine_chunks()
                columns = [*part.columns[:-1], *(c.chunk(0) for c in marks.columns)]
                yield pa.record_batch(columns, [*carry, *found.names])

    out = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), FOUND])
    return docs.select(*carry, F.col("text").cast("binary").alias("searched")).mapInArrow(run, out)


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with all benchmark passages cut from ``text``; other rows and columns stay as they are."""
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    found = find_benchmark(whole, benchmark, ["document"], window).withColumn("bytes", F.col("document.text").cast("binary"))
    cut = F.expr(
        """aggregate(
            spans,
            named_struct('kept', cast('' as binary), 'next', 1),
            (s, x) -> named_struct('kept', concat(s.kept, substring(bytes, s.next, x.start + 1 - s.next)), 'next', x.end + 1),
            s -> concat(s.kept, substring(bytes, s.next)))"""
    ).cast("string")
    text = F.when(F.col("n_hit") > 0, cut).otherwise(F.col("document.text")).alias("text")
    return found.select(*[text if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many repeat a benchmark passage, and which items they come from."""
    found = find_benchmark(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), ["doc_id"])
    listed = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
