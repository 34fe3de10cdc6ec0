"""Byte-level BPE, encoding and decoding, as DuckDB queries in every partition.

The parts of a word are rows, one for each place. A recursive query joins
neighbouring parts with the merge table and contracts each word's pair of the
lowest rank, the leftmost of equals, until no word has a pair left. Decoding
joins ids with the vocabulary and aggregates their bytes in order.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from reelstat.llm.storage import documents
from reelstat.sinks.scratch import Scratch

# The split pattern that belongs to the rank files.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space before a visible character always starts a new piece, so the text
# between two of them can be encoded by itself.
WORD_END = re.compile(r" (?=\S)")
KNOWN_WORDS = 1 << 20
QUERY_BYTES = 1 << 17
BATCH_BYTES = 1 << 21
BATCH_IDS = 1 << 18

MERGE_PARTS = """
WITH RECURSIVE parts(word, place, id) USING KEY (word, place) AS (
    SELECT word, place, id FROM bytes
    UNION ALL (
        WITH best AS (
            SELECT a.word, min(merges.id::BIGINT << 32 | a.place) AS pair
            FROM parts AS a
            JOIN parts AS b ON b.word = a.word AND b.place = a.place + 1
            JOIN merges ON merges.first = a.id AND merges.second = b.id
            GROUP BY a.word
        ),
        contracted AS (
            SELECT word, place, id, (pair & 4294967295)::INTEGER AS met, (pair >> 32)::INTEGER AS merged
            FROM parts JOIN best USING (word)
            WHERE id >= 0 AND place <> (pair & 4294967295) + 1
        )
        SELECT word, place - (place > met)::INTEGER, CASE WHEN place = met THEN merged ELSE id END FROM contracted
        UNION ALL
        SELECT word, max(place - (place > met)::INTEGER) + 1, -1 FROM contracted GROUP BY word
    )
)
SELECT word, id FROM parts WHERE id >= 0 ORDER BY word, place
"""

JOIN_BYTES = """
SELECT text, array_to_string(list(bytes ORDER BY place), '') AS bytes
FROM ids JOIN vocabulary USING (id)
GROUP BY text
"""


class Vocabulary:
    """The tables of a rank file in a DuckDB database of this process, and the words met so far."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        ranks = self.ranks
        halves = [(ranks.get(t[:k]), ranks.get(t[k:]), i) for t, i in ranks.items() for k in range(1, len(t))]
        first, second, merged = zip(*[m for m in halves if m[0] is not None and m[1] is not None])
        self.database = duckdb.connect(config={"threads": 1})
        self._load("merges", first=pa.array(first, pa.int32()), second=pa.array(second, pa.int32()), id=pa.array(merged, pa.int32()))
        # One character for every byte, as the bytes of one token needn't be text.
        self._load("vocabulary", id=pa.array(ranks.values(), pa.int32()), bytes=pa.array([t.decode("latin-1") for t in ranks]))
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(PIECES)
        texts = ((t.decode(errors="ignore"), i) for t, i in ranks.items())
        self.whole = {t: np.int32(i).tobytes() for t, i in texts if ranks.get(t.encode()) == i}
        self.pieces = self.whole.copy()
        self.words: dict[str, bytes] = {}  # without the space before them

    def _load(self, name: str, **columns: pa.Array) -> None:
        self.database.register("given", pa.table(columns))
        self.database.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.database.unregister("given")

    def _query(self, sql: str, name: str, **columns: np.ndarray) -> dict[str, np.ndarray]:
        self.database.register(name, pa.table(columns))
        found = self.database.execute(sql).fetchnumpy()
        self.database.unregister(name)
        return found

    def merge(self, pieces: list[bytes]) -> Iterator[bytes]:
        """32-bit ids of each piece, as bytes."""
        sizes = np.array([len(p) for p in pieces], np.int64)
        text = np.frombuffer(b"".join(pieces), np.uint8)
        word = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        place = (np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
        found = self._query(MERGE_PARTS, "bytes", word=word, place=place, id=self.single[text])
        ids = np.asarray(found["id"], np.int32)
        edges = np.append(0, np.cumsum(np.bincount(found["word"], minlength=len(pieces))))
        return (ids[a:b].tobytes() for a, b in zip(edges.tolist(), edges[1:].tolist()))

    def learn(self, words: list[str]) -> list[bytes]:
        """32-bit ids of different words, as bytes; new pieces go through the merge query."""
        split = list(map(self.split.findall, words))
        fresh = list({p for own in split for p in own}.difference(self.pieces))
        ends = np.cumsum([len(p) for p in fresh], dtype=np.int64) // QUERY_BYTES
        for part in np.split(np.arange(len(fresh)), np.flatnonzero(np.diff(ends)) + 1) if fresh else []:
            own = [fresh[k] for k in part]
            self.pieces.update(zip(own, self.merge([p.encode() for p in own])))
        known = self.pieces.__getitem__
        return [known(own[0]) if len(own) == 1 else b"".join(map(known, own)) for own in split]

    def encode(self, texts: list[str]) -> list[bytes]:
        """32-bit ids of each text, as bytes."""
        if len(self.words) + len(self.pieces) > KNOWN_WORDS:
            self.words, self.pieces = {}, self.whole.copy()
        split = list(map(WORD_END.split, texts))
        firsts = self.learn([own[0] for own in split])
        fresh = list({w for own in split for w in own[1:]}.difference(self.words))
        self.words.update(zip(fresh, self.learn([" " + w for w in fresh])))
        known = self.words.__getitem__
        return [first + b"".join(map(known, own[1:])) for first, own in zip(firsts, split)]

    def decode(self, texts: pa.ListArray) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        ids, sizes = texts.flatten().to_numpy(), texts.value_lengths().to_numpy()
        text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        found = self._query(JOIN_BYTES, "ids", text=text, place=np.arange(len(ids), dtype=np.int32), id=ids)
        out = [b""] * len(sizes)
        for k, joined in zip(found["text"].tolist(), found["bytes"].tolist()):
            out[k] = joined.encode("latin-1")
        return out


@functools.lru_cache(1)
def vocabulary(ranks_file: str) -> Vocabulary:
    """One vocabulary for all partitions that a Python worker handles."""
    return Vocabulary(ranks_file)


def default_ranks() -> str:
    """``byte_bpe_50k.tiktoken`` in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def slices(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose sizes sum to about ``most``, or single larger rows."""
    ends = np.cumsum(sizes.to_numpy(), dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def encode_texts(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Token ids of every text: one row per row of ``docs`` with ``doc_id`` and ``ids``.

    ``ranks_file`` holds the vocabulary, one base64 token and its rank a line;
    executors read it, too. Strings that other tokenizers use as control
    tokens are ordinary text. Null and empty texts have no ids; repeated rows
    stay repeated, other columns are ignored, an empty table gives no rows. The
    time for a text grows with its length, but with the square of the length of
    an unbroken string of letters.
    """
    path = ranks_file or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        for batch in batches:
            for part in slices(batch, pc.binary_length(batch["text"]), BATCH_BYTES):
                found = known.encode(part["text"].to_pylist())
                edges = np.append(0, np.cumsum([len(f) // 4 for f in found])).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.record_batch([part["doc_id"], ids], ["doc_id", "ids"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Turn the column ``ids`` back into ``text``, as bytes; other columns stay as they are.

    Null and empty lists become empty texts; an id outside the vocabulary
    stands for nothing. ``text`` must not be the name of another column.
    """
    path = ranks_file or default_ranks()
    others = [c for c in encoded.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        for batch in batches:
            for part in slices(batch, pc.list_value_length(batch["ids"]), BATCH_IDS):
                yield pa.record_batch([*(part[c] for c in others), pa.array(known.decode(part["ids"]), pa.binary())], [*others, "text"])

    schema = StructType([*(encoded.schema[c] for c in others), StructField("text", BinaryType())])
    given = encoded.withColumn("ids", F.coalesce("ids", F.array().cast("array<int>")))
    return given.mapInArrow(run, schema)


def token_round_trip(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, a digest of the ids and one of the bytes that they decode to.

    The ids are written before they are decoded, so that a task holds one
    Python worker at a time.
    """
    encoded = Scratch(docs.sparkSession).save(encode_texts(docs), "token-ids").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        "ids",
    )
    decoded = decode_texts(encoded)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document of a corpus."""
    return token_round_trip(documents(spark, folder))
