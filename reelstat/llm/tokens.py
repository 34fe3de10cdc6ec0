"""Token-id files: whole documents as range-coded, checksummed blocks."""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.rangecoder import BLOCK_IDS, decode_ids, encode_ids
from reelstat.llm.storage import documents
from reelstat.session import fresh_dir

END_ID = 0
FRAME_IDS = 2 << 20
CACHED_WORDS = 1 << 20
FRAME = "shard int, frame int, n_docs int, n_ids long, docs binary, blocks binary, checks binary"
# A space before anything but white space always starts a new piece of the
# byte-level split, so texts without other spaces can be encoded word by word.
UNSAFE_SPACE = re.compile(r" (?!\S)")


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Ids of control strings are whatever the library makes of the whole text.
        controls = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([UNSAFE_SPACE.pattern, *controls]))
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint16).tobytes() for e in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """16-bit ids of each text, as bytes."""
        out = []
        for text in texts:
            if self.whole.search(text):
                out.append(self._encode([text])[0])
                continue
            first, *words = text.split(" ")
            fresh = list({w for w in words if w not in self.known})
            if len(self.known) + len(fresh) > CACHED_WORDS:
                self.known.clear()
                fresh = list(set(words))
            if fresh:
                self.known.update(zip(fresh, self._encode([" " + w for w in fresh])))
            out.append(b"".join([*self._encode([first]), *map(self.known.__getitem__, words)]))
        return out


def pack_frame(docs: list[tuple[int | None, bytes]]) -> tuple[int, int, bytes, bytes, bytes]:
    """Documents (id, 16-bit token ids) as: count, ids, document table, coded blocks, block checksums."""
    ids = np.frombuffer(b"".join(d[1] for d in docs), np.uint16)
    blocks = encode_ids(ids)
    names = np.array([d[0] if d[0] is not None else np.iinfo(np.int64).min for d in docs], np.int64)
    table = zlib.compress(names.tobytes() + np.array([len(d[1]) // 2 for d in docs], np.int64).tobytes())
    coded = struct.pack(f"<{len(blocks)}I", *map(len, blocks)) + b"".join(blocks)
    checks = [zlib.crc32(ids[at : at + BLOCK_IDS].tobytes()) for at in range(0, len(ids), BLOCK_IDS)]
    return len(docs), len(ids), table, coded, np.array(checks, np.uint32).tobytes()


def unpack_frame(n_docs: int, n_ids: int, table: bytes, coded: bytes, checks: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of a frame; a damaged block raises an error."""
    count = -(-n_ids // BLOCK_IDS)
    sizes = struct.unpack_from(f"<{count}I", coded)
    edges = np.append(0, np.cumsum(sizes, dtype=np.int64)) + 4 * count
    ids = decode_ids([coded[a:b] for a, b in zip(edges, edges[1:])], n_ids)
    for k, check in enumerate(np.frombuffer(checks, np.uint32)):
        if zlib.crc32(ids[k * BLOCK_IDS : (k + 1) * BLOCK_IDS].tobytes()) != check:
            raise ValueError(f"block {k} is damaged")
    names, lengths = np.frombuffer(zlib.decompress(table), np.int64).reshape(2, n_docs)
    ends = np.cumsum(lengths)
    for name, length, end in zip(names.tolist(), lengths.tolist(), ends.tolist()):
        yield None if name == np.iinfo(np.int64).min else name, ids[end - length : end]


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Write the token ids of all documents to ``path``, in ascending ``doc_id`` order.

    Each document is its whole text's ids and one id 0. A control string of the tokenizer
    within a text becomes its control id. Null and empty texts
    have only that end id; repeated rows are written as often as they occur;
    other columns are ignored. Files hold frames of about two million ids, a
    document never being split between frames.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, frame, held, size = WordEncoder(tokenizer_file), 0, [], 0
        shard, end = TaskContext.get().partitionId(), np.array([END_ID], np.uint16).tobytes()

        def packed() -> pa.RecordBatch:
            row = (shard, frame, *pack_frame(held))
            kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            return pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds)], [c.split()[0] for c in FRAME.split(", ")])

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = encoder.encode([t or "" for t in part["text"].to_pylist()])
                for doc, ids in zip(part["doc_id"].to_pylist(), texts):
                    held.append((doc, ids + end))
                    size += len(ids) // 2 + 1
                    if size >= FRAME_IDS:
                        yield packed()
                        frame, held, size = frame + 1, [], 0
        if held:
            yield packed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, FRAME).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document.

    ``start`` counts the ids of all documents before it; the checksum covers
    the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, frame, *packed = (column[row].as_py() for column in batch.columns)
                docs, sizes, checks = [], [], []
                for doc, ids in unpack_frame(*packed):
                    docs.append(doc)
                    sizes.append(len(ids))
                    checks.append(zlib.crc32(ids.astype("<u4").tobytes()))
                n = len(docs)
                columns = [
                    pa.array(np.full(n, shard, np.int32)),
                    pa.array(np.full(n, frame, np.int32)),
                    pa.array(docs, pa.int64()),
                    pa.array(np.cumsum(sizes) - sizes, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(checks, pa.int64()),
                ]
                yield pa.record_batch(columns, ["shard", "frame", "doc_id", "within", "n_tokens", "ids_crc32"])

    frames = spark.read.parquet(path)
    docs = frames.mapInArrow(run, "shard int, frame int, doc_id long, within long, n_tokens long, ids_crc32 long")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = frames.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    shards = shards.select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("shard_start"))
    before = Window.partitionBy("shard").orderBy("frame").rowsBetween(Window.unboundedPreceding, -1)
    starts = frames.select("shard", "frame", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("frame_start"))
    starts = starts.join(shards, "shard")
    start = F.col("shard_start") + F.col("frame_start") + F.col("within")
    return docs.join(starts, ["shard", "frame"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def tokenize_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write token files in the shared folder and read them back.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that
    the environment variable ``TOKENIZER_DIR`` names; executors read it too.
    """
    path = fresh_dir(docs.sparkSession, "tokens")
    write_token_files(docs, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_token_files(docs.sparkSession, path)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of every document's token ids in the corpus's token files."""
    return tokenize_documents(documents(spark, folder))
