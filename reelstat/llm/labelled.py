"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_PER_CLASS = 2000
LONGEST_SAMPLE_BYTES = 1 << 16


def held_out(doc_id: Column) -> Column:
    """Every fifth document by checksum of its id is kept out of training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int = SAMPLE_PER_CLASS) -> tuple[list[bytes], list[int]]:
    """At most ``per_class`` texts of either class of ``label`` (0 or 1), never held-out ones.

    Documents are chosen by a hash of their id among those of up to 64 KB of
    text, so the sample is the same on every run and fits the driver. Rows
    with a null text or label don't count.
    """
    usable = docs.where(F.octet_length("text") <= LONGEST_SAMPLE_BYTES).select("doc_id")
    known = labels.select("doc_id", F.col(label).alias("label")).where(F.col("label").isin(0, 1) & ~held_out(F.col("doc_id")))
    known = known.join(usable, "doc_id", "left_semi").withColumn("place", F.xxhash64("doc_id"))
    chosen = [known.where(F.col("label") == y).orderBy("place", "doc_id").limit(per_class) for y in (0, 1)]
    # At most 2 x per_class ids, so the broadcast is bounded.
    sample = F.broadcast(chosen[0].union(chosen[1]))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(sample, "doc_id").select("place", "text", "label").collect()
    rows.sort(key=lambda r: (r["place"], r["text"]))
    return [bytes(r["text"]) for r in rows], [r["label"] for r in rows]
