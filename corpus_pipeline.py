"""Corpus preparation from raw documents to token files.

Each stage takes (spark, docs, sf_dir): the documents that the stage before it
kept, and the folder with the corpus's other tables. ``run`` writes every
stage's result to the shared checkpoint folder and reads it back, so a lost
executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.mixing import mix_documents
from reelstat.llm.phrases import remove_benchmark
from reelstat.llm.simhash import near_duplicates
from reelstat.llm.storage import documents
from reelstat.llm.tokens import tokenize_documents
from reelstat.llm.toxicity import score_toxicity
from reelstat.sinks.scratch import Scratch

TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below one half."""
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    scored = score_toxicity(whole, spark.read.parquet(f"{sf_dir}/labels.parquet"), ["document"])
    return scored.where(F.col("score") < TOXIC_FROM).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, one with the smallest id.

    Rows are told apart by numbers of their own, so ids may repeat or be null.
    """
    # Written first, as the numbers could differ if they were made twice.
    whole = docs.select(F.monotonically_increasing_id().alias("row_no"), F.struct(*docs.columns).alias("document"))
    numbered = Scratch(spark).save(whole, "numbered")
    doc_id = F.col("document.doc_id")
    groups = near_duplicates(numbered.select(F.col("row_no").alias("doc_id"), "document.text")).select(F.col("doc_id").alias("row_no"), "component_id")
    first = F.min(F.struct(doc_id.isNull(), doc_id.alias("doc_id"), "row_no"))["row_no"]
    kept = groups.join(numbered, "row_no").groupBy("component_id").agg(first.alias("row_no"))
    return numbered.join(kept, "row_no", "left_semi").select("document.*")


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    cut = remove_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some of them repeatedly, so that sources reach their target weights."""
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return where each document's ids lie in them."""
    return tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the corpus's documents."""
    scratch, docs = Scratch(spark), documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
