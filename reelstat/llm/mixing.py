"""Mixing of sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.storage import documents
from reelstat.sinks.scratch import Scratch

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_DOCUMENTS = 10_000
SEED = 17


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words wanted from each source: ``source``, ``source_no``, ``source_size`` and ``target``.

    Sources in code-point order (null last) take the weights in turn and share
    the size of the whole corpus by them. No target exceeds ``max_repeats``
    times its source; what is left over goes to the others by weight. In order
    of limit per weight, the shared level is the first that its own source's
    limit can hold.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_per_weight", "source_no")
    everything = Window.partitionBy()
    held = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod("source_no", F.lit(len(weights))).cast("int") + 1)
    limit = F.col("source_size") * max_repeats
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(held), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(held), F.lit(0))
    )
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(ordered) - 1)
        .withColumn("weight", weight)
        .withColumn("limit_per_weight", limit / F.col("weight"))
        .withColumn("level", level)
        .withColumn(
            "shared",
            F.min(F.when(F.col("limit_per_weight") >= F.col("level"), F.struct("limit_per_weight", "source_no", "level"))).over(everything),
        )
        .withColumn("target", F.least(limit.cast("double"), F.coalesce("shared.level", F.lit(0.0)) * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


def running_total(rows: DataFrame, scratch: Scratch, group: list[str], block: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``, the sum of ``size`` up to and including each row of its group.

    Rows carry a ``block`` number that never falls along the order and keeps
    blocks small. Blocks are summed first, so no task orders a whole group.
    """
    rows = scratch.save(rows, "blocks")
    before = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*group, block).agg(F.sum("size").alias("block_size"))
    sums = sums.select(*group, block, F.coalesce(F.sum("block_size").over(before), F.lit(0)).alias("block_start"))
    inside = Window.partitionBy(*group, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = rows.withColumn("within", F.sum("size").over(inside)).join(sums, [*group, block])
    return totals.withColumn(name, F.col("block_start") + F.col("within")).drop("block_start", "within")


def mix_plan(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target`` and ``repeats``. Each source's
    documents are shuffled by a seeded hash and queue up as often as its
    target needs, at most ``max_repeats`` times. A document's virtual finish
    time is the number of its source's words up to its end, divided by the
    target; the queue is cut where all sources together have filled the size
    of the corpus. Null and wordless texts have size 0. A null source is a
    source of its own. Reruns over the same rows agree.
    """
    scratch = Scratch(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = scratch.save(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets = scratch.save(source_targets(sized, weights, max_repeats), "targets")
    blocks = max(1, -(-sized.count() // BLOCK_DOCUMENTS))
    budget = targets.agg(F.sum("source_size")).first()[0] or 0

    placed = sized.join(targets.withColumnRenamed("source", "known"), F.col("source").eqNullSafe(F.col("known"))).drop("known")
    shuffled = placed.withColumn("place", F.xxhash64(F.lit(seed), "doc_id")).withColumn("row", F.monotonically_increasing_id())
    # Equal stretches of the hash range cut a source's shuffled order into even blocks.
    shuffled = shuffled.withColumn("block", F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * blocks))
    queued = running_total(shuffled, scratch, ["source_no"], "block", ["place", "doc_id", "row"], "upto")

    copies = queued.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    copies = copies.where(F.col("copy") * F.col("source_size") < F.col("target"))
    finish = (F.col("copy") * F.col("source_size") + F.col("upto")) / F.col("target")
    timed = copies.select("row", "source_no", "size", "copy", finish.alias("finish"))
    timed = timed.withColumn("slot", F.floor(F.col("finish") * blocks)).withColumn("queue", F.lit(0))
    sent = running_total(timed, scratch, ["queue"], "slot", ["finish", "source_no", "copy", "row"], "sent")
    taken = sent.where(F.col("sent") <= budget).groupBy("row").agg(F.count(F.lit(1)).alias("repeats"))
    return queued.join(taken, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("repeats", F.lit(0)).cast("int").alias("repeats")
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as :func:`mix_plan` takes it.

    Rows that repeat a document id, or have none, are taken as often as the
    one of them that the plan takes most.
    """
    plan = mix_plan(docs, **options).groupBy(F.col("doc_id").alias("mix_id")).agg(F.max("repeats").alias("mix_repeats")).where("mix_repeats > 0")
    names = [F.col(c) for c in docs.columns]
    joined = docs.join(plan, F.col("doc_id").eqNullSafe(F.col("mix_id"))).withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_repeats"))))
    return joined.select(*names)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes from it."""
    plan = mix_plan(documents(spark, folder))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
