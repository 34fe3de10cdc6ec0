"""Cleaning rating events as a stream, with running per-movie and per-month figures.

Raw rating files arrive in position (``line_no``) order. One streaming query
keeps, in Spark's state store, the first arrival of every
(userId, movieId, timestamp) key: an update-mode aggregation whose state is
``min_by(rating, line_no)`` and the key's first and last position. Each
micro-batch therefore sees every key it touched together with the key's
first position ever; a key is new in this batch exactly when that position
lies after the last position of the previous batch. New keys go through the
remaining cleaning rules (missing or out-of-range rating, unknown movie) and
are appended once to the clean table; a repeat arriving later, however late,
finds its key already in state and is never emitted.

The same batch function keeps two running aggregates up to date: per movie
(count, sum, min, max) and per calendar month of event time (count, sum).
Late events land in their own month, and no month is ever closed.

Exactly once: each batch writes into a fresh attempt folder and then creates
a commit marker named after the batch id; a batch replayed after a restart
finds its marker and does nothing. The state store and the source offsets
live in the query's checkpoint folder.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.functions.numeric import epoch_to_ntz, mean_from_tenths, round_mean_half_up, tenths
from reelstat.operators.cleaning import rating_in_range
from reelstat.sinks import files
from reelstat.sources.raw import normalise_source

RAW_RATING_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("line_no", T.LongType()),
    ]
)

COMMITS = "_commits"
# A batch saves only what it changed in the state, and no key is looked up just to count keys.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MARKER = re.compile(r"^batch-(\d+)-(attempt-[0-9a-f]+)$")


def read_rating_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw rating files of ``source_dir`` as a stream, oldest file first."""
    stream = (
        spark.readStream.schema(RAW_RATING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    return normalise_source(stream, "ratings")


def first_arrivals(raw_stream: DataFrame) -> DataFrame:
    """Stateful first arrival per event key (update mode emits touched keys).

    Every row of a micro-batch carries that batch's time, which a restarted
    batch keeps. A key is new if the earliest time in its state is also the
    latest, whatever the line numbers of the files are. All its rows then
    arrived together, so its lowest line came first; the rating and line of
    older keys are never used. Every value in the state has a fixed width, so
    that keys are hashed and never sorted.
    """
    return (
        raw_stream.withColumn("arrived", F.current_timestamp())
        .groupBy("userId", "movieId", "timestamp")
        .agg(
            F.min_by("rating", "line_no").alias("rating"),
            F.min("line_no").alias("first_line"),
            F.min("arrived").alias("first_arrived"),
            F.max("arrived").alias("last_arrived"),
        )
    )


class RatingStreamSink:
    """``foreachBatch`` sink writing clean events and running aggregates per batch."""

    def __init__(self, movies: DataFrame, out_dir: str):
        self.movie_ids = movies.select("movieId").distinct()
        self.out_dir = out_dir

    # ---- committed state

    def _commits(self, spark: SparkSession) -> dict[int, str]:
        out = {}
        for name in files.list_names(spark, os.path.join(self.out_dir, COMMITS)):
            m = _MARKER.match(name)
            if m:
                out[int(m.group(1))] = m.group(2)
        return out

    def _attempt(self, batch_id: int, attempt: str) -> str:
        return os.path.join(self.out_dir, "batches", f"batch-{batch_id:012d}", attempt)

    # ---- one micro-batch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commits = self._commits(spark)
        if batch_id in commits:
            return
        earlier = [b for b in commits if b < batch_id]
        prev_attempt = self._attempt(max(earlier), commits[max(earlier)]) if earlier else None

        new = batch.where(F.col("first_arrived") == F.col("last_arrived"))
        clean = (
            new.where(F.col("rating").isNotNull() & rating_in_range(F.col("rating")))
            .join(self.movie_ids, "movieId", "left_semi")
            .select(
                "userId",
                "movieId",
                F.col("rating").cast("decimal(3,1)").alias("rating"),
                epoch_to_ntz("timestamp").alias("rating_date"),
                F.col("first_line").alias("line_no"),
            )
        )
        attempt = f"attempt-{uuid.uuid4().hex}"
        folder = self._attempt(batch_id, attempt)
        clean.write.parquet(os.path.join(folder, "events"))
        events = spark.read.parquet(os.path.join(folder, "events"))
        self._merge_movie_stats(spark, events, prev_attempt, folder)
        self._merge_months(spark, events, prev_attempt, folder)
        files.touch(spark, os.path.join(self.out_dir, COMMITS, f"batch-{batch_id}-{attempt}"))

    def _merge_movie_stats(self, spark, events, prev_attempt, folder) -> None:
        delta = (
            events.withColumn("r10", tenths("rating"))
            .groupBy("movieId")
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.sum("r10").alias("s10"),
                F.min("rating").alias("min_rating"),
                F.max("rating").alias("max_rating"),
            )
        )
        merged = delta
        if prev_attempt is not None:
            merged = spark.read.parquet(os.path.join(prev_attempt, "movie_stats")).unionByName(delta)
        merged = merged.groupBy("movieId").agg(
            F.sum("n").alias("n"),
            F.sum("s10").alias("s10"),
            F.min("min_rating").alias("min_rating"),
            F.max("max_rating").alias("max_rating"),
        )
        merged.write.parquet(os.path.join(folder, "movie_stats"))

    def _merge_months(self, spark, events, prev_attempt, folder) -> None:
        delta = (
            events.withColumn("r10", tenths("rating"))
            .groupBy(F.year("rating_date").cast("int").alias("yr"), F.month("rating_date").cast("int").alias("mo"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("r10").alias("s10"))
        )
        merged = delta
        if prev_attempt is not None:
            merged = spark.read.parquet(os.path.join(prev_attempt, "months")).unionByName(delta)
        merged = merged.groupBy("yr", "mo").agg(F.sum("n").alias("n"), F.sum("s10").alias("s10"))
        merged.write.parquet(os.path.join(folder, "months"))

    # ---- reading the results

    def committed_attempts(self, spark: SparkSession) -> list[str]:
        return [self._attempt(b, a) for b, a in sorted(self._commits(spark).items())]

    def clean_events(self, spark: SparkSession) -> DataFrame:
        """All committed clean events: userId, movieId, rating, rating_date."""
        paths = [os.path.join(p, "events") for p in self.committed_attempts(spark)]
        if not paths:
            return spark.createDataFrame([], "userId bigint, movieId bigint, rating decimal(3,1), rating_date timestamp_ntz")
        return spark.read.parquet(*paths).select("userId", "movieId", "rating", "rating_date")

    def latest(self, spark: SparkSession, name: str) -> DataFrame | None:
        attempts = self.committed_attempts(spark)
        return spark.read.parquet(os.path.join(attempts[-1], name)) if attempts else None

    def movie_stats(self, spark: SparkSession) -> DataFrame:
        """Per movie rated so far: rating_count, avg_rating, min_rating, max_rating."""
        stats = self.latest(spark, "movie_stats")
        if stats is None:
            return spark.createDataFrame(
                [], "movieId bigint, rating_count bigint, avg_rating double, min_rating decimal(3,1), max_rating decimal(3,1)"
            )
        return stats.select(
            "movieId",
            F.col("n").alias("rating_count"),
            mean_from_tenths(F.col("s10"), F.col("n")).alias("avg_rating"),
            "min_rating",
            "max_rating",
        )

    def monthly_volume(self, spark: SparkSession) -> DataFrame:
        """Per (yr, mo) of event time: ratings_count and avg_rating (three places)."""
        months = self.latest(spark, "months")
        if months is None:
            return spark.createDataFrame([], "yr int, mo int, ratings_count bigint, avg_rating double")
        return months.select(
            "yr",
            "mo",
            F.col("n").alias("ratings_count"),
            round_mean_half_up(F.col("s10"), F.col("n"), 3).alias("avg_rating"),
        ).orderBy("yr", "mo")


def run_rating_stream(
    spark: SparkSession,
    source_dir: str,
    movies: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> RatingStreamSink:
    """Process every file available in ``source_dir`` and stop (restartable).

    Rerunning with the same ``out_dir`` and ``checkpoint_dir`` resumes from the
    last committed batch without losing or repeating events.
    """
    # Every key ever seen stays in state, so state must live on disk (RocksDB),
    # not in executor memory; a cluster may have chosen a provider already.
    provider = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(provider, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(provider):
        spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    for setting, value in STATE_SETTINGS.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)
    sink = RatingStreamSink(movies, out_dir)
    query = (
        first_arrivals(read_rating_stream(spark, source_dir, files_per_batch))
        .writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink
