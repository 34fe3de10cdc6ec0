"""The streaming cleaner equals the batch cleaner, across restarts and replays."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from reelstat.operators.cleaning import clean_movies
from reelstat.plans import jobs, reports
from reelstat.sinks import files
from reelstat.sources import read_raw_sources
from reelstat.streaming import run_rating_stream
from tests.conftest import data_root


def _write_arrivals(spark, raw, folder, bounds, first=0):
    """Cut raw ratings into files by line_no range, one file after the other."""
    for i, (lo, hi) in enumerate(bounds, start=first):
        tmp = os.path.join(folder + "-staging", f"c{i}")
        raw.where((F.col("line_no") >= lo) & (F.col("line_no") < hi)).coalesce(1).write.parquet(tmp)
        part = files.files_matching(spark, tmp, "part-", ".parquet")[0]
        files.rename(spark, part, os.path.join(folder, f"chunk-{i:03d}.parquet"))


def test_stream_matches_batch_and_restarts_without_loss_or_repeats(spark):
    base = str(data_root() / "sf0.01")
    scratch = tempfile.mkdtemp(prefix="reelstat-stream-")
    raw = spark.read.parquet(os.path.join(base, "raw_ratings.parquet"))
    lo, hi = raw.agg(F.min("line_no"), F.max("line_no")).first()
    cuts = [lo + (hi - lo + 1) * k // 5 for k in range(6)]
    cuts[-1] = hi + 1
    bounds = list(zip(cuts[:-1], cuts[1:], strict=True))
    source, out, ckpt = (os.path.join(scratch, d) for d in ("source", "out", "ckpt"))
    movies = clean_movies(read_raw_sources(spark, base, sources=["movies"])["movies"])

    _write_arrivals(spark, raw, source, bounds[:2])
    run_rating_stream(spark, source, movies, out, ckpt)
    _write_arrivals(spark, raw, source + "-later", bounds[2:], first=2)
    for name in files.list_names(spark, source + "-later"):
        assert files.rename(spark, os.path.join(source + "-later", name), os.path.join(source, name))
    sink = run_rating_stream(spark, source, movies, out, ckpt)

    events = sink.clean_events(spark)
    batch = jobs.clean_ratings(spark, base).drop("ratingId")
    assert events.count() == batch.count()
    assert events.exceptAll(batch).count() == 0 and batch.exceptAll(events).count() == 0
    assert len(sink.committed_attempts(spark)) == 5

    stats = sink.movie_stats(spark)
    expected = jobs.movie_stats(spark, base).where("rating_count > 0").drop("title", "release_year")
    assert stats.exceptAll(expected).count() == 0 and expected.exceptAll(stats).count() == 0

    months = [tuple(r) for r in sink.monthly_volume(spark).collect()]
    tables = jobs.open_tables(spark, base)
    import datetime as dt

    full = [tuple(r) for r in reports.monthly_rating_volume(tables, years=200, as_of=dt.datetime(2100, 1, 1)).collect()]
    assert months == full


def test_replayed_batch_is_not_applied_twice(spark):
    from reelstat.streaming.ratings import RatingStreamSink

    scratch = tempfile.mkdtemp(prefix="reelstat-replay-")
    movies = spark.createDataFrame([(1,)], "movieId bigint")
    sink = RatingStreamSink(movies, scratch)
    batch = spark.createDataFrame(
        [(1, 1, 0, 4.0, 1, 7, 7)], "userId bigint, movieId bigint, timestamp bigint, rating double, first_line bigint, first_arrived bigint, last_arrived bigint"
    )
    sink(batch, 0)
    sink(batch, 0)
    assert sink.clean_events(spark).count() == 1
    later = spark.createDataFrame(
        [(1, 1, 0, 4.0, 1, 7, 8)], "userId bigint, movieId bigint, timestamp bigint, rating double, first_line bigint, first_arrived bigint, last_arrived bigint"
    )
    sink(later, 1)
    assert sink.clean_events(spark).count() == 1
    assert [tuple(r) for r in sink.movie_stats(spark).collect()][0][1] == 1


def test_later_files_may_number_their_lines_anew(spark):
    scratch = tempfile.mkdtemp(prefix="reelstat-renumbered-")
    source, out, ckpt = (os.path.join(scratch, d) for d in ("source", "out", "ckpt"))
    movies = spark.createDataFrame([(1,)], "movieId bigint")
    columns = "userId bigint, movieId bigint, rating double, timestamp bigint, line_no bigint"
    for k, rows in enumerate([[(1, 1, 4.0, 10, 900), (2, 1, 3.0, 10, 901)], [(3, 1, 5.0, 10, 1), (1, 1, 2.0, 10, 2)]]):
        part = os.path.join(scratch, f"part-{k}")
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(part)
        name = files.files_matching(spark, part, "part-", ".parquet")[0]
        os.makedirs(source, exist_ok=True)
        files.rename(spark, name, os.path.join(source, f"chunk-{k}.parquet"))
        sink = run_rating_stream(spark, source, movies, out, ckpt)
    got = sorted((r.userId, float(r.rating)) for r in sink.clean_events(spark).collect())
    assert got == [(1, 4.0), (2, 3.0), (3, 5.0)]


def test_arrivals_are_hashed_and_never_sorted(spark):
    from reelstat.streaming.ratings import first_arrivals

    rows = spark.range(10).selectExpr("id AS userId", "id AS movieId", "id AS timestamp", "4.0D AS rating", "id AS line_no")
    plan = first_arrivals(rows)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
