"""Approximate reports stay within their stated error of the exact reports."""

from __future__ import annotations

import pytest

from reelstat.plans import approx, jobs
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return str(data_root() / request.param)


def _within(est, exact, tol=0.05):
    return abs(est - exact) <= tol * exact


def test_yearly_trend_estimates(spark, base):
    exact = {r.rating_year: r for r in jobs.yearly_rating_trend(spark, base).collect()}
    approx = {r.rating_year: r for r in jobs.yearly_rating_trend_approx(spark, base).collect()}
    assert set(exact) == set(approx)
    for year, a in approx.items():
        e = exact[year]
        assert (a.total_ratings, a.avg_rating) == (e.total_ratings, e.avg_rating)
        assert _within(a.distinct_users, e.distinct_users) and _within(a.distinct_movies, e.distinct_movies)
        assert 1 <= a.distinct_users <= a.total_ratings


def test_genre_popularity_estimates(spark, base):
    exact = {r.genreName: r for r in jobs.genre_popularity(spark, base).collect()}
    approx = {r.genreName: r for r in jobs.genre_popularity_approx(spark, base).collect()}
    assert set(exact) == set(approx)
    for genre, a in approx.items():
        e = exact[genre]
        assert (a.total_ratings, a.avg_rating) == (e.total_ratings, e.avg_rating)
        assert _within(a.distinct_users, e.distinct_users) and _within(a.movie_count, e.movie_count)


def test_stored_sketches_serve_both_reports_without_the_ratings(spark, base, tmp_path):
    tables = jobs.open_tables(spark, base)
    approx.rating_sketches(tables).write.parquet(str(tmp_path / "sketches"))
    stored = spark.read.parquet(str(tmp_path / "sketches"))
    for report in (approx.yearly_rating_trend_approx, approx.genre_popularity_approx):
        from_stored = report(tables, stored)
        assert not any("raw_ratings" in file for file in from_stored.inputFiles())
        assert from_stored.collect() == report(tables).collect()


def test_genre_quartile_estimates_are_occurring_values_near_the_rank(spark, base):
    from pyspark.sql import functions as F

    from reelstat.plans.base import genre_pairs_frame

    tables = jobs.open_tables(spark, base)
    pairs = genre_pairs_frame(tables.rating_events, tables.movie_genres).join(tables.genres, "genreId")
    values = {}
    for r in pairs.groupBy("genreName").agg(F.sort_array(F.collect_list(F.col("r10"))).alias("v")).collect():
        values[r.genreName] = [x / 10 for x in r.v]
    for a in jobs.genre_rating_quartiles_approx(spark, base).collect():
        vals = values[a.genreName]
        m = len(vals)
        assert a.total_ratings == m
        for p, q in [(0.25, a.p25_rating), (0.5, a.median_rating), (0.75, a.p75_rating)]:
            assert q in vals
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert min(abs(r - p * m) for r in ranks) <= 0.01 * m + 1
