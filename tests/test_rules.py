"""Cleaning and report rules on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from reelstat.operators.cleaning import CleanTables, drop_counts
from reelstat.plans import reports
from reelstat.sources import normalise_source

MOVIES = "movieId bigint, title string, genres string, line_no bigint"
RATINGS = "userId bigint, movieId bigint, rating double, timestamp bigint, line_no bigint"
TAGS = "userId bigint, movieId bigint, tag string, timestamp bigint"
LINKS = "movieId string, imdbId string, tmdbId string, line_no bigint"
GTAGS = "tagId bigint, tag string, line_no bigint"
GSCORES = "movieId bigint, tagId bigint, relevance double"


def make_raw(spark, movies=(), ratings=(), tags=(), links=(), gtags=(), gscores=()):
    frames = {
        "movies": spark.createDataFrame(list(movies), MOVIES),
        "ratings": spark.createDataFrame(list(ratings), RATINGS),
        "tags": spark.createDataFrame(list(tags), TAGS),
        "links": spark.createDataFrame(list(links), LINKS),
        "genome_tags": spark.createDataFrame(list(gtags), GTAGS),
        "genome_scores": spark.createDataFrame(list(gscores), GSCORES),
    }
    return {name: normalise_source(df, name) for name, df in frames.items()}


CATALOGUE = [
    (1, "Paper Harbor (1995)", "Romance|Drama", 1),
    (1, "Duplicate (2001)", "War", 2),
    (2, "Paper Harbor (2011)", "Drama| Action ||Drama", 3),
    (3, "Lantern, The (Die Laterne) (1888)", "", 4),
    (4, "Too Early (1887)", "drama|Bogus", 5),
    (5, "Serial (2006-2007)", "Action", 6),
    (6, "Echo (1999) (2030)", "Action", 7),
    (7, "\t Padded (2000)　", "NA", 8),
]


@pytest.fixture(scope="module")
def catalogue(spark):
    return CleanTables(make_raw(spark, movies=CATALOGUE))


def test_titles_and_years(catalogue):
    got = {r.movieId: (r.title, r.release_year) for r in catalogue.movies.collect()}
    assert got == {
        1: ("Paper Harbor", 1995),
        2: ("Paper Harbor", 2011),
        3: ("Lantern, The (Die Laterne)", 1888),
        4: ("Too Early", None),
        5: ("Serial (2006-2007)", None),
        6: ("Echo (1999)", 2030),
        7: ("Padded", 2000),
    }


def test_genre_ids_follow_first_appearance(catalogue):
    got = {r.genreName: r.genreId for r in catalogue.genres.collect()}
    assert got == {"Romance": 1, "Drama": 2, "Action": 3, "(no genres listed)": 4}


def test_bridge_rows(catalogue):
    got = sorted((r.movieId, r.genreId) for r in catalogue.movie_genres.collect())
    # Movie 4 has only unknown genres: no bridge row, but it stays a movie.
    assert got == [(1, 1), (1, 2), (2, 2), (2, 3), (3, 4), (5, 3), (6, 3), (7, 4)]


def test_ratings_rules(spark):
    raw = make_raw(
        spark,
        movies=[(1, "A (2000)", "Drama", 1), (2, "B (2001)", "Drama", 2)],
        ratings=[
            (1, 1, 0.5, 86340, 1),
            (1, 1, 4.0, 86340, 2),  # repeat of the key: dropped
            (1, 1, 5.0, 86460, 3),
            (2, 2, 9.0, 100, 4),  # out of range
            (2, 2, 3.0, 100, 5),  # valid repeat behind an invalid first row: lost too
            (3, 2, None, 200, 6),
            (3, 2, float("nan"), 250, 7),
            (3, 99, 3.0, 200, 8),  # unknown movie
            (3, 2, 3.26, 300, 9),
            (4, 2, 4.75, 400, 10),
        ],
    )
    t = CleanTables(raw, rows_per_block=3)
    got = [(r.ratingId, r.userId, r.movieId, float(r.rating), r.rating_date) for r in t.ratings.orderBy("ratingId").collect()]
    assert got == [
        (1, 1, 1, 0.5, dt.datetime(1970, 1, 1, 23, 59)),
        (2, 1, 1, 5.0, dt.datetime(1970, 1, 2, 0, 1)),
        (3, 3, 2, 3.3, dt.datetime(1970, 1, 1, 0, 5)),
        (4, 4, 2, 4.8, dt.datetime(1970, 1, 1, 0, 6, 40)),
    ]
    users = {r.userId: r for r in reports.most_active_users(t).collect()}
    assert users[1].active_days == 1
    counts = {(r.source, r.reason): r.rows for r in drop_counts(raw).collect()}
    assert counts[("ratings", "duplicate_key")] == 2
    assert counts[("ratings", "missing_value")] == 2
    assert counts[("ratings", "out_of_range")] == 1
    assert counts[("ratings", "unknown_movie")] == 1


def test_tags_links_and_genome_rules(spark):
    raw = make_raw(
        spark,
        movies=[(1, "A (2000)", "Drama", 1)],
        # Made-up tags for the test, including padding and missing-value words.
        tags=[
            (1, 1, "Funny", 10),
            (1, 1, "Funny", 10),
            (1, 1, "funny", 10),
            (1, 1, " \t ", 11),
            (1, 1, "NA", 12),
            (1, 1, "Null", 13),
            (1, 2, "great", 14),
            (2, 1, 'say "hi",\nthen', 15),
        ],
        links=[("1", "0012345", None, 1), ("1.0", "9", "9", 2), ("abc", "1", "1", 3), ("99", "1", "1", 4)],
        gtags=[(1, "  Noir  ", 1), (1, "Other", 2), (2, "Épique", 3)],
        gscores=[(1, 1, 0.0, ), (1, 2, 1.0), (1, 1, 1.01), (1, 2, None), (1, 3, 0.5), (1, 1, 0.0)],
    )
    t = CleanTables(raw)
    tags = sorted((r.userId, r.movieId, r.tag) for r in t.tags.collect())
    assert tags == [(1, 1, "funny"), (1, 1, "funny"), (1, 1, "null"), (2, 1, 'say "hi",\nthen')]
    assert sorted(r.tagId for r in t.tags.collect()) == [1, 2, 3, 4]
    assert [tuple(r) for r in t.links.collect()] == [(1, "0012345", "")]
    assert sorted(tuple(r) for r in t.genome_tags.collect()) == [(1, "Noir"), (2, "Épique")]
    scores = sorted((r.movieId, r.tagId, float(r.relevance)) for r in t.genome_scores.collect())
    assert scores == [(1, 1, 0.0), (1, 2, 1.0)]


def _ratings_for(spark, rows, movies=((1, "A (2000)", "Drama", 1), (2, "B (2000)", "Comedy", 2))):
    return CleanTables(make_raw(spark, movies=list(movies), ratings=rows))


def test_means_round_half_up_exactly(spark):
    # Seven 3.0 and one 3.3: the mean is exactly 3.0375, which rounds up to 3.038
    # (a floating-point sum lands just below the tie and would give 3.037).
    rows = [(u, 1, r, 1000 + u, u) for u, r in enumerate([3.0] * 7 + [3.3], start=1)]
    t = _ratings_for(spark, rows)
    got = reports.most_rated_movies(t).collect()[0]
    assert got.avg_rating == 3.038


def test_bias_labels_at_the_threshold(spark):
    # Global mean 3.0: one user at 3.5 (exactly +0.5), one at 2.5 (exactly -0.5), one at 3.0.
    rows = []
    line = 0
    for user, value in [(1, 3.5), (2, 2.5), (3, 3.0)]:
        for k in range(4):
            line += 1
            rows.append((user, 1, value, 10_000 * user + k, line))
    t = _ratings_for(spark, rows)
    got = {r.userId: (r.bias_vs_global, r.rater_type) for r in reports.user_rating_bias(t, min_ratings=1).collect()}
    assert got == {1: (0.5, reports.GENEROUS), 2: (-0.5, reports.STRICT), 3: (0.0, reports.AVERAGE)}


def test_monthly_cutoff_is_inclusive_and_has_no_upper_bound(spark):
    as_of = dt.datetime(2021, 1, 1)
    cutoff = int((dt.datetime(2016, 1, 1) - dt.datetime(1970, 1, 1)).total_seconds())
    rows = [(1, 1, 4.0, cutoff - 1, 1), (2, 1, 4.0, cutoff, 2), (3, 1, 2.0, cutoff + 86400 * 2000, 3)]
    t = _ratings_for(spark, rows)
    got = [tuple(r) for r in reports.monthly_rating_volume(t, as_of=as_of).collect()]
    assert got == [(2016, 1, 1, 4.0), (2021, 6, 1, 2.0)]


def test_leap_day_cutoff(spark):
    value = spark.range(1).select(reports.cutoff_instant(dt.datetime(2024, 2, 29, 12, 30), 1).alias("c")).first().c
    assert value == dt.datetime(2023, 2, 28, 12, 30)


def test_rolling_window_spans_gap_years(spark):
    def ts(year):
        return int((dt.datetime(year, 6, 1) - dt.datetime(1970, 1, 1)).total_seconds())

    rows = [(1, 1, 1.0, ts(2001), 1), (1, 1, 2.0, ts(2005), 2), (1, 1, 4.0, ts(2006), 3), (1, 1, 5.0, ts(2007), 4)]
    t = _ratings_for(spark, rows)
    got = [(r.yr, r.rolling_3yr_avg) for r in reports.rolling_movie_rating(t).collect()]
    expected = [(2001, 1.0), (2005, 1.5), (2006, 7 / 3), (2007, 11 / 3)]
    for (y, v), (ey, ev) in zip(got, expected, strict=True):
        assert y == ey and math.isclose(v, ev)


def test_genre_rank_uses_unrounded_means(spark):
    movies = [(1, "A (2000)", "Drama", 1), (2, "B (2000)", "Comedy", 2)]
    # Drama: 10.3 / 3 = 3.43333; Comedy: 230.0 / 67 = 3.43284. Both print 3.433.
    rows = [(1, 1, 3.3, 1, 1), (2, 1, 3.5, 2, 2), (3, 1, 3.5, 3, 3)]
    rows += [(10 + i, 2, v, 100 + i, 10 + i) for i, v in enumerate([3.4] * 60 + [3.7] * 6 + [3.8])]
    t = _ratings_for(spark, rows, movies)
    got = [(r.genreName, r.avg_rating, r.rank_by_rating) for r in reports.genre_rating_rank(t).collect()]
    assert got == [("Drama", 3.433, 1), ("Comedy", 3.433, 2)]


def test_link_ids_are_decimal_numbers_only(spark):
    links = [("845.5", "9", "9", 1), ("845.0", "1", "2", 2), ("845d", "3", "3", 3), ("0x1p3", "4", "4", 4), (" 7 ", "5", "6", 5)]
    raw = make_raw(spark, movies=[(845, "A (2000)", "Drama", 1), (7, "B (2000)", "Drama", 2), (8, "C (2000)", "Drama", 3)])
    frame = spark.createDataFrame(links, "movieId string, imdbId string, tmdbId string, line_no bigint")
    raw["links"] = normalise_source(frame, "links")
    assert sorted(tuple(r) for r in CleanTables(raw).links.collect()) == [(7, "5", "6"), (845, "1", "2")]


def test_genre_pairs_by_year_counts_each_movie_once(spark):
    movies = [(1, "A (2000)", "Drama|Comedy|War", 1), (2, "B (2000)", "Comedy|Drama", 2), (3, "C (2001)", "Drama|Comedy", 3), (4, "D", "Drama|War", 4)]
    t = CleanTables(make_raw(spark, movies=movies))
    got = sorted(tuple(r) for r in reports.genre_pairs_by_year(t).collect())
    assert got == [(2000, "Comedy", "War", 1), (2000, "Drama", "Comedy", 2), (2000, "Drama", "War", 1), (2001, "Drama", "Comedy", 1)]
    assert reports.genre_pairs_by_year(t, first_year=2001).count() == 1


def test_user_retention_follows_users_from_their_first_year(spark):
    year = 366 * 86400
    start = 10957 * 86400  # 2000-01-01
    rows = [(1, 1, 4.0, start, 1), (1, 1, 3.0, start + 2 * year, 2), (2, 1, 5.0, start + 5, 3), (3, 1, 2.0, start + year, 4), (1, 1, 2.0, start + 9, 5)]
    t = _ratings_for(spark, rows, [(1, "A (1999)", "Drama", 1)])
    got = sorted(tuple(r) for r in reports.user_retention(t).collect())
    assert got == [(2000, 0, 2, 2, 3, 100.0), (2000, 2, 2, 1, 1, 50.0), (2001, 0, 1, 1, 1, 100.0)]


def test_external_id_coverage_over_no_movies(spark):
    t = CleanTables(make_raw(spark))
    row = reports.external_id_coverage(t).collect()[0]
    assert tuple(row) == (0, None, None, None, None)


def test_missing_source_column_fails(spark):
    from reelstat.sources.raw import MissingSourceError

    bad = spark.createDataFrame([(1, "x")], "movieId bigint, title string")
    with pytest.raises(MissingSourceError):
        normalise_source(bad, "movies")


def test_title_collation_merges_case_and_trailing_spaces(spark):
    movies = [(1, "Harbor (2000)", "Drama", 1), (2, "HARBOR (2010)", "Drama", 2), (3, "Other (2001)", "Drama", 3)]
    rows = [(u, m, 4.0, 100 * u + m, 10 * u + m) for u in range(1, 4) for m in (1, 2, 3)]
    t = _ratings_for(spark, rows, movies)
    exact = {r.title: r.cnt for r in reports.most_rated_titles(t, n=10).collect()}
    assert exact == {"Harbor": 3, "HARBOR": 3, "Other": 3}
    merged = [r.cnt for r in reports.most_rated_titles(t, n=10, collation="UTF8_LCASE_RTRIM").collect()]
    assert sorted(merged) == [3, 6]


def test_hot_repeated_key_keeps_its_first_row(spark):
    # One event key repeated on a third of the rows, with a different rating each time.
    hot = [(7, 1, [4.0, 2.0, 3.0][i % 3], 500, 1_000 + i) for i in range(3_000)]
    spread = [(100 + i, 1 + i % 2, 3.0, 600 + i, 10_000 + i) for i in range(6_000)]
    t = _ratings_for(spark, list(reversed(hot)) + spread)
    got = t.ratings.where("userId = 7").collect()
    assert len(got) == 1 and float(got[0].rating) == 4.0
    assert t.ratings.count() == 6_001
    top = reports.most_rated_movies(t).collect()
    assert sum(r.total_ratings for r in top) == 6_001
