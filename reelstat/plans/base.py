"""Shared aggregates the reports are built from.

The rating events table is the only large input, and movie 1 alone can hold a
tenth of it. Every report therefore reduces events with a grouped aggregation
first (partial aggregation runs before the shuffle, so a hot movie or user
costs one partial row per task) and joins dimensions to the reduced rows.

Exact arithmetic: ratings are summed as integer tenths (``r10``), so means,
shares and deviations are exact before the final rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.numeric import (
    mean_from_tenths,
    round_mean_half_up,
    tenths,
)


def with_tenths(events: DataFrame) -> DataFrame:
    """Rating events with the rating as integer tenths (``r10``)."""
    return events.withColumn("r10", tenths("rating"))


def movie_rows(t, known: bool = False) -> DataFrame:
    """Ratings for reports that need no users: movieId, rating, r10, copies, rating_date, last_rating_date.

    A row stands for ``copies`` equal ratings of one movie and year, given
    between the two dates. They come from the stored table ``movie_years`` if
    ``t`` has one, and otherwise from the rating events. ``known`` leaves out
    movies that the catalogue lacks.
    """
    stored = getattr(t, "movie_years", None)
    if stored is not None:
        return with_tenths(stored)
    events = with_tenths(t.rating_events if known else t.rating_candidates)
    return events.select("*", F.lit(1).cast("bigint").alias("copies"), F.col("rating_date").alias("last_rating_date"))


def user_rows(t) -> DataFrame:
    """Ratings for reports that need no movies: userId, n, s10, lowest and highest rating, earliest and latest date.

    Rows of the stored table ``user_weekdays`` if ``t`` has one, otherwise one row per rating.
    """
    stored = getattr(t, "user_weekdays", None)
    if stored is not None:
        return stored
    return with_tenths(t.rating_events).select(
        "userId",
        F.lit(1).cast("bigint").alias("n"),
        F.col("r10").alias("s10"),
        F.col("rating").alias("min_rating"),
        F.col("rating").alias("max_rating"),
        "rating_date",
        F.col("rating_date").alias("last_rating_date"),
    )


def movie_year_counts(events: DataFrame) -> DataFrame:
    """The table ``movie_years``: equal ratings of a movie in one year, counted."""
    return events.groupBy("movieId", rating_year().alias("yr"), "rating").agg(
        F.count(F.lit(1)).alias("copies"), F.min("rating_date").alias("rating_date"), F.max("rating_date").alias("last_rating_date")
    )


def user_weekday_sums(events: DataFrame) -> DataFrame:
    """The table ``user_weekdays``: each user's ratings of one year on one day of the week, summed."""
    return (
        with_tenths(events)
        .groupBy("userId", rating_year().alias("yr"), F.dayofweek("rating_date").alias("weekday"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("r10").alias("s10"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.min("rating_date").alias("rating_date"),
            F.max("rating_date").alias("last_rating_date"),
        )
    )


def sums() -> list[Column]:
    """Number and sum of ratings over ``movie_rows``."""
    return [F.sum("copies").alias("n"), F.sum(F.col("copies") * F.col("r10")).alias("s10")]


def movie_rating_stats(rows: DataFrame) -> DataFrame:
    """Per rated movie, from ``movie_rows``: n, s10, sum of squares q10, min/max rating, first/last rating date."""
    return rows.groupBy("movieId").agg(
        *sums(),
        F.sum(F.col("copies") * F.col("r10") * F.col("r10")).alias("q10"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("rating_date").alias("first_rating_date"),
        F.max("last_rating_date").alias("last_rating_date"),
    )


def known_movie_stats(t) -> DataFrame:
    """Per rated movie of the catalogue: the aggregate of ``movie_rating_stats``.

    Events are aggregated per movie before the known-movie check, which then
    joins one row per movie instead of every event.
    """
    return movie_rating_stats(movie_rows(t)).join(t.movie_ids, "movieId", "left_semi")


def user_rating_stats(t) -> DataFrame:
    """Per user: n, s10, min/max rating, first/last rating date."""
    return (
        user_rows(t)
        .groupBy("userId")
        .agg(
            F.sum("n").alias("n"),
            F.sum("s10").alias("s10"),
            F.min("min_rating").alias("min_rating"),
            F.max("max_rating").alias("max_rating"),
            F.min("rating_date").alias("first_rating_date"),
            F.max("last_rating_date").alias("last_rating_date"),
        )
    )


def global_moments(t) -> tuple[Column, Column]:
    """(N, S10) of all ratings as scalar subqueries, evaluated once per query."""
    totals = user_rows(t).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("N"), F.sum("s10").alias("S10"))
    return totals.select("N").scalar(), totals.select("S10").scalar()


SALTS = 4


def genre_pairs_frame(events: DataFrame, movie_genres: DataFrame, salts: int = SALTS) -> DataFrame:
    """Each rating once per genre of its movie: userId, movieId, genreId, r10, rating_date.

    The bridge only holds catalogue movies, so rating candidates can be passed
    here directly: the join itself drops unknown movies. The optimizer
    broadcasts the bridge when its measured size is below the broadcast
    threshold. Otherwise a hot movie's ratings are spread by a salt, with the
    bridge repeated once per salt. As neither side is partitioned by the salt
    beforehand, both are shuffled for the join, which also lets adaptive
    execution split salted keys that are still too large.
    """
    salted = with_tenths(events).withColumn("salt", F.pmod(F.xxhash64("userId", "rating_date"), F.lit(salts)).cast("int"))
    repeated = movie_genres.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(repeated, ["movieId", "salt"]).select("userId", "movieId", "genreId", "r10", "rating_date")


def genre_totals(movie_stats: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Per genre from per-movie aggregates: pairs n, s10, and rated movie count.

    A pair is one rating of one genre, so the genre's pair count is the sum
    of its movies' rating counts; the bridge has one row per (movie, genre),
    so each rated movie counts once.
    """
    return (
        movie_stats.join(movie_genres, "movieId")
        .groupBy("genreId")
        .agg(
            F.sum("n").alias("n"),
            F.sum("s10").alias("s10"),
            F.count(F.lit(1)).alias("movie_count"),
        )
    )


def genre_distinct_users(pairs: DataFrame) -> DataFrame:
    """Per genre: number of different users, by two grouped aggregations."""
    return pairs.select("genreId", "userId").distinct().groupBy("genreId").agg(
        F.count(F.lit(1)).alias("distinct_users")
    )


def genre_rating_histogram(t) -> DataFrame:
    """Per (genreId, rating): pair count, from a per-(movie, rating) histogram.

    The bridge join drops unknown movies.

    Ratings take few distinct values, so the histogram is small whatever the
    number of events; exact percentiles are computed from it with weights.
    """
    per_movie = movie_rows(t).groupBy("movieId", "rating").agg(F.sum("copies").alias("cnt"))
    return per_movie.join(t.movie_genres, "movieId").groupBy("genreId", "rating").agg(F.sum("cnt").alias("cnt"))


def avg3(n: str = "n", s10: str = "s10") -> Column:
    """Mean rating rounded half up to three places."""
    return round_mean_half_up(F.col(s10), F.col(n), 3)


def mean(n: str = "n", s10: str = "s10") -> Column:
    """Unrounded mean rating."""
    return mean_from_tenths(F.col(s10), F.col(n))


def rating_year(col: str = "rating_date") -> Column:
    return F.year(col).cast("int")
