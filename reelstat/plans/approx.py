"""Approximate variants of three reports, for inputs too large for exact distinct counts.

Counts and means stay exact; only the distinct users (HyperLogLog sketches per
movie and year, merged into genres or years) and the quartiles (a
Greenwald-Khanna sketch per genre) are estimates. Sketches have a fixed size,
so a hot genre or year costs no more memory than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.operators.cleaning import CleanTables
from reelstat.plans.base import avg3, genre_pairs_frame, genre_totals, known_movie_stats, rating_year, with_tenths

# Size of a user sketch as a power of two. Its relative standard deviation is
# 1.2%, so a 5% error is a four-sigma event.
LOG_SIZE = 13
# Rank accuracy of the quantile sketch: rank error at most 1/ACCURACY of the count.
QUANTILE_ACCURACY = 10_000


def _bounded(estimate: Column, total: Column) -> Column:
    """Clamp an estimate to [1, total]: a group with rows has at least one distinct value."""
    return F.least(F.greatest(estimate, F.lit(1)), total).cast("bigint")


def rating_sketches(t: CleanTables, log_size: int = LOG_SIZE) -> DataFrame:
    """Per movie and calendar year: rating count ``n``, sum ``s10`` and a sketch of its users.

    Sketches of any movies and years merge into one of all their users, so this
    table can be stored once and read by the reports below instead of the
    ratings. A sketch of few users is small; none exceeds about
    2 ** ``log_size`` bytes.
    """
    events = with_tenths(t.rating_candidates).withColumn("rating_year", rating_year())
    sketched = events.groupBy("movieId", "rating_year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("r10").alias("s10"), F.hll_sketch_agg("userId", log_size).alias("users")
    )
    return sketched.join(t.movie_ids, "movieId", "left_semi")


def _merged(sketches: DataFrame, key: str) -> DataFrame:
    """Of each group: counts, the exact number of movies and the estimated number of users."""
    return sketches.groupBy(key).agg(
        F.sum("n").alias("n"),
        F.sum("s10").alias("s10"),
        F.count_distinct("movieId").alias("movies"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
    )


def yearly_rating_trend_approx(t: CleanTables, sketches: DataFrame | None = None) -> DataFrame:
    """Yearly rating trend with estimated users; ``sketches`` may be a stored result of ``rating_sketches``."""
    return (
        _merged(sketches or rating_sketches(t), "rating_year")
        .select(
            "rating_year",
            F.col("n").alias("total_ratings"),
            avg3().alias("avg_rating"),
            _bounded(F.col("users"), F.col("n")).alias("distinct_users"),
            F.col("movies").alias("distinct_movies"),
        )
        .orderBy("rating_year")
    )


def genre_popularity_approx(t: CleanTables, sketches: DataFrame | None = None) -> DataFrame:
    """Genre popularity with estimated users; ``sketches`` may be a stored result of ``rating_sketches``.

    Genres are joined to the sketches of their movies, not to the ratings.
    """
    return (
        _merged((sketches or rating_sketches(t)).join(t.movie_genres, "movieId"), "genreId")
        .join(F.broadcast(t.genres), "genreId")
        .select(
            "genreName",
            F.col("n").alias("total_ratings"),
            _bounded(F.col("users"), F.col("n")).alias("distinct_users"),
            F.col("movies").alias("movie_count"),
            avg3().alias("avg_rating"),
        )
        .orderBy(F.desc("total_ratings"), F.asc("genreName"))
    )


def genre_rating_quartiles_approx(t: CleanTables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    pairs = genre_pairs_frame(t.rating_candidates, t.movie_genres)
    q = pairs.groupBy("genreId").agg(
        F.percentile_approx((F.col("r10") / 10).cast("double"), [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    totals = genre_totals(known_movie_stats(t), t.movie_genres)
    return (
        totals.join(q, "genreId")
        .join(F.broadcast(t.genres), "genreId")
        .select(
            "genreName",
            F.col("n").alias("total_ratings"),
            avg3().alias("avg_rating"),
            F.col("q")[0].alias("p25_rating"),
            F.col("q")[1].alias("median_rating"),
            F.col("q")[2].alias("p75_rating"),
        )
        .orderBy(F.desc("avg_rating"), F.asc("genreName"))
    )
