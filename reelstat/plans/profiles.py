"""Wide per-entity reports and ranked lists beyond the numbered catalogue.

Scorecards join several per-key aggregates on their key. Each aggregate is
reduced before the join (one row per genre, user or movie), so the joins
shuffle reduced rows only and no hot key reaches one task with raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.numeric import decimal_lit, sample_stddev_from_tenths
from reelstat.operators.cleaning import CleanTables
from reelstat.plans.base import (
    avg3,
    genre_pairs_frame,
    known_movie_stats,
    mean,
    rating_year,
)
from reelstat.plans.reports import (
    AVERAGE,
    GENEROUS,
    STRICT,
    _genre_quartiles,
    _genre_stats,
    _rank_by_mean,
    user_bias_frame,
    user_breadth,
    user_genre_stats,
)


def genre_scorecard(t: CleanTables) -> DataFrame:
    """One row per genre: popularity, reach, rank by mean rating and exact quartiles."""
    stats = _rank_by_mean(_genre_stats(t))
    return stats.join(_genre_quartiles(t), "genreId").select(
        "genreId",
        "genreName",
        F.col("n").alias("total_ratings"),
        "distinct_users",
        "movie_count",
        avg3().alias("avg_rating"),
        "rank_by_rating",
        "p25_rating",
        "median_rating",
        "p75_rating",
    )


def user_scorecard(
    t: CleanTables,
    threshold: float = 0.5,
    generous: str = GENEROUS,
    strict: str = STRICT,
    average: str = AVERAGE,
) -> DataFrame:
    """One row per rating user: activity, range, span, genre breadth and bias."""
    users = user_bias_frame(t, threshold, generous, strict, average)
    breadth = user_breadth(t).select("userId", "distinct_genres")
    return users.join(breadth, "userId", "left").select(
        "userId",
        F.col("n").alias("total_ratings"),
        avg3().alias("avg_rating"),
        "min_rating",
        "max_rating",
        "first_rating_date",
        "last_rating_date",
        F.datediff(F.to_date("last_rating_date"), F.to_date("first_rating_date")).alias("active_days"),
        F.coalesce(F.col("distinct_genres"), F.lit(0)).cast("bigint").alias("distinct_genres"),
        "bias_vs_global",
        "rater_type",
    )


def movie_scorecard(t: CleanTables) -> DataFrame:
    """One row per catalogue movie: rating statistics, reach, tags, genres and external ids."""
    stats = known_movie_stats(t)
    # Movies are joined from the catalogue side, so candidates suffice here.
    users = (
        t.rating_candidates.select("movieId", "userId")
        .distinct()
        .groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("distinct_users"))
    )
    tag_counts = t.tag_rows.groupBy("movieId").agg(F.count(F.lit(1)).alias("tag_count"))
    genre_counts = t.movie_genres.groupBy("movieId").agg(F.count(F.lit(1)).alias("genre_count"))
    link_flags = t.links.select(
        "movieId",
        (F.col("imdbId") != "").alias("has_imdb"),
        (F.col("tmdbId") != "").alias("has_tmdb"),
    )
    joined = (
        t.movies.join(stats, "movieId", "left")
        .join(users, "movieId", "left")
        .join(tag_counts, "movieId", "left")
        .join(genre_counts, "movieId", "left")
        .join(link_flags, "movieId", "left")
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "movieId",
        "title",
        "release_year",
        F.coalesce(F.col("n"), zero).alias("rating_count"),
        F.when(F.col("n") > 0, mean()).alias("avg_rating"),
        "min_rating",
        "max_rating",
        sample_stddev_from_tenths(F.col("n"), F.col("s10"), F.col("q10")).alias("rating_stddev"),
        F.coalesce(F.col("distinct_users"), zero).alias("distinct_users"),
        "first_rating_date",
        "last_rating_date",
        F.coalesce(F.col("tag_count"), zero).alias("tag_count"),
        F.coalesce(F.col("genre_count"), zero).alias("genre_count"),
        F.coalesce(F.col("has_imdb"), F.lit(False)).alias("has_imdb"),
        F.coalesce(F.col("has_tmdb"), F.lit(False)).alias("has_tmdb"),
    )


def genre_year_trend(t: CleanTables) -> DataFrame:
    """Per genre and calendar year of rating: volume, mean and distinct users."""
    pairs = genre_pairs_frame(t.rating_candidates, t.movie_genres).withColumn("rating_year", rating_year())
    per_user = pairs.groupBy("genreId", "rating_year", "userId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("r10").alias("s10")
    )
    per_year = per_user.groupBy("genreId", "rating_year").agg(
        F.sum("n").alias("n"), F.sum("s10").alias("s10"), F.count(F.lit(1)).alias("distinct_users")
    )
    return (
        per_year.join(F.broadcast(t.genres), "genreId")
        .select(
            "genreName",
            "rating_year",
            F.col("n").alias("total_ratings"),
            avg3().alias("avg_rating"),
            "distinct_users",
        )
        .orderBy("genreName", "rating_year")
    )


def movie_top_genome_tags(t: CleanTables, k: int = 10) -> DataFrame:
    """For each scored movie its k most relevant dictionary tags, ranked 1..k.

    A movie holds at most one score per dictionary tag and repeat, so each
    window partition is bounded by the dictionary; the rank filter lets Spark
    keep only k rows per movie before the shuffle.
    """
    rank = Window.partitionBy("movieId").orderBy(F.desc("relevance"), F.asc("tagId"))
    top = (
        t.genome_scores.withColumn("tag_rank", F.row_number().over(rank).cast("int"))
        .where(F.col("tag_rank") <= k)
    )
    return top.join(t.genome_tags, "tagId", "left").select("movieId", "tag_rank", "tagId", "tag", "relevance")


def movie_top_tags(t: CleanTables, k: int = 5) -> DataFrame:
    """For each tagged movie its k most applied tags (count desc, then tag), ranked 1..k."""
    counts = t.tag_rows.groupBy("movieId", "tag").agg(F.count(F.lit(1)).alias("tag_count"))
    rank = Window.partitionBy("movieId").orderBy(F.desc("tag_count"), F.asc("tag"))
    return (
        counts.withColumn("tag_rank", F.row_number().over(rank).cast("int"))
        .where(F.col("tag_rank") <= k)
        .select("movieId", "tag_rank", "tag", "tag_count")
    )


def user_genre_affinity(t: CleanTables) -> DataFrame:
    """Per user and genre: the user's ratings in the genre and their mean."""
    return user_genre_stats(t).join(F.broadcast(t.genres), "genreId").select(
        "userId", "genreName", F.col("n").alias("total_ratings"), avg3().alias("avg_rating")
    )


def tag_usage(t: CleanTables) -> DataFrame:
    """Per cleaned tag text: uses, distinct movies and users, first and last use."""
    rows = t.tag_rows
    per_movie = rows.groupBy("tag", "movieId").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("tag_date").alias("first_tag_date"),
        F.max("tag_date").alias("last_tag_date"),
    )
    by_tag = per_movie.groupBy("tag").agg(
        F.sum("n").alias("tag_count"),
        F.count(F.lit(1)).alias("distinct_movies"),
        F.min("first_tag_date").alias("first_tag_date"),
        F.max("last_tag_date").alias("last_tag_date"),
    )
    users = rows.select("tag", "userId").distinct().groupBy("tag").agg(F.count(F.lit(1)).alias("distinct_users"))
    return by_tag.join(users, "tag").select(
        "tag", "tag_count", "distinct_movies", "distinct_users", "first_tag_date", "last_tag_date"
    )


def genome_tag_coverage(t: CleanTables, min_relevance: float = 0.8) -> DataFrame:
    """Per dictionary tag: movies scored, movies scored strongly, mean relevance."""
    bound = decimal_lit(min_relevance)
    per_movie = t.genome_scores.groupBy("tagId", "movieId").agg(
        F.max((F.col("relevance") >= bound).cast("int")).alias("strong"),
        F.sum("relevance").alias("rsum"),
        F.count(F.lit(1)).alias("rcnt"),
    )
    per_tag = per_movie.groupBy("tagId").agg(
        F.count(F.lit(1)).alias("movies_scored"),
        F.sum("strong").alias("strong_movies"),
        F.sum("rsum").alias("rsum"),
        F.sum("rcnt").alias("rcnt"),
    )
    zero = F.lit(0).cast("bigint")
    return t.genome_tags.join(per_tag, "tagId", "left").select(
        "tagId",
        "tag",
        F.coalesce(F.col("movies_scored"), zero).alias("movies_scored"),
        F.coalesce(F.col("strong_movies"), zero).cast("bigint").alias("strong_movies"),
        (F.col("rsum").cast("double") / F.col("rcnt").cast("double")).alias("mean_relevance"),
    )


def rater_type_summary(
    t: CleanTables,
    min_ratings: int = 100,
    threshold: float = 0.5,
    generous: str = GENEROUS,
    strict: str = STRICT,
    average: str = AVERAGE,
) -> DataFrame:
    """Qualifying users per rater type, their rating volume and mean bias."""
    users = user_bias_frame(t, threshold, generous, strict, average).where(F.col("n") >= min_ratings)
    return users.groupBy("rater_type").agg(
        F.count(F.lit(1)).alias("user_count"),
        F.sum("n").alias("total_ratings"),
        F.avg("bias").alias("avg_bias"),
    )
