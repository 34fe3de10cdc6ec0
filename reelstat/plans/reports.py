"""The analytics catalogue: parameterised reports over the clean tables.

Every report is a function of a ``CleanTables`` and its parameters (defaults
are the catalogue's own constants) and returns a lazy DataFrame whose columns
and order are the report's. Top-k reports rank reduced rows with
``orderBy(...).limit(n)`` (a per-partition top-k, then a merge of k rows per
partition) and join names to the k winners only, broadcasting those k rows.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.numeric import (
    decimal_lit,
    int_div,
    percent_half_up,
    round_ratio_half_up,
    sample_stddev_from_tenths,
)
from reelstat.operators.cleaning import CleanTables
from reelstat.plans.base import (
    avg3,
    genre_distinct_users,
    genre_pairs_frame,
    genre_rating_histogram,
    genre_totals,
    global_moments,
    mean,
    known_movie_stats,
    movie_rows,
    rating_year,
    sums,
    user_rating_stats,
    user_rows,
    with_tenths,
)

# Rater labels: generous, strict, average (Armenian, as the catalogue prints them).
GENEROUS = "Գեներոզ"
STRICT = "Խիստ"
AVERAGE = "Միջին"



def ntz_literal(value: dt.datetime):
    """A TIMESTAMP_NTZ literal of a naive wall time, independent of any zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _with_titles(top: DataFrame, movies: DataFrame, cols: list[str]) -> DataFrame:
    """Attach title and release_year to a bounded top-k frame (broadcast of k rows)."""
    return movies.select("movieId", *cols).join(F.broadcast(top), "movieId")


# 1
def top_rated_movies(t: CleanTables, min_ratings: int = 500, n: int = 20) -> DataFrame:
    stats = known_movie_stats(t).where(F.col("n") >= min_ratings)
    ranked = stats.select(
        "movieId",
        F.col("n").alias("total_ratings"),
        avg3().alias("avg_rating"),
        sample_stddev_from_tenths(F.col("n"), F.col("s10"), F.col("q10")).alias("rating_stddev"),
    )
    order = [F.desc("avg_rating"), F.desc("total_ratings"), F.asc("movieId")]
    top = ranked.orderBy(*order).limit(n)
    out = _with_titles(top, t.movies, ["title", "release_year"])
    return out.select(
        "movieId", "title", "release_year", "total_ratings", "avg_rating", "rating_stddev"
    ).orderBy(*order)


# 2
def most_active_users(t: CleanTables, n: int = 30) -> DataFrame:
    users = user_rating_stats(t)
    order = [F.desc("total_ratings"), F.asc("userId")]
    return (
        users.select(
            "userId",
            F.col("n").alias("total_ratings"),
            avg3().alias("avg_rating"),
            "min_rating",
            "max_rating",
            "first_rating_date",
            "last_rating_date",
            F.datediff(F.to_date("last_rating_date"), F.to_date("first_rating_date")).alias("active_days"),
        )
        .orderBy(*order)
        .limit(n)
    )


# 3
def yearly_rating_trend(t: CleanTables) -> DataFrame:
    by_movie = movie_rows(t, known=True).groupBy(rating_year().alias("rating_year"), "movieId").agg(*sums())
    years = by_movie.groupBy("rating_year").agg(
        F.sum("n").alias("n"), F.sum("s10").alias("s10"), F.count(F.lit(1)).alias("distinct_movies")
    )
    users = user_rows(t).select(rating_year().alias("rating_year"), "userId").distinct().groupBy("rating_year").agg(
        F.count(F.lit(1)).alias("distinct_users")
    )
    return (
        years.join(users, "rating_year")
        .select(
            "rating_year",
            F.col("n").alias("total_ratings"),
            avg3().alias("avg_rating"),
            "distinct_users",
            "distinct_movies",
        )
        .orderBy("rating_year")
    )


def _genre_stats(t: CleanTables) -> DataFrame:
    """genreId, genreName, n, s10, movie_count, distinct_users per genre with pairs."""
    totals = genre_totals(known_movie_stats(t), t.movie_genres)
    users = genre_distinct_users(genre_pairs_frame(t.rating_candidates, t.movie_genres))
    # genres holds one row per vocabulary name: a bounded broadcast.
    return totals.join(users, "genreId").join(F.broadcast(t.genres), "genreId")


# 4
def genre_popularity(t: CleanTables) -> DataFrame:
    return _genre_stats(t).select(
        "genreName",
        F.col("n").alias("total_ratings"),
        "distinct_users",
        "movie_count",
        avg3().alias("avg_rating"),
    ).orderBy(F.desc("total_ratings"), F.asc("genreName"))


def _genre_means(t: CleanTables) -> DataFrame:
    totals = genre_totals(known_movie_stats(t), t.movie_genres)
    return totals.join(F.broadcast(t.genres), "genreId")


def _rank_by_mean(genre_rows: DataFrame) -> DataFrame:
    """rank_by_rating over at most one row per genre (a tiny global window)."""
    return genre_rows.withColumn("__mean", mean()).withColumn(
        "rank_by_rating", F.rank().over(Window.orderBy(F.desc("__mean"))).cast("int")
    )


# 5
def genre_rating_rank(t: CleanTables) -> DataFrame:
    ranked = _rank_by_mean(_genre_means(t))
    return ranked.orderBy(F.desc("__mean"), F.asc("rank_by_rating"), F.asc("genreName")).select(
        "genreName", F.col("n").alias("total_ratings"), avg3().alias("avg_rating"), "rank_by_rating"
    )


# 6
def most_rated_movies(t: CleanTables, n: int = 10) -> DataFrame:
    stats = known_movie_stats(t).select(
        "movieId", F.col("n").alias("total_ratings"), avg3().alias("avg_rating")
    )
    order = [F.desc("total_ratings"), F.asc("movieId")]
    top = stats.orderBy(*order).limit(n)
    return (
        _with_titles(top, t.movies, ["title", "release_year"])
        .select("movieId", "title", "release_year", "total_ratings", "avg_rating")
        .orderBy(*order)
    )


# 7
def rating_distribution(t: CleanTables) -> DataFrame:
    hist = movie_rows(t, known=True).groupBy("rating").agg(F.sum("copies").alias("frequency"))
    # One row per distinct DECIMAL(3,1) rating in range: at most 46 rows.
    total = F.sum("frequency").over(Window.partitionBy())
    return hist.select("rating", "frequency", percent_half_up(F.col("frequency"), total, 2).alias("percentage")).orderBy(
        "rating"
    )


def cutoff_instant(as_of: dt.datetime | None, years: int):
    """``as_of`` minus whole calendar years, same time of day (29 February becomes 28).

    Without ``as_of`` the current wall-clock time of the session is used.
    """
    base = ntz_literal(as_of) if as_of is not None else F.localtimestamp()
    return base - F.make_ym_interval(F.lit(years), F.lit(0))


def _since(events: DataFrame, as_of: dt.datetime | None, years: int) -> DataFrame:
    """Events at or after the cutoff.

    With a fixed ``as_of`` and the raw epoch column available, the cutoff is
    compared with the epoch seconds themselves, a plain comparison that the
    parquet scan can use to skip row groups (rows arrive roughly in time order).
    """
    if as_of is not None and "timestamp" in events.columns:
        start = _shift_years(as_of, years)
        seconds = math.ceil((start - dt.datetime(1970, 1, 1)).total_seconds())
        return events.where(F.col("timestamp") >= F.lit(seconds))
    return events.where(F.col("rating_date") >= cutoff_instant(as_of, years))


def _shift_years(value: dt.datetime, years: int) -> dt.datetime:
    """Same wall time ``years`` calendar years earlier; 29 February becomes 28."""
    try:
        return value.replace(year=value.year - years)
    except ValueError:
        return value.replace(year=value.year - years, day=28)


# 8
def monthly_rating_volume(t: CleanTables, years: int = 5, as_of: dt.datetime | None = None) -> DataFrame:
    ev = _since(with_tenths(t.rating_events), as_of, years)
    return (
        ev.groupBy(F.year("rating_date").cast("int").alias("yr"), F.month("rating_date").cast("int").alias("mo"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("r10").alias("s10"))
        .select("yr", "mo", F.col("n").alias("ratings_count"), avg3().alias("avg_rating"))
        .orderBy("yr", "mo")
    )


# 9
def top_movie_tags(t: CleanTables, n: int = 50, collation: str | None = None) -> DataFrame:
    per_movie = t.tag_rows.groupBy("movieId", "tag").agg(F.count(F.lit(1)).alias("cnt"))
    per_title = (
        per_movie.join(_titles(t, collation), "movieId")
        .groupBy("title", "tag")
        .agg(F.sum("cnt").alias("tag_count"))
    )
    order = [F.desc("tag_count"), F.asc_nulls_first("title"), F.asc("tag")]
    return per_title.orderBy(*order).limit(n).select("title", "tag", "tag_count")


# 10
def unrated_movies(t: CleanTables) -> DataFrame:
    # Unknown movies never match a catalogue row, so candidates suffice here.
    rated = movie_rows(t).select("movieId").distinct()
    return (
        t.movies.join(rated, "movieId", "left_anti")
        .select("movieId", "title", "release_year")
        .orderBy(F.desc_nulls_last("release_year"), F.asc("movieId"))
    )


# 11
def rolling_movie_rating(t: CleanTables, window: int = 3) -> DataFrame:
    # The title join below drops unknown movies, so candidates suffice here.
    yearly = movie_rows(t).groupBy("movieId", rating_year().alias("yr")).agg(*sums())
    yearly = yearly.select("movieId", "yr", mean().alias("yr_avg"), F.col("n").alias("yr_count"))
    # At most one row per movie and year reaches this window.
    trailing = Window.partitionBy("movieId").orderBy("yr").rowsBetween(-(window - 1), 0)
    rolled = yearly.withColumn("rolling_3yr_avg", F.avg("yr_avg").over(trailing))
    return (
        rolled.join(t.movies.select("movieId", "title"), "movieId")
        .select("movieId", "title", "yr", "yr_avg", "yr_count", "rolling_3yr_avg")
        .orderBy("movieId", "yr")
    )


def genre_pair_counts(movie_genres: DataFrame) -> DataFrame:
    """(genre a, genre b, movies) for a < b, from the distinct genre sets of movies.

    Each movie's genres are gathered into a sorted set (bounded by the genre
    vocabulary); equal sets are counted once per set, and only each distinct
    set expands into its pairs, so the work does not grow with the movies
    sharing a set.
    """
    sets = movie_genres.groupBy("movieId").agg(F.array_sort(F.collect_set("genreId")).alias("gs"))
    per_set = sets.groupBy("gs").agg(F.count(F.lit(1)).alias("movies"))
    pairs = per_set.select(
        "movies",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.size("gs")),
                    lambda i: F.transform(
                        F.slice("gs", i + 1, F.size("gs")),
                        lambda b: F.struct(F.element_at("gs", i).alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(F.sum("movies").alias("movie_count"))


# 12
def genre_pairs(t: CleanTables, n: int = 20) -> DataFrame:
    counts = genre_pair_counts(t.movie_genres)
    names_a = F.broadcast(t.genres.select(F.col("genreId").alias("a"), F.col("genreName").alias("genre1")))
    names_b = F.broadcast(t.genres.select(F.col("genreId").alias("b"), F.col("genreName").alias("genre2")))
    named = counts.join(names_a, "a").join(names_b, "b")
    order = [F.desc("movie_count"), F.asc("genre1"), F.asc("genre2")]
    return named.orderBy(*order).limit(n).select("genre1", "genre2", "movie_count")


def genre_pairs_by_year(t: CleanTables, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Movies of each release year that share each pair of genres, for all pairs.

    Both bounds are inclusive; without them every release year counts. Movies
    without a release year are left out.
    """
    movies = t.movies.where(F.col("release_year").isNotNull()).select("movieId", "release_year")
    if first_year is not None:
        movies = movies.where(F.col("release_year") >= first_year)
    if last_year is not None:
        movies = movies.where(F.col("release_year") <= last_year)
    # A movie has at most as many genres as the vocabulary, so its set stays small.
    sets = t.movie_genres.groupBy("movieId").agg(F.array_sort(F.collect_set("genreId")).alias("set"))
    counted = movies.join(sets.where(F.size("set") > 1), "movieId").groupBy("release_year", "set").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        counted.select("release_year", "n", "set", F.posexplode("set").alias("at", "a"))
        .select("release_year", "n", "a", F.explode(F.slice("set", F.col("at") + 2, F.size("set"))).alias("b"))
        .groupBy("release_year", "a", "b")
        .agg(F.sum("n").alias("movie_count"))
    )
    first = t.genres.select(F.col("genreId").alias("a"), F.col("genreName").alias("genre1"))
    second = t.genres.select(F.col("genreId").alias("b"), F.col("genreName").alias("genre2"))
    return pairs.join(first, "a").join(second, "b").select("release_year", "genre1", "genre2", "movie_count")


def user_retention(t: CleanTables) -> DataFrame:
    """For users by the year of their earliest rating: how many still rate in each later year."""
    active = t.rating_events.groupBy("userId", F.year("rating_date").cast("int").alias("yr")).agg(F.count(F.lit(1)).alias("n"))
    joined = active.groupBy("userId").agg(F.min("yr").alias("cohort_year"), F.collect_list(F.struct("yr", "n")).alias("years"))
    by_year = (
        joined.select("cohort_year", F.explode("years").alias("y"))
        .groupBy("cohort_year", (F.col("y.yr") - F.col("cohort_year")).cast("int").alias("years_since"))
        .agg(F.count(F.lit(1)).alias("active_users"), F.sum("y.n").alias("total_ratings"))
    )
    cohorts = by_year.where("years_since = 0").select("cohort_year", F.col("active_users").alias("cohort_users"))
    # Hundredths of a per cent, half up, in whole numbers: exact at any size.
    hundredths = F.expr("(20000 * active_users + cohort_users) div (2 * cohort_users)")
    return by_year.join(cohorts, "cohort_year").select(
        "cohort_year", "years_since", "cohort_users", "active_users", "total_ratings", (hundredths / 100).alias("retention_pct")
    )


# 13
def top_genome_tags(t: CleanTables, min_relevance: float = 0.8, n: int = 30) -> DataFrame:
    strong = t.genome_scores.where(F.col("relevance") >= decimal_lit(min_relevance))
    order = [F.desc("relevance"), F.asc("movieId"), F.asc("tagId")]
    top = strong.orderBy(*order).limit(n)
    named = (
        t.movies.select("movieId", "title")
        .join(F.broadcast(top), "movieId")
        .join(t.genome_tags.select("tagId", "tag"), "tagId")
    )
    return named.orderBy(*order).select("title", "tag", "relevance")


def _release_stats(t: CleanTables) -> DataFrame:
    """Per rated movie with a release year: release_year, n, s10."""
    stats = known_movie_stats(t).select("movieId", "n", "s10")
    return stats.join(t.movies.where(F.col("release_year").isNotNull()).select("movieId", "release_year"), "movieId")


# 14
def decade_ratings(t: CleanTables) -> DataFrame:
    rel = _release_stats(t).withColumn("decade", (int_div(F.col("release_year").cast("int"), F.lit(10)) * 10).cast("int"))
    return (
        rel.groupBy("decade")
        .agg(F.count(F.lit(1)).alias("movie_count"), F.sum("n").alias("n"), F.sum("s10").alias("s10"))
        .select("decade", "movie_count", F.col("n").alias("total_ratings"), avg3().alias("avg_rating"))
        .orderBy("decade")
    )


def user_genre_stats(t: CleanTables) -> DataFrame:
    """Per (userId, genreId): pairs n and s10 (partial aggregation after the bridge join)."""
    pairs = genre_pairs_frame(t.rating_candidates, t.movie_genres)
    return pairs.groupBy("userId", "genreId").agg(F.count(F.lit(1)).alias("n"), F.sum("r10").alias("s10"))


def user_breadth(t: CleanTables) -> DataFrame:
    """Per user with pairs: distinct_genres, n (pairs), s10."""
    return user_genre_stats(t).groupBy("userId").agg(
        F.count(F.lit(1)).alias("distinct_genres"), F.sum("n").alias("n"), F.sum("s10").alias("s10")
    )


# 15
def user_genre_breadth(t: CleanTables, n: int = 20) -> DataFrame:
    order = [F.desc("distinct_genres"), F.desc("total_ratings"), F.asc("userId")]
    return (
        user_breadth(t)
        .select(
            "userId",
            F.col("distinct_genres").cast("bigint").alias("distinct_genres"),
            F.col("n").alias("total_ratings"),
            avg3().alias("avg_rating"),
        )
        .orderBy(*order)
        .limit(n)
    )


# 16
def external_id_coverage(t: CleanTables) -> DataFrame:
    joined = t.movies.select("movieId").join(t.links, "movieId", "left")

    def has(c: str):
        return F.when(F.col(c).isNotNull() & (F.col(c) != ""), 1).otherwise(0)

    agg = joined.agg(
        F.count(F.lit(1)).alias("total_movies"),
        F.sum(has("imdbId")).cast("bigint").alias("with_imdb"),
        F.sum(has("tmdbId")).cast("bigint").alias("with_tmdb"),
    )
    return agg.select(
        "total_movies",
        "with_imdb",
        "with_tmdb",
        percent_half_up(F.col("with_imdb"), F.col("total_movies"), 2).alias("imdb_pct"),
        percent_half_up(F.col("with_tmdb"), F.col("total_movies"), 2).alias("tmdb_pct"),
    )


# 17
def weekday_ratings(t: CleanTables) -> DataFrame:
    weekday = F.dayofweek("rating_date").cast("int").alias("weekday_num")
    per_user = user_rows(t).groupBy(weekday, "userId").agg(F.sum("n").alias("n"), F.sum("s10").alias("s10"))
    days = per_user.groupBy("weekday_num").agg(
        F.sum("n").alias("n"), F.sum("s10").alias("s10"), F.count(F.lit(1)).alias("distinct_users")
    )
    names = F.element_at(
        F.array(*[F.lit(d) for d in ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")]),
        F.col("weekday_num"),
    )
    return days.select(
        names.alias("weekday_name"),
        "weekday_num",
        F.col("n").alias("total_ratings"),
        avg3().alias("avg_rating"),
        "distinct_users",
    ).orderBy("weekday_num")


# 18
def controversial_movies(t: CleanTables, min_ratings: int = 200, n: int = 25) -> DataFrame:
    stats = known_movie_stats(t).where(F.col("n") >= min_ratings)
    sd = sample_stddev_from_tenths(F.col("n"), F.col("s10"), F.col("q10"))
    ranked = stats.select(
        "movieId",
        F.col("n").alias("total_ratings"),
        avg3().alias("avg_rating"),
        _round_stddev(F.col("n"), F.col("s10"), F.col("q10"), sd).alias("rating_stddev"),
    )
    order = [F.desc("rating_stddev"), F.desc("total_ratings"), F.asc("movieId")]
    top = ranked.orderBy(*order).limit(n)
    return (
        _with_titles(top, t.movies, ["title", "release_year"])
        .select("movieId", "title", "release_year", "total_ratings", "avg_rating", "rating_stddev")
        .orderBy(*order)
    )


def _round_stddev(n, s10, q10, sd):
    """Sample deviation rounded half up to three places, exactly.

    With num = n*q10 - s10^2 and den = n(n-1) (both exact integers), the
    deviation in rating units is sqrt(num/den)/10, so 1000*sd >= k + 1/2
    exactly when 40000*num >= (2k+1)^2 * den. The double estimate picks k and
    these integer tests move it by one when sd sits next to a boundary.
    """
    big = "decimal(38,0)"
    num = n.cast(big) * q10.cast(big) - s10.cast(big) * s10.cast(big)
    den = n.cast(big) * (n.cast(big) - 1)
    k = F.round(sd * 1000).cast("long")
    up = F.lit(40000) * num >= ((2 * k + 1) * (2 * k + 1)).cast(big) * den
    down = F.lit(40000) * num < ((2 * k - 1) * (2 * k - 1)).cast(big) * den
    fixed = F.when(up, k + 1).when(down & (k > 0), k - 1).otherwise(k)
    return F.when(n >= 2, fixed.cast("double") / F.lit(1000.0))


def _genre_quartiles(t: CleanTables) -> DataFrame:
    """Exact continuous quartiles per genre from the weighted rating histogram."""
    hist = genre_rating_histogram(t)
    q = hist.groupBy("genreId").agg(
        F.percentile(F.col("rating").cast("double"), [0.25, 0.5, 0.75], F.col("cnt")).alias("q")
    )
    return q.select(
        "genreId",
        F.round(F.col("q")[0], 3).alias("p25_rating"),
        F.round(F.col("q")[1], 3).alias("median_rating"),
        F.round(F.col("q")[2], 3).alias("p75_rating"),
    )


# 19
def genre_rating_quartiles(t: CleanTables) -> DataFrame:
    stats = _genre_means(t).join(_genre_quartiles(t), "genreId")
    return stats.select(
        "genreName",
        F.col("n").alias("total_ratings"),
        avg3().alias("avg_rating"),
        "p25_rating",
        "median_rating",
        "p75_rating",
    ).orderBy(F.desc("avg_rating"), F.asc("genreName"))


# 20
def best_movie_per_genre(t: CleanTables, min_ratings: int = 50, k: int = 1) -> DataFrame:
    candidates = known_movie_stats(t).where(F.col("n") >= min_ratings).select("movieId", "n", "s10")
    per_genre = candidates.join(t.movie_genres, "movieId").withColumn("__mean", mean())
    rank = Window.partitionBy("genreId").orderBy(F.desc("__mean"), F.desc("n"), F.asc("movieId"))
    winners = per_genre.withColumn("__rn", F.row_number().over(rank)).where(F.col("__rn") <= k)
    named = winners.join(F.broadcast(t.genres), "genreId").join(t.movies.select("movieId", "title"), "movieId")
    return named.select(
        "genreName", "title", F.col("n").alias("total_ratings"), avg3().alias("avg_rating")
    ).orderBy(F.desc("avg_rating"), F.asc("genreName"))


def user_bias_frame(
    t: CleanTables,
    threshold: float = 0.5,
    generous: str = GENEROUS,
    strict: str = STRICT,
    average: str = AVERAGE,
) -> DataFrame:
    """Per user: n, s10, rounded mean, global mean, bias and rater type.

    With user mean S/(10n) and global mean G/(10N) the exact difference is
    D / (10 n N) where D = S*N - G*n; rounding and labelling use D exactly.
    """
    N, G = global_moments(t)
    users = user_rating_stats(t)
    n = F.col("n").cast("decimal(38,0)")
    s = F.col("s10").cast("decimal(38,0)")
    Nd = N.cast("decimal(38,0)")
    Gd = G.cast("decimal(38,0)")
    D = s * Nd - Gd * n
    den = F.lit(10) * n * Nd
    limit = decimal_lit(threshold) * den
    label = F.when(D >= limit, F.lit(generous)).when(D <= -limit, F.lit(strict)).otherwise(F.lit(average))
    return users.select(
        "*",
        avg3().alias("user_avg_rating"),
        round_ratio_half_up(G, N * 10, 3).alias("global_avg_rating"),
        round_ratio_half_up(D, den, 3).alias("bias_vs_global"),
        (D.cast("double") / den.cast("double")).alias("bias"),
        label.alias("rater_type"),
    )


# 21
def user_rating_bias(
    t: CleanTables,
    min_ratings: int = 100,
    threshold: float = 0.5,
    n: int | None = 30,
    generous: str = GENEROUS,
    strict: str = STRICT,
    average: str = AVERAGE,
) -> DataFrame:
    frame = user_bias_frame(t, threshold, generous, strict, average).where(F.col("n") >= min_ratings)
    order = [F.desc("bias_vs_global"), F.asc("userId")]
    out = frame.select(
        "userId",
        F.col("n").alias("total_ratings"),
        "user_avg_rating",
        "global_avg_rating",
        "bias_vs_global",
        "rater_type",
    ).orderBy(*order)
    return out.limit(n) if n is not None else out


# 22
def release_year_ratings(t: CleanTables, min_year: int = 1950, min_ratings: int = 1000) -> DataFrame:
    rel = _release_stats(t).where(F.col("release_year") >= min_year)
    return (
        rel.groupBy("release_year")
        .agg(F.count(F.lit(1)).alias("movie_count"), F.sum("n").alias("n"), F.sum("s10").alias("s10"))
        .where(F.col("n") >= min_ratings)
        .select("release_year", "movie_count", F.col("n").alias("total_ratings"), avg3().alias("avg_rating"))
        .orderBy("release_year")
    )


# 23 (the movie statistics view)
def movie_stats(t: CleanTables) -> DataFrame:
    stats = known_movie_stats(t)
    return t.movies.join(stats, "movieId", "left").select(
        "movieId",
        "title",
        "release_year",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rating_count"),
        F.when(F.col("n") > 0, mean()).alias("avg_rating"),
        "min_rating",
        "max_rating",
    )


# 24
def table_row_counts(t: CleanTables) -> DataFrame:
    order = ["movies", "genres", "movie_genres", "ratings", "tags", "links", "genome_tags", "genome_scores"]
    counted = {
        "ratings": t.rating_events,
        "tags": t.tag_rows,
    }
    parts = [
        counted.get(name, t.table(name)).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("tbl"), "rows")
        for name in order
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _titles(t: CleanTables, collation: str | None) -> DataFrame:
    """movieId and title, the title compared under ``collation`` when one is given.

    Titles compare exactly by default; a collation such as ``UTF8_LCASE_RTRIM``
    merges titles that differ only in letter case or trailing spaces.
    """
    title = F.col("title") if collation is None else F.collate("title", collation)
    return t.movies.select("movieId", title.alias("title"))


def _title_stats(t: CleanTables, collation: str | None = None) -> DataFrame:
    """Per cleaned title (remakes merged, null title one group): n, s10."""
    stats = known_movie_stats(t).select("movieId", "n", "s10")
    return (
        stats.join(_titles(t, collation), "movieId")
        .groupBy("title")
        .agg(F.sum("n").alias("n"), F.sum("s10").alias("s10"))
    )


# 25
def most_rated_titles(t: CleanTables, n: int = 5, collation: str | None = None) -> DataFrame:
    order = [F.desc("cnt"), F.asc_nulls_first("title")]
    return (
        _title_stats(t, collation)
        .select("title", F.col("n").alias("cnt"), mean().alias("avg_rt"))
        .orderBy(*order)
        .limit(n)
    )


# 26
def top_rated_titles(
    t: CleanTables, min_ratings: int = 200, n: int = 10, collation: str | None = None
) -> DataFrame:
    order = [F.desc("avg_rating"), F.asc_nulls_first("title")]
    return (
        _title_stats(t, collation)
        .where(F.col("n") >= min_ratings)
        .select("title", F.col("n").alias("total_ratings"), avg3().alias("avg_rating"))
        .orderBy(*order)
        .limit(n)
    )


# 27
def genre_summary(t: CleanTables) -> DataFrame:
    return _genre_means(t).select(
        "genreName", F.col("n").alias("total_ratings"), avg3().alias("avg_rating")
    ).orderBy(F.desc("total_ratings"), F.asc("genreName"))


# 28
def yearly_summary(t: CleanTables) -> DataFrame:
    return (
        movie_rows(t, known=True)
        .groupBy(rating_year().alias("yr"))
        .agg(*sums())
        .select("yr", F.col("n").alias("total"), avg3().alias("avg_r"))
        .orderBy("yr")
    )


# The catalogue's twenty-two numbered reports, in catalogue order.
CATALOGUE = [
    top_rated_movies,
    most_active_users,
    yearly_rating_trend,
    genre_popularity,
    genre_rating_rank,
    most_rated_movies,
    rating_distribution,
    monthly_rating_volume,
    top_movie_tags,
    unrated_movies,
    rolling_movie_rating,
    genre_pairs,
    top_genome_tags,
    decade_ratings,
    user_genre_breadth,
    external_id_coverage,
    weekday_ratings,
    controversial_movies,
    genre_rating_quartiles,
    best_movie_per_genre,
    user_rating_bias,
    release_year_ratings,
]
