"""Cleaning: six raw sources into the eight catalogue tables.

Each cleaner is a lazy DataFrame transformation. The rules run in a fixed
order, and where a rule keeps "the first row" the first row is the one with
the lowest ``line_no`` (its position in the source file), never whichever row
a shuffle happens to deliver first.

Scale notes:
* Deduplication is a hash aggregation on the key (``min_by`` over the
  position), not a sort-based window, wherever the kept values are fixed-width.
* Ratings are shuffled once for both their deduplication and the check that
  their movie is known.
* Valid-movie and valid-tag checks are left-semi joins against the distinct
  ids of the dimension. The optimizer broadcasts that side when its measured
  size is under the broadcast threshold (statically or at run time through
  adaptive execution) and otherwise shuffles, with skewed partitions split.
  Ids are never collected to the driver.
* Genre ids come from at most one row per vocabulary name, so the only global
  window in this module runs over at most ``len(vocabulary)`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.numeric import epoch_to_ntz
from reelstat.functions.text import strip, trailing_year, without_trailing_year
from reelstat.operators.row_ids import dense_row_ids, hash_blocks, position_blocks
from reelstat.schemas import GENRE_VOCABULARY, NO_GENRES
from reelstat.sinks.files import total_bytes

RATING_MIN = 0.5
RATING_MAX = 5.0
RELEVANCE_MIN = 0.0
RELEVANCE_MAX = 1.0
DEFAULT_ROWS_PER_BLOCK = 1 << 17
# Parts that the ratings of one movie are dealt out in.
MOVIE_SPREAD = 16
# Size of the files whose ratings one task groups: about a million ratings in Parquet.
BYTES_PER_PART = 8 << 20


def keep_first(df: DataFrame, keys: list[str], order_col: str = "line_no") -> DataFrame:
    """Keep the row with the lowest ``order_col`` for each key.

    Rows with a null key form one group, as in a grouped aggregation.
    Implemented as one grouped ``min_by`` so that partial aggregation runs
    before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("__first")
    )
    return agg.select(*keys, *[F.col(f"__first.{c}").alias(c) for c in others])


def valid_ids(dim: DataFrame, col: str) -> DataFrame:
    """Distinct non-null ids of a dimension, for semi joins."""
    return dim.select(col).where(F.col(col).isNotNull()).distinct()


# ---------------------------------------------------------------- movies


def first_movie_rows(raw_movies: DataFrame) -> DataFrame:
    """The first catalogue row per movie id (movieId, title, genres, line_no)."""
    return keep_first(raw_movies.select("movieId", "title", "genres", "line_no"), ["movieId"])


def clean_movies(raw_movies: DataFrame) -> DataFrame:
    """movieId, title without the trailing year, release_year (1888-2030 or null)."""
    first = first_movie_rows(raw_movies)
    t = strip(F.col("title"))
    return first.select(
        F.col("movieId").cast("bigint").alias("movieId"),
        without_trailing_year(t).alias("title"),
        trailing_year(t).alias("release_year"),
    )


def genre_pieces(
    first_movies: DataFrame, vocabulary: Iterable[str] = GENRE_VOCABULARY, placeholder: str = NO_GENRES
) -> DataFrame:
    """Kept genre names of each first movie row: (movieId, line_no, pos, genreName).

    A null genre list stands for the placeholder; pieces are split on a
    literal pipe, stripped, and kept only when they equal a vocabulary name.
    """
    listed = F.coalesce(F.col("genres"), F.lit(placeholder))
    exploded = first_movies.select(
        "movieId",
        "line_no",
        F.posexplode(F.split(strip(listed), r"\|")).alias("pos", "piece"),
    )
    name = strip(F.col("piece"))
    return exploded.select("movieId", "line_no", "pos", name.alias("genreName")).where(
        (F.length("genreName") > 0) & F.col("genreName").isin(list(vocabulary))
    )


def clean_genres(pieces: DataFrame) -> DataFrame:
    """Genre dictionary numbered 1, 2, ... by first appearance (row, then position)."""
    firsts = pieces.groupBy("genreName").agg(F.min(F.struct("line_no", "pos")).alias("first"))
    # One row per vocabulary name at most, so this global window is tiny.
    numbered = firsts.select(
        F.row_number().over(Window.orderBy("first")).cast("smallint").alias("genreId"),
        "genreName",
    )
    return numbered


def clean_movie_genres(pieces: DataFrame, genres: DataFrame) -> DataFrame:
    """Bridge rows (movieId, genreId), one per distinct pair."""
    # genres holds at most one row per vocabulary name: a bounded broadcast.
    return (
        pieces.select("movieId", "genreName")
        .join(F.broadcast(genres), "genreName")
        .select(F.col("movieId").cast("bigint"), "genreId")
        .distinct()
    )


# ---------------------------------------------------------------- ratings


def deal_out(ratings: DataFrame, *cols: str, bytes_per_part: int = BYTES_PER_PART) -> DataFrame:
    """Shuffle ratings by ``cols`` into parts whose number grows with the files they come from.

    A task that groups a part then needs as much memory for many ratings as for
    few. Ratings that fill no more parts than there are cores are left to the
    session's own number of partitions.
    """
    spark = ratings.sparkSession
    parts = math.ceil(total_bytes(spark, ratings.inputFiles()) / bytes_per_part)
    return ratings.repartition(*([parts] if parts > spark.sparkContext.defaultParallelism else []), *cols)


def first_rating_per_event(raw_ratings: DataFrame) -> DataFrame:
    """The first raw row per (userId, movieId, timestamp): rating and line_no of that row.

    Rows are dealt out by movie and ``spread``, a number drawn from the user,
    before they are grouped: almost every event is unique, so grouping them
    first would fill the memory of the reading tasks and shrink nothing.
    ``known_movie_ratings`` joins on the same columns, without moving them again.
    """
    spread = F.pmod(F.xxhash64("userId"), F.lit(MOVIE_SPREAD)).cast("int")
    dealt = deal_out(raw_ratings.withColumn("spread", spread), "movieId", "spread")
    return dealt.groupBy("userId", "movieId", "timestamp", "spread").agg(
        F.min_by("rating", "line_no").alias("rating"),
        F.min("line_no").alias("line_no"),
    )


def rating_in_range(col: Column) -> Column:
    return col.between(RATING_MIN, RATING_MAX)


def rating_candidates(raw_ratings: DataFrame) -> DataFrame:
    """Rating events that pass every rule except the known-movie check.

    Columns: userId, movieId, rating DECIMAL(3,1), rating_date, line_no,
    the raw epoch ``timestamp`` (kept so that time-window filters reach the
    parquet scan as plain comparisons) and ``spread``. Duplicates are removed before the value checks, so a valid repeat behind
    an invalid first row is lost with it. Reports that aggregate per movie
    apply the known-movie check to their per-movie rows instead of to every
    event, which is equivalent and joins far fewer rows.
    """
    first = first_rating_per_event(raw_ratings)
    kept = first.where(F.col("rating").isNotNull() & rating_in_range(F.col("rating")))
    return kept.select(
        "userId",
        "movieId",
        F.col("rating").cast("decimal(3,1)").alias("rating"),
        epoch_to_ntz("timestamp").alias("rating_date"),
        "line_no",
        "timestamp",
        "spread",
    )


def known_movie_ratings(candidates: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """Surviving rating events without row ids: candidates of known movies.

    The ids are repeated for every ``spread``, so they go to where the ratings
    are, and a hot movie's ratings stay with several tasks. Each task looks its
    ratings up in a table of its ids, which is small, instead of sorting them.
    """
    repeated = movie_ids.select("movieId", F.explode(F.sequence(F.lit(0), F.lit(MOVIE_SPREAD - 1))).alias("spread"))
    return candidates.join(repeated.hint("shuffle_hash"), ["movieId", "spread"], "left_semi").drop("spread")


def clean_rating_events(raw_ratings: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """Surviving rating events of a raw dataset, without row ids."""
    return known_movie_ratings(rating_candidates(raw_ratings), movie_ids)


def rating_ids(events: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """The number of each rating event by its source line: line_no, ratingId."""
    numbered = dense_row_ids(events, "ratingId", ["line_no"], position_blocks("line_no", rows_per_block))
    return numbered.select("line_no", "ratingId")


def number_ratings(events: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """ratingId = 1, 2, ... in line_no order, over blocks of consecutive positions."""
    numbered = dense_row_ids(events, "ratingId", ["line_no"], position_blocks("line_no", rows_per_block))
    return numbered.select("ratingId", "userId", "movieId", "rating", "rating_date")


# ---------------------------------------------------------------- tags


def clean_tag_rows(raw_tags: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """Surviving tags without row ids: userId, movieId, tag, tag_date."""
    distinct = raw_tags.select("userId", "movieId", "tag", "timestamp").distinct()
    text = F.lower(strip(F.col("tag")))
    cleaned = distinct.where(F.col("tag").isNotNull()).withColumn("tag", text).where(F.length("tag") > 0)
    cleaned = cleaned.join(movie_ids, "movieId", "left_semi")
    return cleaned.select("userId", "movieId", "tag", epoch_to_ntz("timestamp").alias("tag_date"))


def number_tags(rows: DataFrame, blocks: int) -> DataFrame:
    """tagId = 1..n, each once; rows are spread over hash blocks of whole rows."""
    cols = ["userId", "movieId", "tag", "tag_date"]
    numbered = dense_row_ids(rows, "tagId", cols, hash_blocks(cols, blocks))
    return numbered.select("tagId", *cols)


# ---------------------------------------------------------------- links


def clean_links(raw_links: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """First link row per numeric movie id, known movies only, missing ids as ''."""
    first = keep_first(raw_links.where(F.col("movieId").isNotNull()), ["movieId"])
    first = first.join(movie_ids, "movieId", "left_semi")
    return first.select(
        F.col("movieId").cast("bigint"),
        strip(F.coalesce(F.col("imdbId"), F.lit(""))).alias("imdbId"),
        strip(F.coalesce(F.col("tmdbId"), F.lit(""))).alias("tmdbId"),
    )


# ---------------------------------------------------------------- genome


def clean_genome_tags(raw_genome_tags: DataFrame) -> DataFrame:
    """First dictionary row per tag id, text stripped with its case kept."""
    first = keep_first(raw_genome_tags.select("tagId", "tag", "line_no"), ["tagId"])
    return first.select(F.col("tagId").cast("bigint"), strip(F.col("tag")).alias("tag"))


def relevance_in_range(col: Column) -> Column:
    return col.between(RELEVANCE_MIN, RELEVANCE_MAX)


def clean_genome_scores(raw_scores: DataFrame, movie_ids: DataFrame, tag_ids: DataFrame) -> DataFrame:
    """Distinct in-range scores of known movies and dictionary tags."""
    distinct = raw_scores.select("movieId", "tagId", "relevance").distinct()
    kept = distinct.where(relevance_in_range(F.col("relevance")))
    kept = kept.join(movie_ids, "movieId", "left_semi").join(tag_ids, "tagId", "left_semi")
    return kept.select(
        F.col("movieId").cast("bigint"),
        F.col("tagId").cast("bigint"),
        F.col("relevance").cast("decimal(10,8)").alias("relevance"),
    )


# ---------------------------------------------------------------- all tables


@dataclass
class CleanTables:
    """Lazily built clean tables of one raw dataset.

    ``raw`` maps the six source names to frames as returned by
    ``sources.read_raw_sources``. Properties build plans on first use and
    return the same DataFrame afterwards, so one job's branches share plans
    (and Spark reuses their exchanges).
    """

    raw: dict[str, DataFrame]
    vocabulary: tuple[str, ...] = GENRE_VOCABULARY
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
    tag_blocks: int | None = None
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def first_movies(self) -> DataFrame:
        return self._get("first_movies", lambda: first_movie_rows(self.raw["movies"]))

    @property
    def movie_ids(self) -> DataFrame:
        # Every raw movie id survives cleaning, so the valid ids are the raw ones.
        # They only serve semi joins: without removing repeats first, adaptive
        # execution can split a hot movie's rows in those joins.
        return self._get("movie_ids", lambda: self.raw["movies"].select("movieId"))

    @property
    def movies(self) -> DataFrame:
        return self._get("movies", lambda: clean_movies(self.raw["movies"]))

    @property
    def genre_pieces(self) -> DataFrame:
        return self._get("genre_pieces", lambda: genre_pieces(self.first_movies, self.vocabulary))

    @property
    def genres(self) -> DataFrame:
        return self._get("genres", lambda: clean_genres(self.genre_pieces))

    @property
    def movie_genres(self) -> DataFrame:
        return self._get("movie_genres", lambda: clean_movie_genres(self.genre_pieces, self.genres))

    @property
    def rating_candidates(self) -> DataFrame:
        """Rating events before the known-movie check (see ``rating_candidates``)."""
        return self._get("rating_candidates", lambda: rating_candidates(self.raw["ratings"]))

    @property
    def rating_events(self) -> DataFrame:
        """Clean ratings without ratingId (what the analytics read)."""
        return self._get(
            "rating_events", lambda: known_movie_ratings(self.rating_candidates, self.movie_ids)
        )

    @property
    def ratings(self) -> DataFrame:
        return self._get("ratings", lambda: number_ratings(self.rating_events, self.rows_per_block))

    @property
    def tag_rows(self) -> DataFrame:
        return self._get("tag_rows", lambda: clean_tag_rows(self.raw["tags"], self.movie_ids))

    @property
    def tags(self) -> DataFrame:
        def build():
            blocks = self.tag_blocks or int(
                self.raw["tags"].sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
            )
            return number_tags(self.tag_rows, blocks)

        return self._get("tags", build)

    @property
    def links(self) -> DataFrame:
        return self._get("links", lambda: clean_links(self.raw["links"], self.movie_ids))

    @property
    def genome_tags(self) -> DataFrame:
        return self._get("genome_tags", lambda: clean_genome_tags(self.raw["genome_tags"]))

    @property
    def genome_scores(self) -> DataFrame:
        def build():
            tag_ids = valid_ids(self.raw["genome_tags"], "tagId")
            return clean_genome_scores(self.raw["genome_scores"], self.movie_ids, tag_ids)

        return self._get("genome_scores", build)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        """The eight publishable tables, parents first."""
        from reelstat.schemas import CLEAN_TABLES

        return {name: self.table(name) for name in CLEAN_TABLES}


# ---------------------------------------------------------------- drop counts


def _stack(source: str, frame: DataFrame, reasons: dict[str, Column]) -> DataFrame:
    """One aggregate over ``frame``, returned as (source, reason, rows) rows."""
    one = frame.agg(*[F.coalesce(v, F.lit(0)).cast("bigint").alias(r) for r, v in reasons.items()])
    pairs = ", ".join(f"'{r}', `{r}`" for r in reasons)
    return one.select(
        F.lit(source).alias("source"),
        F.expr(f"stack({len(reasons)}, {pairs}) AS (reason, rows)"),
    )


def _count_first_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0))


def _known(frame: DataFrame, ids: DataFrame, col: str, flag: str) -> DataFrame:
    return frame.join(ids.withColumn(flag, F.lit(True)), col, "left")


def drop_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows each cleaning rule removes, charged to the first rule that removes them.

    Columns: source, reason, rows; every (source, reason) is present. Each
    source is grouped once on its deduplication key, carrying the number of
    raw copies per key, so raw rows minus removed rows equals the clean count.
    """
    movie_ids = valid_ids(raw["movies"], "movieId")
    tag_ids = valid_ids(raw["genome_tags"], "tagId")
    parts = []

    m = raw["movies"].groupBy("movieId").agg(F.count(F.lit(1)).alias("__copies"))
    parts.append(_stack("movies", m, {"duplicate_key": F.sum(F.col("__copies") - 1)}))

    keys = ["userId", "movieId", "timestamp"]
    r = raw["ratings"].groupBy(*keys).agg(
        F.min_by("rating", "line_no").alias("rating"), F.count(F.lit(1)).alias("__copies")
    )
    r = _known(r, movie_ids, "movieId", "__known")
    rating = F.col("rating")
    parts.append(
        _stack(
            "ratings",
            r,
            {
                "duplicate_key": F.sum(F.col("__copies") - 1),
                "missing_value": _count_first_if(rating.isNull()),
                "out_of_range": _count_first_if(rating.isNotNull() & ~rating_in_range(rating)),
                "unknown_movie": _count_first_if(rating_in_range(rating) & F.col("__known").isNull()),
            },
        )
    )

    t = raw["tags"].groupBy("userId", "movieId", "tag", "timestamp").agg(F.count(F.lit(1)).alias("__copies"))
    t = _known(t, movie_ids, "movieId", "__known")
    tag = F.col("tag")
    has_text = F.length(strip(tag)) > 0
    parts.append(
        _stack(
            "tags",
            t,
            {
                "duplicate_row": F.sum(F.col("__copies") - 1),
                "missing_value": _count_first_if(tag.isNull()),
                "empty_text": _count_first_if(tag.isNotNull() & ~has_text),
                "unknown_movie": _count_first_if(tag.isNotNull() & has_text & F.col("__known").isNull()),
            },
        )
    )

    # Rows without a numeric movie id form one key group; its first row is
    # then removed as a missing value.
    lk = raw["links"].groupBy("movieId").agg(F.count(F.lit(1)).alias("__copies"))
    lk = _known(lk, movie_ids, "movieId", "__known")
    parts.append(
        _stack(
            "links",
            lk,
            {
                "duplicate_key": F.sum(F.col("__copies") - 1),
                "missing_value": _count_first_if(F.col("movieId").isNull()),
                "unknown_movie": _count_first_if(F.col("movieId").isNotNull() & F.col("__known").isNull()),
            },
        )
    )

    gt = raw["genome_tags"].groupBy("tagId").agg(F.count(F.lit(1)).alias("__copies"))
    parts.append(_stack("genome_tags", gt, {"duplicate_key": F.sum(F.col("__copies") - 1)}))

    s = raw["genome_scores"].groupBy("movieId", "tagId", "relevance").agg(F.count(F.lit(1)).alias("__copies"))
    s = _known(_known(s, movie_ids, "movieId", "__known"), tag_ids, "tagId", "__tag_known")
    ok = relevance_in_range(F.col("relevance")) & F.col("relevance").isNotNull()
    parts.append(
        _stack(
            "genome_scores",
            s,
            {
                "duplicate_row": F.sum(F.col("__copies") - 1),
                "out_of_range": _count_first_if(~ok),
                "unknown_movie": _count_first_if(ok & F.col("__known").isNull()),
                "unknown_tag": _count_first_if(ok & F.col("__known").isNotNull() & F.col("__tag_known").isNull()),
            },
        )
    )

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
