"""Declared layouts of the six raw sources and the eight clean tables.

Constraints are data here so that the validation job (``operators.quality``)
and the publishing job read them from one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Raw sources: name -> ordered (column, declared type). ``line_no`` is the
# row's position in its source file where the source has one.
RAW_SOURCES: dict[str, list[tuple[str, str]]] = {
    "movies": [("movieId", "bigint"), ("title", "string"), ("genres", "string"), ("line_no", "bigint")],
    "ratings": [
        ("userId", "bigint"),
        ("movieId", "bigint"),
        ("rating", "double"),
        ("timestamp", "bigint"),
        ("line_no", "bigint"),
    ],
    "tags": [("userId", "bigint"), ("movieId", "bigint"), ("tag", "string"), ("timestamp", "bigint")],
    "links": [("movieId", "string"), ("imdbId", "string"), ("tmdbId", "string"), ("line_no", "bigint")],
    "genome_tags": [("tagId", "bigint"), ("tag", "string"), ("line_no", "bigint")],
    "genome_scores": [("movieId", "bigint"), ("tagId", "bigint"), ("relevance", "double")],
}

# Columns read as text and then parsed leniently to a number (bad text -> null).
LENIENT_NUMERIC = {"links": ["movieId"]}

# Position column: not data, ignored by profiles and null counts.
ORDER_COLUMN = "line_no"

# Names of the raw sources as parquet tables and as CSV files.
RAW_TABLE_NAMES = {name: f"raw_{name}" for name in RAW_SOURCES}
RAW_CSV_NAMES = {
    "movies": "movies.csv",
    "ratings": "ratings.csv",
    "tags": "tags.csv",
    "links": "links.csv",
    "genome_tags": "genome-tags.csv",
    "genome_scores": "genome-scores.csv",
}

# Clean tables, in publishing order (parents before children).
CLEAN_TABLES: dict[str, list[tuple[str, str]]] = {
    "movies": [("movieId", "bigint"), ("title", "string"), ("release_year", "smallint")],
    "genres": [("genreId", "smallint"), ("genreName", "string")],
    "movie_genres": [("movieId", "bigint"), ("genreId", "smallint")],
    "links": [("movieId", "bigint"), ("imdbId", "string"), ("tmdbId", "string")],
    "genome_tags": [("tagId", "bigint"), ("tag", "string")],
    "genome_scores": [("movieId", "bigint"), ("tagId", "bigint"), ("relevance", "decimal(10,8)")],
    "ratings": [
        ("ratingId", "bigint"),
        ("userId", "bigint"),
        ("movieId", "bigint"),
        ("rating", "decimal(3,1)"),
        ("rating_date", "timestamp_ntz"),
    ],
    "tags": [
        ("tagId", "bigint"),
        ("userId", "bigint"),
        ("movieId", "bigint"),
        ("tag", "string"),
        ("tag_date", "timestamp_ntz"),
    ],
}

# Genre vocabulary: the nineteen catalogue genres plus the placeholder used
# for movies listed without genres. Matching is exact and case-sensitive.
NO_GENRES = "(no genres listed)"
GENRE_VOCABULARY = (
    "Action",
    "Adventure",
    "Animation",
    "Children",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
    "IMAX",
    NO_GENRES,
)


@dataclass(frozen=True)
class Constraints:
    """Integrity rules of the clean tables."""

    primary_keys: dict[str, list[str]] = field(
        default_factory=lambda: {
            "movies": ["movieId"],
            "genres": ["genreId"],
            "movie_genres": ["movieId", "genreId"],
            "links": ["movieId"],
            "genome_tags": ["tagId"],
            "genome_scores": ["movieId", "tagId"],
            "ratings": ["ratingId"],
            "tags": ["tagId"],
        }
    )
    unique: dict[str, list[str]] = field(default_factory=lambda: {"genres": ["genreName"]})
    # (child table, column) -> (parent table, column)
    foreign_keys: list[tuple[str, str, str, str]] = field(
        default_factory=lambda: [
            ("movie_genres", "movieId", "movies", "movieId"),
            ("movie_genres", "genreId", "genres", "genreId"),
            ("links", "movieId", "movies", "movieId"),
            ("genome_scores", "movieId", "movies", "movieId"),
            ("genome_scores", "tagId", "genome_tags", "tagId"),
            ("ratings", "movieId", "movies", "movieId"),
            ("tags", "movieId", "movies", "movieId"),
        ]
    )
    ranges: list[tuple[str, str, str, str, str]] = field(
        default_factory=lambda: [
            ("ratings", "rating", "range_rating", "0.5", "5.0"),
            ("genome_scores", "relevance", "range_relevance", "0", "1"),
        ]
    )
    nullable: frozenset = frozenset({"release_year", "imdbId", "tmdbId"})
    # column -> maximum width in characters
    widths: dict[str, int] = field(
        default_factory=lambda: {"title": 500, "tag": 500, "genreName": 100, "imdbId": 20, "tmdbId": 20}
    )


CONSTRAINTS = Constraints()
