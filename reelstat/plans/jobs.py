"""Runnable jobs: each takes a session and the folder holding the raw sources.

These are the entry points a scheduler or a notebook calls. Each opens the six
raw sources under ``base_dir`` (parquet tables ``raw_<source>.parquet`` or
headed CSV files ``<source>.csv``),
builds the clean tables lazily and returns the job's result as a DataFrame;
nothing runs until the caller triggers an action.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import cleaning, quality, sampling
from reelstat.operators.cleaning import CleanTables
from reelstat.plans import approx, audiences, catalogue, pipeline, profiles, recommender, reports, sessions, stored
from reelstat.plans.report_records import read_records, record_reports
from reelstat.session import fresh_dir
from reelstat.sinks import publish
from reelstat.sources import read_raw_sources
from reelstat.sources.raw import read_raw_rows, require_integers

# Reference instant of the monthly volume report when run as a job, so that
# repeated runs agree; the report itself defaults to the current time.
MONTHLY_AS_OF = dt.datetime(2021, 1, 1)


def open_tables(spark: SparkSession, base_dir: str) -> CleanTables:
    """Lazily cleaned tables of the raw dataset under ``base_dir``."""
    return CleanTables(read_raw_sources(spark, base_dir))


# ------------------------------------------------------------ clean tables


def clean_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return open_tables(spark, base_dir).movies


def clean_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    return open_tables(spark, base_dir).genres


def clean_movie_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    return open_tables(spark, base_dir).movie_genres


def clean_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return open_tables(spark, base_dir).ratings


def clean_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return open_tables(spark, base_dir).tags


def clean_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return open_tables(spark, base_dir).links


def clean_genome_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return open_tables(spark, base_dir).genome_tags


def clean_genome_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return open_tables(spark, base_dir).genome_scores


def cleaning_drop_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.drop_counts(read_raw_sources(spark, base_dir))


# ------------------------------------------------------------ catalogue reports


def top_rated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_rated_movies(open_tables(spark, base_dir))


def most_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.most_active_users(open_tables(spark, base_dir))


def yearly_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.yearly_rating_trend(open_tables(spark, base_dir))


def genre_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.genre_popularity(open_tables(spark, base_dir))


def genre_rating_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.genre_rating_rank(open_tables(spark, base_dir))


def most_rated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.most_rated_movies(open_tables(spark, base_dir))


def rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rating_distribution(open_tables(spark, base_dir))


def monthly_rating_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_rating_volume(open_tables(spark, base_dir), as_of=MONTHLY_AS_OF)


def top_movie_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_movie_tags(open_tables(spark, base_dir))


def unrated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.unrated_movies(open_tables(spark, base_dir))


def rolling_movie_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rolling_movie_rating(open_tables(spark, base_dir))


def genre_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.genre_pairs(open_tables(spark, base_dir))


def top_genome_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_genome_tags(open_tables(spark, base_dir))


def decade_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.decade_ratings(open_tables(spark, base_dir))


def user_genre_breadth(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.user_genre_breadth(open_tables(spark, base_dir))


def external_id_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.external_id_coverage(open_tables(spark, base_dir))


def weekday_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.weekday_ratings(open_tables(spark, base_dir))


def controversial_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.controversial_movies(open_tables(spark, base_dir))


def genre_rating_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.genre_rating_quartiles(open_tables(spark, base_dir))


def best_movie_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.best_movie_per_genre(open_tables(spark, base_dir))


def user_rating_bias(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.user_rating_bias(open_tables(spark, base_dir))


def release_year_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.release_year_ratings(open_tables(spark, base_dir))


def movie_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.movie_stats(open_tables(spark, base_dir))


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.table_row_counts(open_tables(spark, base_dir))


def most_rated_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.most_rated_titles(open_tables(spark, base_dir))


def top_rated_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_rated_titles(open_tables(spark, base_dir))


def genre_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.genre_summary(open_tables(spark, base_dir))


def yearly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.yearly_summary(open_tables(spark, base_dir))


# ------------------------------------------------------------ wide reports and ranked lists


def genre_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.genre_scorecard(open_tables(spark, base_dir))


def user_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.user_scorecard(open_tables(spark, base_dir))


def movie_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.movie_scorecard(open_tables(spark, base_dir))


def genre_year_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.genre_year_trend(open_tables(spark, base_dir))


def movie_top_genome_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.movie_top_genome_tags(open_tables(spark, base_dir))


def movie_top_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.movie_top_tags(open_tables(spark, base_dir))


def user_genre_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.user_genre_affinity(open_tables(spark, base_dir))


def tag_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.tag_usage(open_tables(spark, base_dir))


def genome_tag_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.genome_tag_coverage(open_tables(spark, base_dir))


def rater_type_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.rater_type_summary(open_tables(spark, base_dir))


def genre_pairs_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.genre_pairs_by_year(open_tables(spark, base_dir))


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.user_retention(open_tables(spark, base_dir))


def rating_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions.rating_sessions(open_tables(spark, base_dir))


def dense_row_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """(line_no, ratingId): the clean ratings numbered without gaps in file order."""
    return cleaning.rating_ids(open_tables(spark, base_dir).rating_events)


# ------------------------------------------------------------ relations and recommendations


def duplicate_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalogue.duplicate_movies(open_tables(spark, base_dir))


def similar_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalogue.similar_movies(open_tables(spark, base_dir))


def also_liked(spark: SparkSession, base_dir: str) -> DataFrame:
    return audiences.also_liked(open_tables(spark, base_dir))


def movie_recommender(spark: SparkSession, base_dir: str, recommendations: str | None = None) -> DataFrame:
    """Write ten movies for every user to the new folder ``recommendations``; predictions of withheld ratings."""
    return recommender.movie_recommender(open_tables(spark, base_dir), recommendations or fresh_dir(spark, "recommendations"))


# ------------------------------------------------------------ reading, sampling and quality


def raw_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the six sources (failing on a missing source, column or integer) and report them."""
    raw = read_raw_sources(spark, base_dir)
    require_integers(raw)
    return quality.ingest_report(raw)


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.table_profile(read_raw_sources(spark, base_dir))


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.constraint_violations(open_tables(spark, base_dir).tables())


def exact_sample(spark: SparkSession, base_dir: str, n: int = 500_000, seed: int = 42) -> DataFrame:
    """Seeded sample of exactly min(n, rows) raw rating rows, unchanged, in file order."""
    return sampling.exact_sample(read_raw_rows(spark, base_dir, "ratings"), n, seed)


# ------------------------------------------------------------ refresh pipelines
# ``warehouse`` names the lasting folder whose current version a run replaces;
# without it a run publishes into a new folder under the shared checkpoint folder.


def full_refresh(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Clean, validate and publish all eight tables; (tbl, rows) of the new version."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    return pipeline.full_refresh(spark, read_raw_sources(spark, base_dir), warehouse)


def sampled_refresh(spark: SparkSession, base_dir: str, n: int = 500_000, seed: int = 42, warehouse: str | None = None) -> DataFrame:
    """Sample ratings and genome scores to n rows (seeded), then refresh as above."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    return pipeline.sampled_refresh(spark, read_raw_sources(spark, base_dir), warehouse, n, seed)


def published_sql(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish the tables, then count each genre's covered movies with SQL over the published version alone."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    pipeline.full_refresh(spark, read_raw_sources(spark, base_dir), warehouse)
    return stored.query(spark, warehouse)


def weekly_staged_run(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Extract, transform, load and summary reports with stage snapshots; stage row counts."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    run_dir = os.path.join(publish.tables_folder(warehouse), publish.new_run())
    counts, _ = pipeline.staged_run(spark, base_dir, run_dir, warehouse)
    return counts


def audited_refresh(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Refresh as ``full_refresh``; return an audit of every published column."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    pipeline.full_refresh(spark, read_raw_sources(spark, base_dir), warehouse)
    return publish.audit(spark, warehouse)


def weekly_report_records(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run the three summary reports and keep their records; return those of this run.

    With a ``warehouse`` the reports read its current version and their records
    join those of its earlier runs; without one they read the raw sources,
    whose ratings are cleaned once for all three.
    """
    tables = pipeline.TableSet(publish.read_published(spark, warehouse)) if warehouse else open_tables(spark, base_dir)
    try:
        tables = pipeline.with_movie_years(tables)
    except Exception:
        # Ratings that cannot be counted fail the reports one by one, and their records say why.
        pass
    history = os.path.join(warehouse or fresh_dir(spark, "warehouse"), pipeline.REPORTS)
    run = record_reports(spark, tables, history, pipeline.SUMMARY_REPORTS)
    return read_records(spark, history).where(F.col("run") == run).drop("run", "error")


def analytics_export(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish the tables, then write the twenty-two reports as CSV files; (report, file, rows)."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    pipeline.full_refresh(spark, read_raw_sources(spark, base_dir), warehouse)
    return pipeline.analytics_export(spark, warehouse, fresh_dir(spark, "export"), MONTHLY_AS_OF)


# ------------------------------------------------------------ approximate reports


def yearly_rating_trend_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.yearly_rating_trend_approx(open_tables(spark, base_dir))


def genre_popularity_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.genre_popularity_approx(open_tables(spark, base_dir))


def genre_rating_quartiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.genre_rating_quartiles_approx(open_tables(spark, base_dir))
