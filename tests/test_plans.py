"""Plan shape of every report: no Python UDFs, no cartesian products, bounded top-k windows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstat.operators.cleaning import CleanTables
from reelstat.plans import approx, profiles, reports
from reelstat.plans.base import genre_pairs_frame
from reelstat.sources import read_raw_sources
from tests.conftest import data_root

REPORTS = [
    *reports.CATALOGUE,
    reports.movie_stats,
    reports.table_row_counts,
    reports.most_rated_titles,
    reports.top_rated_titles,
    reports.genre_summary,
    reports.yearly_summary,
    profiles.genre_scorecard,
    profiles.user_scorecard,
    profiles.movie_scorecard,
    profiles.genre_year_trend,
    profiles.movie_top_genome_tags,
    profiles.movie_top_tags,
    profiles.user_genre_affinity,
    profiles.tag_usage,
    profiles.genome_tag_coverage,
    profiles.rater_type_summary,
    approx.yearly_rating_trend_approx,
    approx.genre_popularity_approx,
    approx.genre_rating_quartiles_approx,
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


@pytest.fixture(scope="module")
def tables(spark):
    return CleanTables(read_raw_sources(spark, str(data_root() / "sf0.001")))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", REPORTS, ids=lambda f: f.__name__)
def test_plan_has_no_forbidden_operators(tables, fn):
    plan = _plan(fn(tables))
    for op in FORBIDDEN:
        assert op not in plan, f"{fn.__name__}: {op}"


@pytest.mark.parametrize("fn", [profiles.movie_top_tags, profiles.movie_top_genome_tags], ids=lambda f: f.__name__)
def test_per_movie_top_k_is_limited_before_the_shuffle(tables, fn):
    text = fn(tables)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_ratings_are_read_with_pruned_columns(tables):
    text = reports.rating_distribution(tables)._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<userId:bigint,movieId:bigint,rating:double,timestamp:bigint,line_no:bigint>" in text
    text = reports.external_id_coverage(tables)._jdf.queryExecution().sparkPlan().toString()
    assert "raw_ratings" not in text


def test_monthly_window_reaches_the_parquet_scan(tables):
    import datetime as dt

    df = reports.monthly_rating_volume(tables, as_of=dt.datetime(2021, 1, 1))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp,1451606400)" in text


def test_ratings_of_a_hot_movie_are_joined_to_genres_by_several_tasks(tables, spark):
    hot = tables.rating_candidates.groupBy("movieId").count().orderBy("count", ascending=False).first()[0]
    pairs = lambda **salts: genre_pairs_frame(tables.rating_candidates, tables.movie_genres, **salts)
    expected = pairs().groupBy("movieId", "genreId").count().collect()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        of_hot = lambda df: df.where(F.col("movieId") == hot).select(F.spark_partition_id()).distinct().count()
        assert of_hot(pairs(salts=1)) == 1
        assert of_hot(pairs()) > 1
        assert sorted(pairs().groupBy("movieId", "genreId").count().collect()) == sorted(expected)
    finally:
        for name in settings:
            spark.conf.unset(name)


def _shuffles(df, spark) -> int:
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return df.select("*")._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_ratings_are_shuffled_once_to_drop_repeats_and_unknown_movies(tables, spark):
    plan = _plan(tables.rating_events)
    assert _shuffles(tables.rating_events, spark) == 2  # the ratings and the movie ids
    # Rows are shuffled before they are grouped, so no task groups a whole file split.
    assert plan.index("partial_min_by") < plan.index("REPARTITION_BY_COL")
