"""The eight clean tables against their DuckDB statements, on the regular and the odd data."""

from __future__ import annotations

import pytest

from reelstat.operators.cleaning import CleanTables, deal_out, drop_counts
from reelstat.duckdb_sql import clean_table_sql
from reelstat.sources import read_raw_sources
from tests.helpers import assert_same

TABLES = ["movies", "genres", "movie_genres", "links", "genome_tags", "genome_scores", "ratings"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, spark):
    from tests.conftest import data_root

    base = str(data_root() / request.param)
    return base, CleanTables(read_raw_sources(spark, base))


@pytest.mark.parametrize("table", TABLES)
def test_clean_table_matches_sql(dataset, table):
    base, tables = dataset
    assert_same(tables.table(table), base, clean_table_sql(table))


def test_clean_tags_match_sql_without_row_ids(dataset):
    base, tables = dataset
    tags = tables.tags
    sql = clean_table_sql("tags").replace("SELECT * FROM tags", "SELECT userId, movieId, tag, tag_date FROM tags")
    assert_same(tags.drop("tagId"), base, sql)
    ids = sorted(r[0] for r in tags.select("tagId").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_drop_counts_reconcile_with_clean_counts(dataset, spark):
    base, tables = dataset
    raw = tables.raw
    counts = {(r.source, r.reason): r.rows for r in drop_counts(raw).collect()}
    assert len(counts) == 17
    for source, clean in [
        ("movies", "movies"),
        ("ratings", "ratings"),
        ("tags", "tags"),
        ("links", "links"),
        ("genome_tags", "genome_tags"),
        ("genome_scores", "genome_scores"),
    ]:
        removed = sum(v for (s, _), v in counts.items() if s == source)
        assert raw[source].count() - removed == tables.table(clean).count(), source


def test_more_ratings_are_dealt_out_in_more_parts(spark, tmp_path):
    folder = str(tmp_path / "some ratings")
    spark.range(20_000).selectExpr("id AS userId", "id % 500 AS movieId").repartition(2).write.parquet(folder)
    ratings = spark.read.parquet(folder)
    size = sum(f.stat().st_size for f in (tmp_path / "some ratings").glob("*.parquet"))
    cores = spark.sparkContext.defaultParallelism
    for parts in (2 * cores, 6 * cores):
        dealt = deal_out(ratings, "movieId", bytes_per_part=-(-size // parts))
        assert parts - 1 <= dealt.rdd.getNumPartitions() <= parts
        assert sorted(dealt.collect()) == sorted(ratings.collect())
