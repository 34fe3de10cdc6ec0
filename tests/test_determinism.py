"""Results do not depend on the session time zone or the number of shuffle partitions."""

from __future__ import annotations

import pytest

from reelstat.duckdb_sql import report_sql
from reelstat.plans import jobs
from tests.conftest import data_root
from tests.helpers import assert_same

ZONED = ["weekday_ratings", "monthly_rating_volume", "most_active_users", "yearly_rating_trend", "rolling_movie_rating"]


@pytest.mark.parametrize("name", ZONED)
def test_same_result_in_another_session_zone(spark, name):
    base = str(data_root() / "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert_same(getattr(jobs, name)(spark, base), base, report_sql(name), ordered=True)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("partitions", ["3", "17"])
@pytest.mark.parametrize("name", ["clean_ratings", "genre_rating_rank", "best_movie_per_genre", "genre_pairs"])
def test_same_result_with_other_shuffle_partition_counts(spark, name, partitions):
    from reelstat.duckdb_sql import clean_table_sql

    base = str(data_root() / "sf0.01")
    sql = clean_table_sql("ratings") if name == "clean_ratings" else report_sql(name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert_same(getattr(jobs, name)(spark, base), base, sql)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
