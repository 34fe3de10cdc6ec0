"""Reports and SQL over published tables give what the raw sources give."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from reelstat.__main__ import main
from reelstat.duckdb_sql import published_query_sql
from reelstat.plans import jobs, reports, stored
from tests.helpers import assert_same, normalise


@pytest.fixture(scope="module")
def warehouse(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="reelstat-stored-")
    jobs.full_refresh(spark, sf0001, warehouse=folder)
    return folder


@pytest.mark.parametrize("name", [fn.__name__ for fn in reports.CATALOGUE])
def test_reports_equal_those_from_raw_data(spark, sf0001, warehouse, name):
    options = {"as_of": jobs.MONTHLY_AS_OF} if name == "monthly_rating_volume" else {}
    got, expected = stored.report(spark, warehouse, name, **options), getattr(jobs, name)(spark, sf0001)
    assert "raw_" not in " ".join(got.inputFiles())
    assert got.columns == expected.columns
    assert normalise(map(tuple, got.collect())) == normalise(map(tuple, expected.collect()))


def test_genre_coverage_equals_sql_over_raw_tables(spark, sf0001, warehouse):
    assert_same(stored.query(spark, warehouse), sf0001, published_query_sql(stored.GENRE_COVERAGE))


def test_command_line_reads_published_tables(spark, warehouse):
    out = tempfile.mkdtemp(prefix="reelstat-cli-")
    main(["sql", "SELECT genreName FROM genres ORDER BY genreId", "--warehouse", warehouse, "--version", "1", "--out", os.path.join(out, "a")])
    main(["most_rated_movies", "--warehouse", warehouse, "--version", "1", "--out", os.path.join(out, "b")])
    assert spark.read.parquet(os.path.join(out, "a")).count() > 1
    assert spark.read.parquet(os.path.join(out, "b")).count() == 10
    with pytest.raises(FileNotFoundError, match="no published version"):
        main(["sql", "SELECT 1", "--warehouse", os.path.join(out, "none")])
    for wrong in (["sql", "SELECT 1"], ["full_refresh", "--warehouse", warehouse], ["most_rated_movies"]):
        with pytest.raises(SystemExit):
            main(wrong)
