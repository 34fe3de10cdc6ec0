"""Exact seeded sampling: size, repeatability, layout independence and uniformity."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reelstat.operators.sampling import exact_sample
from reelstat.sources import read_raw_sources
from tests.conftest import data_root


@pytest.fixture(scope="module")
def ratings(spark):
    return read_raw_sources(spark, str(data_root() / "sf0.01"), sources=["ratings"])["ratings"]


@pytest.mark.parametrize("n", [0, 1, 777, 50_000])
def test_exact_size_and_file_order(ratings, n):
    got = [r.line_no for r in exact_sample(ratings, n, 42).select("line_no").collect()]
    assert len(got) == n == len(set(got))
    assert got == sorted(got)


def test_all_rows_when_n_reaches_the_row_count(ratings):
    total = ratings.count()
    assert exact_sample(ratings, total, 42).count() == total
    assert exact_sample(ratings, total + 5, 42).count() == total


def test_rows_are_unchanged(ratings):
    sample = exact_sample(ratings, 2_000, 42)
    assert sample.exceptAll(ratings).count() == 0


def test_same_rows_on_any_layout_and_another_seed_differs(ratings):
    a = [r.line_no for r in exact_sample(ratings, 3_000, 42).collect()]
    b = [r.line_no for r in exact_sample(ratings.repartition(17), 3_000, 42).collect()]
    c = [r.line_no for r in exact_sample(ratings, 3_000, 43).collect()]
    assert a == b
    assert a != c


def test_inclusion_share_is_uniform(ratings):
    n, total = 30_000, ratings.count()
    p = n / total
    sample = exact_sample(ratings, n, 42)
    for frame_filter in [F.col("line_no") < total // 2, F.col("movieId") == 1, F.col("rating") == 4.0]:
        k = ratings.where(frame_filter).count()
        if k < 10_000:
            continue
        got = sample.where(frame_filter).count()
        se = math.sqrt(k * p * (1 - p))
        assert abs(got - k * p) <= 5 * se


def test_rows_without_identity_column_use_copy_numbers(spark):
    df = spark.createDataFrame([(1, 2, 0.5)] * 5 + [(1, 3, None)] * 3 + [(2, 2, 0.1)], "movieId bigint, tagId bigint, relevance double")
    got = exact_sample(df, 4, 42)
    assert got.count() == 4
    assert exact_sample(df, 100, 42).count() == 9


def test_selection_matches_a_brute_force_sort(spark):
    small = read_raw_sources(spark, str(data_root() / "sf0.001"), sources=["ratings"])["ratings"]
    keys = small.select("line_no", F.xxhash64(F.lit(42), F.col("line_no")).alias("k")).collect()
    for n in (1, 100, 5_000):
        expected = sorted(r.line_no for r in sorted(keys, key=lambda r: (r.k, r.line_no))[:n])
        got = [r.line_no for r in exact_sample(small, n, 42).collect()]
        assert got == expected
