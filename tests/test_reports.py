"""Every catalogue report against its DuckDB statement, on the regular and the odd data."""

from __future__ import annotations

import pytest

from reelstat.plans import jobs
from reelstat.duckdb_sql import available_reports, report_sql
from tests.conftest import data_root
from tests.helpers import assert_same

REPORTS = available_reports()
# Reports whose rows come in no particular order.
UNORDERED = {
    "movie_stats",
    "table_row_counts",
    "genre_scorecard",
    "user_scorecard",
    "movie_scorecard",
    "movie_top_genome_tags",
    "movie_top_tags",
    "user_genre_affinity",
    "tag_usage",
    "genome_tag_coverage",
    "rater_type_summary",
    "rating_sessions",
    "also_liked",
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, name, dataset):
    base = str(data_root() / dataset)
    df = getattr(jobs, name)(spark, base)
    assert_same(df, base, report_sql(name), ordered=name not in UNORDERED)
