"""Ingest report, raw profile, constraint checks and drop counts against DuckDB statements."""

from __future__ import annotations

import pytest
from reelstat.plans import jobs
from reelstat.duckdb_sql import operator_sql
from tests.conftest import data_root
from tests.helpers import assert_same


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["raw_ingest", "table_profile", "constraint_violations", "cleaning_drop_counts"])
def test_quality_job_matches_sql(spark, name, dataset):
    base = str(data_root() / dataset)
    assert_same(getattr(jobs, name)(spark, base), base, operator_sql(name))
