"""The command line lists the jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from reelstat.__main__ import job_names, main
from tests.conftest import data_root


def test_job_names_are_the_runnable_jobs():
    names = job_names()
    assert "top_rated_movies" in names and "full_refresh" in names
    assert "open_tables" not in names


def test_writes_a_report(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="reelstat-cli-"), "report")
    main(["most_rated_movies", str(data_root() / "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 10
