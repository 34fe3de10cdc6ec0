"""Publishing, refresh reruns, validation failures, staged runs, resume and export."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from reelstat.sinks import files
from tests.conftest import data_root


@pytest.fixture(scope="module")
def base():
    return str(data_root() / "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="reelstat-test-")


def _table_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_report_records_are_kept_run_by_run(spark, scratch):
    from reelstat.plans.report_records import read_records, record_reports

    def broken(tables):
        raise ValueError("no such column")

    def empty(tables):
        return spark.createDataFrame([], "yr int, total long, avg_r double")

    def fine(tables):
        return spark.createDataFrame([("b", 1, 3.5), (None, 2, 4.0)], "title string, n long, m double").orderBy(F.desc("n"))

    runs = [record_reports(spark, None, scratch, [broken, empty, fine]) for _ in range(2)]
    got = {tuple(r) for r in read_records(spark, scratch).collect()}
    assert got == {
        row
        for run in runs
        for row in [
            (run, "broken", 0, "failed", None, None, None, "ValueError: no such column"),
            (run, "empty", 0, "ok", None, None, None, None),
            (run, "fine", 1, "ok", None, 2, 4.0, None),
            (run, "fine", 2, "ok", "b", 1, 3.5, None),
        ]
    }
