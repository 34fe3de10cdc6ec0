"""Records of the scheduled summary reports, kept run by run.

Layout: ``<history>/run=<run>/report=<name>/``, Parquet files with one row per
record of the report. A failing report leaves one row with its error text.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.sinks.publish import new_run

RECORD = "position int, status string, label string, total_ratings long, avg_rating double, error string"


def _as_records(report: DataFrame) -> DataFrame:
    """A sorted report of (label, ratings, mean) as numbered records; summary reports are short, so one task numbers them."""
    rows = report.toDF("label", "total_ratings", "avg_rating").coalesce(1)
    return rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("position"),
        F.lit("ok").alias("status"),
        F.col("label").cast("string").alias("label"),
        F.col("total_ratings").cast("bigint").alias("total_ratings"),
        F.col("avg_rating").cast("double").alias("avg_rating"),
        F.lit(None).cast("string").alias("error"),
    )


def record_reports(spark: SparkSession, tables, history: str, reports: list[Callable[..., DataFrame]]) -> str:
    """Run the reports over ``tables``, save their records as a new run, and return the run's name.

    A report without records leaves one row with status ``ok`` and position 0,
    a failing one a row with status ``failed``, position 0 and its error; the
    other reports still run.
    """
    run = new_run()
    for report in reports:
        folder = os.path.join(history, f"run={run}", f"report={report.__name__}")
        outcome = None
        try:
            _as_records(report(tables)).write.parquet(folder)
            if spark.read.schema(RECORD).parquet(folder).isEmpty():
                outcome = ("ok", None)
        except Exception as error:
            outcome = ("failed", f"{type(error).__name__}: {error}")
        if outcome:
            status, text = outcome
            spark.createDataFrame([(0, status, None, None, None, text)], RECORD).write.mode("append").parquet(folder)
    return run


def read_records(spark: SparkSession, history: str) -> DataFrame:
    """Records of all runs: run, report and the columns of ``RECORD``."""
    rows = spark.read.schema(f"{RECORD}, run string, report string").parquet(history)
    return rows.select("run", "report", *[c.split()[0] for c in RECORD.split(", ")])
