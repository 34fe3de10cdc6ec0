"""Reports and SQL over published tables, without the raw sources.

Every call opens one version and stays with it, whatever is published meanwhile.
"""

from __future__ import annotations

import inspect
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from reelstat.plans import approx, audiences, catalogue, profiles, reports, sessions
from reelstat.plans.pipeline import TableSet
from reelstat.plans.views import register_views
from reelstat.sinks.publish import read_published

GENRE_COVERAGE = resources.files("reelstat.plans").joinpath("genre_coverage.sql").read_text(encoding="utf-8")


def report_names() -> list[str]:
    """Every report that needs nothing but the clean tables."""
    return sorted(_reports())


def _reports() -> dict:
    return {
        name: fn
        for module in (reports, profiles, approx, catalogue, sessions, audiences)
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and next(iter(inspect.signature(fn).parameters), None) == "t"
    }


def open_version(spark: SparkSession, warehouse: str, version: int | None = None) -> TableSet:
    """The tables of the current (or a given) version; an error if there is none."""
    return TableSet(read_published(spark, warehouse, version))


def report(spark: SparkSession, warehouse: str, name: str, version: int | None = None, **options) -> DataFrame:
    """A report over a published version; ``options`` are the report's own parameters."""
    return _reports()[name](open_version(spark, warehouse, version), **options)


def query(spark: SparkSession, warehouse: str, statement: str = GENRE_COVERAGE, version: int | None = None) -> DataFrame:
    """The result of a SQL statement over a published version.

    The statement can name the eight tables and ``vw_movie_stats``. They are
    views of a session of their own, so they hide no view of the caller. The
    default statement counts each genre's movies, and those of them with
    ratings, tags, tag scores and an IMDb id.
    """
    session = spark.newSession()
    register_views(open_version(session, warehouse, version))
    return session.sql(statement)
