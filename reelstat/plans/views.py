"""Temporary views for ad hoc SQL over the clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelstat.plans import reports

MOVIE_STATS_VIEW = "vw_movie_stats"


def register_views(tables) -> list[str]:
    """Register the eight clean tables and the movie statistics view by name.

    ``tables`` is a ``CleanTables`` or the published tables; afterwards
    ``spark.sql("SELECT ... FROM ratings JOIN movies ...")`` works over them.
    Returns the registered names.
    """
    names = []
    frames: dict[str, DataFrame] = tables.tables()
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    reports.movie_stats(tables).createOrReplaceTempView(MOVIE_STATS_VIEW)
    names.append(MOVIE_STATS_VIEW)
    return names
