"""Intermediate tables in the folder that all executors share.

A saved table cuts the lineage: a lost executor costs a re-read of finished
files, not a recomputation. Every table gets a fresh folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.session import fresh_dir
from reelstat.sinks.files import delete_own


class Scratch:
    """Tables saved by one run; only folders made here are ever removed."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: dict[int, str] = {}

    def save(self, df: DataFrame, purpose: str, *superseded: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet, read it back, then remove the tables it replaces."""
        path = fresh_dir(self.spark, purpose)
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(saved)] = path
        self._keep = [*getattr(self, "_keep", []), saved]
        for old in superseded:
            delete_own(self.spark, self._paths.pop(id(old)))
        return saved
