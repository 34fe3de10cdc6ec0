"""Opens the tables of a corpus folder; carries their columns through operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a corpus folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


class Carried:
    """Columns that pass an operator under names that clash with none of its own.

    A carried column named like one of the operator's results, in any letter
    case, gives way to the result.
    """

    def __init__(self, docs: DataFrame, carry: list[str]):
        self.names = {f"carried_{k}": name for k, name in enumerate(carry)}
        self.columns = [F.col(f"`{name.replace('`', '``')}`").alias(own) for own, name in self.names.items()]
        self.schema: StructType = docs.select(*self.columns).schema

    def restored(self, done: DataFrame, *results: str) -> DataFrame:
        """``done`` with the carried columns' own names, followed by ``results``."""
        kept = [(own, name) for own, name in self.names.items() if name.lower() not in results]
        return done.select(*(F.col(own).alias(name) for own, name in kept), *results)

    def with_fields(self, *fields: tuple[str, str]) -> StructType:
        """Schema of the carried columns and further (name, type) fields."""
        schema = StructType(list(self.schema.fields))
        for name, kind in fields:
            schema.add(name, kind)
        return schema
