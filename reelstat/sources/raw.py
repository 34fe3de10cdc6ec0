"""Readers for the six raw sources of the ratings catalogue.

Sources are bound by column name and cast to their declared types. Text fields
equal to a missing-value word become null, numeric NaN becomes null, the links
file's movie id is parsed leniently, and every other integer column must be
present and integral or the job fails. Readers are lazy: nothing is scanned
until an action runs, and Catalyst prunes unused columns down to the scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.functions.text import MISSING_VALUE_WORDS, null_if_missing
from reelstat.schemas import LENIENT_NUMERIC, ORDER_COLUMN, RAW_CSV_NAMES, RAW_SOURCES, RAW_TABLE_NAMES


class MissingSourceError(FileNotFoundError):
    """A raw source file or one of its declared columns is missing."""


def _integral(col: Column, name: str, source: str) -> Column:
    """Cast to BIGINT, failing the job on a null or non-integral value."""
    as_double = col.try_cast("double")
    bad = col.isNull() | as_double.isNull() | (as_double != F.floor(as_double))
    return F.when(bad, F.raise_error(F.lit(f"{source}.{name}: missing or non-integral value"))).otherwise(
        col.cast("decimal(38,0)").cast("bigint")
    )


DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def lenient_number(col: Column) -> Column:
    """Parse decimal text as a number, null when it is not one; ``'845.0'`` equals 845.

    A fraction is kept, so that ``'845.5'`` matches no whole id.
    """
    return F.when(col.rlike(DECIMAL_NUMBER), col.try_cast("double"))


def normalise_source(
    df: DataFrame, source: str, missing_words: Iterable[str] = MISSING_VALUE_WORDS
) -> DataFrame:
    """Bind a raw frame to its declared layout and apply the missing-value rules."""
    declared = RAW_SOURCES[source]
    present = {c.lower(): c for c in df.columns}
    words = tuple(missing_words)
    out = []
    for name, dtype in declared:
        actual = present.get(name.lower())
        if actual is None:
            raise MissingSourceError(f"source {source!r} lacks column {name!r}")
        col = F.col(f"`{actual}`")
        src_type = df.schema[actual].dataType
        if dtype == "string":
            col = null_if_missing(col.cast("string"), words)
            if name in LENIENT_NUMERIC.get(source, []):
                col = lenient_number(col)
        elif dtype == "double":
            if isinstance(src_type, T.StringType):
                col = null_if_missing(col, words).try_cast("double")
            col = col.cast("double")
            col = F.when(~F.isnan(col), col)
        elif dtype == "bigint":
            if isinstance(src_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
                # Integral already; missing values are found by ``require_integers``
                # so that filters on these columns still reach the scan.
                col = col.cast("bigint")
            else:
                col = _integral(col, name, source)
        else:
            col = col.cast(dtype)
        out.append(col.alias(name))
    return df.select(*out)


def integer_columns(source: str) -> list[str]:
    """Declared integer columns of a source that must always be present."""
    lenient = set(LENIENT_NUMERIC.get(source, []))
    return [name for name, dtype in RAW_SOURCES[source] if dtype == "bigint" and name not in lenient]


def require_integers(raw: dict[str, DataFrame]) -> None:
    """Fail when a declared integer column of any source holds a missing value.

    One aggregate per source over its integer columns only (column pruning
    keeps the scans narrow).
    """
    problems = []
    for source, df in raw.items():
        cols = integer_columns(source)
        if not cols:
            continue
        row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
        problems += [f"{source}.{c}: {row[c]} missing" for c in cols if row[c]]
    if problems:
        raise ValueError("integer columns must be present and integral: " + "; ".join(problems))


def read_raw_parquet(spark: SparkSession, base_dir: str, source: str) -> DataFrame:
    """Read one raw source stored as the parquet table ``raw_<source>.parquet``."""
    path = os.path.join(base_dir, f"{RAW_TABLE_NAMES[source]}.parquet")
    if not _exists(spark, path):
        raise MissingSourceError(f"raw source {source!r} not found at {path}")
    return spark.read.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def read_raw_csv(spark: SparkSession, base_dir: str, source: str, multiline: bool | None = None) -> DataFrame:
    """Read one raw source from its headed CSV file (RFC 4180 quoting).

    Every field is read as text and bound by header name; types are applied by
    ``normalise_source``. Text fields may hold quoted newlines, so their files are
    read with ``multiLine`` (one task per file); numeric files stay splittable.
    The file order is kept in ``line_no`` (see ``operators.row_ids``).
    """
    from reelstat.operators.row_ids import file_order_ids

    path = os.path.join(base_dir, RAW_CSV_NAMES[source])
    if not _exists(spark, path):
        raise MissingSourceError(f"raw source {source!r} not found at {path}")
    if multiline is None:
        multiline = source in ("movies", "links", "tags", "genome_tags")
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
    )
    df = reader.csv(path)
    if ORDER_COLUMN in dict(RAW_SOURCES[source]) and ORDER_COLUMN not in df.columns:
        df = file_order_ids(df, ORDER_COLUMN)
    return df


def read_raw(spark: SparkSession, base_dir: str, source: str, fmt: str | None = None, multiline: bool | None = None) -> DataFrame:
    """Read one raw source as ``fmt`` (parquet or csv); by default its parquet table if there is one, else its CSV file."""
    if fmt is None:
        has_csv = _exists(spark, os.path.join(base_dir, RAW_CSV_NAMES[source]))
        has_table = _exists(spark, os.path.join(base_dir, f"{RAW_TABLE_NAMES[source]}.parquet"))
        fmt = "csv" if has_csv and not has_table else "parquet"
    if fmt == "csv":
        return read_raw_csv(spark, base_dir, source, multiline)
    return read_raw_parquet(spark, base_dir, source)


def read_raw_rows(spark: SparkSession, base_dir: str, source: str) -> DataFrame:
    """One raw source bound by column name, values exactly as stored.

    Unlike ``read_raw_sources`` no missing-value rule is applied; this is the
    form to hand back when raw rows must be returned unchanged.
    """
    df = read_raw(spark, base_dir, source)
    present = {c.lower(): c for c in df.columns}
    cols = []
    for name, dtype in RAW_SOURCES[source]:
        if name.lower() not in present:
            raise MissingSourceError(f"source {source!r} lacks column {name!r}")
        cols.append(F.col(f"`{present[name.lower()]}`").cast(dtype).alias(name))
    return df.select(*cols)


def read_raw_sources(
    spark: SparkSession,
    base_dir: str,
    fmt: str | None = None,
    missing_words: Iterable[str] = MISSING_VALUE_WORDS,
    sources: Iterable[str] | None = None,
    multiline: bool | None = None,
) -> dict[str, DataFrame]:
    """Open the raw dataset: a name -> DataFrame map over the six sources.

    Fails when a source or a declared column is missing. ``fmt`` and
    ``multiline`` are those of ``read_raw`` and ``read_raw_csv``;
    ``multiline=False`` splits large text files whose fields hold no newlines.
    """
    names = list(sources) if sources is not None else list(RAW_SOURCES)
    return {
        name: normalise_source(read_raw(spark, base_dir, name, fmt, multiline), name, missing_words) for name in names
    }
