"""DuckDB statements of what each job computes, used to test the Spark plans.

The statements read the six raw tables under their source names (raw_movies,
raw_ratings, ...). ``operators/clean_tables.sql`` defines the eight clean
tables as common table expressions; each report's ``plans/sql/<name>.sql``
is a query over those tables and is appended to them.
"""

from __future__ import annotations

from importlib import resources

RAW_VIEWS = ("raw_movies", "raw_ratings", "raw_tags", "raw_links", "raw_genome_tags", "raw_genome_scores")


def _read(package: str, name: str) -> str:
    return resources.files(package).joinpath(name).read_text(encoding="utf-8")


def clean_tables_prefix() -> str:
    return _read("reelstat.operators", "clean_tables.sql").rstrip()


def clean_table_sql(table: str) -> str:
    """SQL returning one clean table."""
    return f"{clean_tables_prefix()}\nSELECT * FROM {table}\n"


def report_sql(name: str) -> str:
    """SQL returning one report, over the clean tables."""
    body = _read("reelstat.plans.sql", f"{name}.sql")
    return f"{clean_tables_prefix()}\n{body}"


def published_query_sql(statement: str) -> str:
    """A statement over the published tables as one over the raw tables."""
    return f"{clean_tables_prefix()}\n{statement}"


def operator_sql(name: str) -> str:
    """SQL returning one data-quality or cleaning summary, over the clean tables."""
    body = _read("reelstat.operators", f"{name}.sql")
    return f"{clean_tables_prefix()}\n{body}"


def available_reports() -> list[str]:
    files = resources.files("reelstat.plans.sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))
