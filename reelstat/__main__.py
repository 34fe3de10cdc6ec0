"""Command line: run one job, report or SQL statement.

    python -m reelstat <job> <base_dir> [--warehouse FOLDER]
    python -m reelstat <report> --warehouse FOLDER [--version N]
    python -m reelstat sql "SELECT ..." --warehouse FOLDER [--version N]

``<job>`` is any function of ``reelstat.plans.jobs`` (for example
``top_rated_movies`` or ``full_refresh``) and reads the raw sources in
``<base_dir>``. Without ``<base_dir>`` a report reads the tables published in
the warehouse, as SQL does. The first rows are printed; with ``--out FOLDER``
the result is written there, as ``--format parquet`` or ``csv``.
"""

from __future__ import annotations

import argparse
import inspect

from reelstat.plans import jobs, stored
from reelstat.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
        and fn.__annotations__.get("return") == "DataFrame"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reelstat", description="Run a reelstat job.")
    parser.add_argument("job", choices=sorted({*job_names(), *stored.report_names(), "sql"}))
    parser.add_argument("base_dir", nargs="?", help="folder holding raw_<source>.parquet or <source>.csv; for sql the statement")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--warehouse", help="lasting folder of published versions, which a refresh adds to and reports read")
    parser.add_argument("--version", type=int, help="published version to read, by default the current one")
    args = parser.parse_args(argv)
    published = args.job == "sql" or not args.base_dir
    if published and not (args.warehouse and (args.job == "sql" or args.job in stored.report_names())):
        parser.error(f"{args.job} needs " + ("a warehouse" if args.job in ("sql", *stored.report_names()) else "a base_dir"))
    if not published and args.job not in job_names():
        parser.error(f"{args.job} reads published tables only")

    spark = build_session(args.master)
    if args.job == "sql":
        result = stored.query(spark, args.warehouse, args.base_dir or stored.GENRE_COVERAGE, args.version)
    elif published:
        options = {"as_of": jobs.MONTHLY_AS_OF} if args.job == "monthly_rating_volume" else {}
        result = stored.report(spark, args.warehouse, args.job, args.version, **options)
    else:
        result = getattr(jobs, args.job)(spark, args.base_dir, **({"warehouse": args.warehouse} if args.warehouse else {}))
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).option("escape", '"').csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
