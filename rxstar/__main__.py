"""Run one named job over the tables at a location and store its answer as Parquet.

    python -m rxstar sales_by_period /data/pharma /data/answers/sales_by_period
    python -m rxstar --list

Job names are the functions of the `rxstar.plans` modules; each takes (spark, location).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from rxstar.plans import analytics, changes, ingestion, insights, predictions, refresh, reporting, streams, studies, upkeep, views
from rxstar.plans.current import current_tables

READING = [analytics, views, insights]
MODULES = [*READING, ingestion, upkeep, changes, predictions, refresh, reporting, streams, studies]


def jobs() -> dict[str, object]:
    """Every job of the plans modules by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "location"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rxstar", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("location", nargs="?", help="folder holding one <table>.parquet per table")
    parser.add_argument("output", nargs="?", help="where to write the answer (Parquet, replaced)")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="the date that a dashboard or trend job looks back from, as yyyy-mm-dd")
    parser.add_argument("--current", action="store_true", help="read the tables as earlier jobs left them, not as stored")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.location or not args.output:
        parser.error("give a known job, a location and an output folder")
    if args.as_of and "as_of" not in inspect.signature(available[args.job]).parameters:
        parser.error(f"{args.job} takes no date")
    reads_only = available[args.job].__module__ in {m.__name__ for m in READING} and "output" not in inspect.signature(available[args.job]).parameters
    if args.current and not reads_only:
        parser.error(f"{args.job} reads the stored tables only")
    spark = SparkSession.builder.appName(f"rxstar-{args.job}").getOrCreate()
    options = {"as_of": args.as_of} if args.as_of else {}
    location = current_tables(spark, args.location) if args.current else args.location
    available[args.job](spark, location, **options).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
