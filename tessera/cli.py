"""Run any job from a shell.

    python -m tessera.cli --list
    python -m tessera.cli top_rated_movies --data /data/warehouse --show 20
    spark-submit --py-files tessera.zip tessera/cli.py hourly_request_counts --data /data/warehouse --out /data/out/hourly

A job is any function of a ``tessera.plans`` module whose first two
parameters are ``spark`` and ``data_dir`` and whose other parameters have defaults.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import access, books, friends, heroes, imports, models, movies, ratings, shop, similar, stations, tweets

_MODULES = (access, books, friends, heroes, imports, models, movies, ratings, shop, similar, stations, tweets)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plans modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            runnable = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and runnable:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run one tessera job over a folder of Parquet tables")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--data", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in available.items():
            print(f"{name}\t{(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.job not in available or not args.data:
        parser.error(f"unknown job {args.job!r} or missing --data")
    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
