"""Run one query job from the command line.

    python -m credscope QUERY DATA_DIR [--rows N] [--out FOLDER] [--master URL]

Prints the first rows, or writes the whole result as Parquet to ``--out``.
``python -m credscope --list`` names the available queries.
"""

from __future__ import annotations

import argparse
import inspect

from credscope import jobs
from credscope.session import build_session


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="credscope", description="Run one credscope query job.")
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return
    if args.query not in queries or not args.data_dir:
        parser.error(f"unknown query or missing DATA_DIR; queries: {', '.join(sorted(queries))}")
    spark = build_session(args.master)
    result = queries[args.query](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
