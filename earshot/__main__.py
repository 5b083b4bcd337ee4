"""Run one named query and write its result as Parquet.

    python -m earshot <query> <data_dir> <output_dir> [--master local[8]]
    python -m earshot --list

``data_dir`` holds the app's tables as ``<name>.parquet``. The session's
``spark.checkpoint.dir`` must name a folder shared by all executors when the
query checkpoints or writes tables of its own.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from earshot.plans import accounts, discovery, listening, refresh, requests, responses, streams, support

_MODULES = (accounts, refresh, requests, listening, responses, streams, discovery, support)


def available_queries() -> dict:
    """Every public ``(spark, data_dir)`` function of the query modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse arguments, run the chosen query and write its result."""
    parser = argparse.ArgumentParser(prog="earshot", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    queries = available_queries()
    if args.list:
        print("\n".join(sorted(queries)))
        return 0
    if not (args.query and args.data_dir and args.output_dir) or args.query not in queries:
        parser.error("give a known query, a data folder and an output folder (see --list)")
    from earshot.session import build_session
    spark = build_session(args.master)
    queries[args.query](spark, args.data_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
