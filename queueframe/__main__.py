"""Run one job over a folder of Parquet tables and write its result.

    python -m queueframe list
    python -m queueframe <job> <table-folder> <output-folder> [--master local[*]]

Jobs are the functions of ``queueframe.plans`` taking ``(spark, folder)``.  The result
is written as Parquet to ``<output-folder>`` (which must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from queueframe.plans import bodies, events, kafka, orders, outbox, queues, streams

MODULES = [queues, events, orders, kafka, bodies, outbox, streams]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "folder"] and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="queueframe", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in available or not args.folder or not args.output:
        parser.error(f"need a job ({', '.join(sorted(available))}), a table folder and an output folder")
    from pyspark.sql import SparkSession

    from queueframe.session import build_session
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    available[args.job](spark, args.folder).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
