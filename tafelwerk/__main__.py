"""Command-line runner: list the jobs or run one against a data folder.

    python -m tafelwerk list
    python -m tafelwerk run summarize_arrival_delay /data/tables --output /data/out/delays
    python -m tafelwerk run crosstab /data/tables --show 20

A job is any public function of a ``tafelwerk.plans`` or
``tafelwerk.streaming`` module whose first two parameters are
``(spark, data_dir)`` and whose other parameters have defaults. Spark settings come from ``spark-submit`` or the
environment; ``--master`` sets a local master for runs on one machine.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import tafelwerk.plans
import tafelwerk.streaming


def jobs() -> dict:
    """Job name → function, discovered from the plans and streaming modules."""
    found = {}
    for package, prefix in ((tafelwerk.plans, "tafelwerk.plans."),
                            (tafelwerk.streaming, "tafelwerk.streaming.")):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(prefix + info.name)
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                if name.startswith("_") or fn.__module__ != module.__name__:
                    continue
                params = list(inspect.signature(fn).parameters.values())
                names = [p.name for p in params]
                rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
                if names[:2] == ["spark", "data_dir"] and rest_optional:
                    found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tafelwerk", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet")
    run.add_argument("--output", help="write the result here (replacing it)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="local master, e.g. local[8]")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job}; see `python -m tafelwerk list`", file=sys.stderr)
        return 2
    from tafelwerk.session import build_session
    if args.master:
        spark = build_session(master=args.master)
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName(f"tafelwerk-{args.job}").getOrCreate()
    df = available[args.job](spark, args.data_dir)
    if args.output:
        if args.format == "csv":
            from tafelwerk.sources.delimited import write_csv
            write_csv(df, args.output)
        else:
            df.write.mode("overwrite").parquet(args.output)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.output and not args.show:
        df.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
