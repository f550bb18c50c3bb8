"""Run one job from the command line.

    python -m vitrina list
    python -m vitrina run abc_matrix /data/warehouse --out /data/reports/abc_matrix
    python -m vitrina run store_ranking /data/warehouse --param k=5 --show 20

Jobs are the public ``(spark, folder, ...)`` functions of ``vitrina.plans``;
``--param name=value`` passes keyword parameters (text; dates as
``yyyy-MM-dd``).  With ``--out`` the result is written as Parquet, otherwise
the first rows are printed.  The Spark web UI is off unless ``--ui`` is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from vitrina.plans import attempts, dashboard, lms, loyalty, reconcile, retail, till

MODULES = (retail, dashboard, loyalty, attempts, till, reconcile, lms)


def jobs() -> dict:
    """Public jobs taking ``(spark, folder)`` first, by name."""
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                out[name] = fn
    return out


def _coerce(fn, name: str, value: str):
    default = inspect.signature(fn).parameters[name].default
    if isinstance(default, bool):
        return value.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(value)
    if isinstance(default, (tuple, list)):
        return tuple(type(default[0])(v) if default else v for v in value.split(","))
    return value


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m vitrina")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding the Parquet tables")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print without --out")
    run.add_argument("--ui", action="store_true", help="keep the Spark web UI on")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; try 'list'", file=sys.stderr)
        return 2
    fn = available[args.job]
    kwargs = {}
    for item in args.param:
        key, _, value = item.partition("=")
        kwargs[key] = _coerce(fn, key, value)

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"vitrina-{args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = fn(spark, args.folder, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
