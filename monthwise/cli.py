"""Run one job from the command line.

    python -m monthwise list
    python -m monthwise run JOB DATA_FOLDER [--out PATH] [--format parquet|csv|json] [--show N]

Without ``--out`` the result is printed; with it, written to ``PATH``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ("monthly", "dashboard", "loading", "quality", "changes", "behaviour", "history",
                "outlook", "streams")
# Jobs that report violations; any violation fails the command after the report.
STRICT_LOADS = ("load_universities", "load_users", "load_subscriptions")


def jobs() -> dict:
    """Every job of the plan modules: public functions of ``(spark, data_dir)``."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"monthwise.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fname.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[fname] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="monthwise", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    from monthwise.session import build_session
    spark = build_session(app_name=f"monthwise {args.job}")
    df = available[args.job](spark, args.data_dir)
    if args.out:
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            getattr(writer, args.format)(args.out)
    else:
        df.show(args.show, truncate=False)
    if args.job in STRICT_LOADS and not df.isEmpty():
        raise SystemExit(f"{args.job}: violations found, table not written")
