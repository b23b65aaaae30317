"""Run one warehouse job from the command line.

    python -m ledgerline JOB RAW_DIR [--output PATH] [--show N]
    spark-submit ledgerline/__main__.py JOB RAW_DIR --output PATH

JOB is any job of ``ledgerline.plans.queries`` taking a session and the
folder of raw tables (``python -m ledgerline --list`` prints them). With
``--output`` the result is written as Parquet (replacing the folder);
otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerline.plans import queries


def jobs() -> dict[str, object]:
    """Functions of the queries module taking (spark, raw_dir) and returning a DataFrame."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters)[:2] == ["spark", "raw_dir"] and sig.return_annotation != "RetailModels":
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.split("\n")[1])
    parser.add_argument("job", nargs="?", choices=sorted(available), metavar="JOB")
    parser.add_argument("raw_dir", nargs="?")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not args.job or not args.raw_dir:
        parser.error("JOB and RAW_DIR are required")
    from ledgerline.session import build_session
    spark = build_session()
    result = available[args.job](spark, args.raw_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
