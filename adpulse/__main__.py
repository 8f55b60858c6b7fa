"""Run one job from the command line and write its result as Parquet.

    python -m adpulse <job> <data_dir> <output_path> [--master local[8]]
    python -m adpulse --list
"""

from __future__ import annotations

import argparse
import inspect

from adpulse.plans import (archive, attribution, cold, hot, ingest, requests, rollups, sessions,
                           streams)
from adpulse.session import build_session

_MODULES = (archive, attribution, cold, hot, ingest, requests, rollups, sessions, streams)


def jobs() -> dict:
    """Every job function ``job(spark, data_dir, ...)`` by name."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (name.startswith("_") or not inspect.isfunction(fn)
                    or fn.__module__ != module.__name__):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="adpulse", description=__doc__.splitlines()[1].strip())
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return
    if args.job not in available or not args.data_dir or not args.output:
        parser.error("give a known job, a data folder and an output path (see --list)")
    spark = build_session(f"adpulse-{args.job}", master=args.master)
    available[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
