"""Run one job over a tables folder and write its result as Parquet.

    python -m blotter monthly_share /data/incidents /data/reports/monthly_share
    python -m blotter daily_counts /data/incidents /data/reports/daily --param day=2012-05-06
    python -m blotter --list

The output folder must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from blotter import jobs


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]}


def _convert(fn, key: str, text: str):
    param = inspect.signature(fn).parameters.get(key)
    if param is None:
        raise SystemExit(f"unknown parameter {key!r}; known: {list(inspect.signature(fn).parameters)[2:]}")
    default = param.default
    if isinstance(default, dt.date) or key in ("day", "start", "end"):
        return dt.date.fromisoformat(text)
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, float):
        return float(text)
    return text


def main(argv: list[str] | None = None) -> int:
    names = available()
    parser = argparse.ArgumentParser(prog="python -m blotter", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(names))
    parser.add_argument("folder", nargs="?", help="folder holding crime.parquet, crime_description.parquet, ...")
    parser.add_argument("output", nargs="?", help="Parquet folder to write the result to")
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--master", default=None, help="Spark master; default from the environment")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(names):
            params = list(inspect.signature(names[name]).parameters)[2:]
            print(name + (f"  ({', '.join(params)})" if params else ""))
        return 0
    if not (args.folder and args.output):
        parser.error("job, folder and output are required")
    fn = names[args.job]
    params = {}
    for item in args.param:
        key, _, text = item.partition("=")
        params[key] = _convert(fn, key, text)
    from blotter.session import build_session
    spark = build_session(f"blotter-{args.job}", master=args.master)
    fn(spark, args.folder, **params).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
