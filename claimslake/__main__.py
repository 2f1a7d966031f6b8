"""Run one query from the command line.

    python -m claimslake <query> <source_dir> [--rows N] [--out PATH] [--param key=value ...]

Prints the first rows of the result, or with ``--out`` writes the whole result as
Parquet. ``--master`` picks the Spark master when no session is configured (default
``local[*]``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from claimslake import jobs
from claimslake.session import build_session


def _value(job, name: str, text: str):
    """The text of a parameter as the type that the job declares for it."""
    declared = str(inspect.signature(job).parameters[name].annotation)
    return int(text) if declared.startswith("int") else float(text) if declared.startswith("float") else text


def query_names() -> list[str]:
    """Names of the jobs that take ``(spark, source_dir)`` and return a DataFrame."""
    return sorted(
        name for name, fn in vars(jobs).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
        and str(inspect.signature(fn).return_annotation) == "DataFrame"
    )


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the query, show or write its result."""
    parser = argparse.ArgumentParser(prog="claimslake", description="Run one claimslake query.")
    parser.add_argument("query", choices=query_names())
    parser.add_argument("source_dir")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--param", action="append", default=[], help="key=value")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    job = getattr(jobs, args.query)
    result = job(spark, args.source_dir, **{k: _value(job, k, v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
