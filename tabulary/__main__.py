"""Run one job from the command line.

    python -m tabulary <job> <root> [--param KEY=VALUE ...] [--show N] [--out PATH] [--master URL]

``<job>`` is a job name such as ``top_restaurants_by_avg_check`` (the
function ``<job>_job`` of the cafe, workforce, delivery, sales, statements
or streaming module); ``<root>`` is the folder holding ``<table>.parquet``.
Parameters are passed by name (``--param as_of=2021-10-01``); whole numbers
become integers.  The result is shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tabulary.plans import cafe, delivery, sales, statements, workforce
from tabulary.session import build_session
from tabulary.streaming import jobs as streams

MODULES = (cafe, workforce, delivery, sales, statements, streams)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            return job
    return None


def job_names() -> list[str]:
    return sorted(n[:-4] for m in MODULES for n in dir(m) if n.endswith("_job") and not n.startswith("_"))


def parse_param(text: str) -> tuple[str, object]:
    key, _, value = text.partition("=")
    if not key or not _:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    try:
        return key, int(value)
    except ValueError:
        return key, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tabulary", description="Run one tabulary job.")
    parser.add_argument("job", help="job name, e.g. top_restaurants_by_avg_check")
    parser.add_argument("root", help="folder holding <table>.parquet")
    parser.add_argument("--param", type=parse_param, action="append", default=[],
                        help="job parameter KEY=VALUE (repeatable)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out", help="write the result as Parquet to this path instead")
    parser.add_argument("--master", help="Spark master URL (default: the environment's)")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        print(f"unknown job {args.job!r}; jobs: {', '.join(job_names())}", file=sys.stderr)
        return 2
    params = dict(args.param)
    try:
        inspect.signature(job).bind(None, args.root, **params)
    except TypeError as err:
        print(f"{args.job}: {err}; signature {inspect.signature(job)}", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    result = job(spark, args.root, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
