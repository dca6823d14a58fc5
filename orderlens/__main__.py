"""Run one job from the command line.

    python -m orderlens JOB FOLDER [--out PATH] [--format parquet|json|csv]
                         [--master local[*]] [--show N]

FOLDER holds the landed tables. With ``--out`` the result is written there
(the path must not exist yet); otherwise the first rows are printed.
``python -m orderlens --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlens import jobs
from orderlens.session import build_session


def _job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m orderlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. order_findings")
    parser.add_argument("folder", nargs="?", help="folder of landed tables")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None, help="Spark master; default: the session's")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list:
        print("\n".join(_job_names()))
        return 0
    if not args.job or not args.folder:
        parser.error("JOB and FOLDER are required")
    if args.job not in _job_names():
        parser.error(f"unknown job {args.job!r}; see --list")

    spark = build_session(args.master or "local[*]")
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
