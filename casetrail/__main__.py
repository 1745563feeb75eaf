"""Command line: run the refresh or any job over a folder of source tables.

    python -m casetrail refresh SOURCE TARGET [--run-id ID]
    python -m casetrail job NAME SOURCE [--output PATH] [--show N]
    python -m casetrail list

Under ``spark-submit`` the master comes from the launcher; pass ``--master``
to run locally.
"""

from __future__ import annotations

import argparse
import sys

from casetrail.plans import jobs, refresh
from casetrail.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if callable(fn)
        and not name.startswith("_")
        and getattr(fn, "__module__", "") == jobs.__name__
        and fn.__code__.co_varnames[:2] == ("spark", "folder")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="casetrail", description="Case-lifecycle analytics on Spark.")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8] (default: from the launcher)")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="rebuild every silver and gold table from bronze")
    run.add_argument("source", help="folder holding the source tables")
    run.add_argument("target", help="warehouse folder for the written tables")
    run.add_argument("--run-id", help="progress log of this run; by default one for each state of the source")
    one = sub.add_parser("job", help="run one job and show or write its result")
    one.add_argument("name", choices=job_names())
    one.add_argument("source", help="folder holding the source tables")
    one.add_argument("--output", help="write the result as Parquet here instead of showing it")
    one.add_argument("--show", type=int, default=20, help="rows to show")
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session(args.master)
    if args.command == "refresh":
        mart = refresh.refresh(spark, args.source, args.target, run_id=args.run_id)
        print(f"mart rows: {mart.count()}")
        return 0
    result = getattr(jobs, args.name)(spark, args.source)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
