"""Run a job from the command line.

    python -m ridelake list
    python -m ridelake run report_product /data/tables [--out /data/out/report_product] [--rows 20]

``run`` builds the job's DataFrame from the tables in the given folder and either prints its
first rows or writes it as Parquet to ``--out`` (a new folder). Table-writing jobs use the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from ridelake.jobs import JOBS
from ridelake.session import local_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ridelake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result here as Parquet instead of printing it")
    run.add_argument("--rows", type=int, default=20)
    run.add_argument("--cores", type=int, default=8, help="local cores when no cluster session exists")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return 0
    spark = local_session(cores=args.cores)
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
