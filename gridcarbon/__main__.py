"""Run one named job: ``python -m gridcarbon JOB BASE_DIR [--out PATH] [--show N]``.

With ``--out`` the result is written as Parquet to a new folder; otherwise
the first rows are shown. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from gridcarbon.plans.catalog import JOBS
from gridcarbon.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gridcarbon", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("base_dir", nargs="?", help="folder with {table}.parquet input tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, help="spark.sql.shuffle.partitions")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)

    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not args.job or not args.base_dir:
        parser.error("job and base_dir are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")

    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    result = JOBS[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
