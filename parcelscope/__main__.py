"""Command line: run one job of the study over a data folder and show or store its rows.

    python -m parcelscope area_price_report /data/delivery-2024
    python -m parcelscope valuation_panel /data/delivery-2024 --out /shared/panel
    python -m parcelscope area_price_report /data/delivery-2024 --out /shared/areas --format csv
    python -m parcelscope --list
"""

from __future__ import annotations

import argparse
import sys

from parcelscope.plans.catalog import JOBS
from parcelscope.session import build_session
from parcelscope.sources.sinks import write_csv


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="parcelscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="form of --out")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        width = max(len(name) for name in JOBS)
        for name in sorted(JOBS):
            summary = (JOBS[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name.ljust(width)}  {summary}")
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("need a known job name and a data folder")
    spark = build_session()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out and args.format == "csv":
        write_csv(result, args.out)
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
