"""Command line: ``python -m stallwise write --data DIR --out DIR`` or ``python -m stallwise show NAME --data DIR``."""

from __future__ import annotations

import argparse

from stallwise.plans import budget_jobs, checks, registry_jobs, reports, survey_jobs, vendor_jobs
from stallwise.plans.outputs import WRITERS, write_all
from stallwise.session import build_session

MODULES = [survey_jobs, vendor_jobs, budget_jobs, registry_jobs, reports, checks]


def find_job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None) or getattr(m, f"{name}_job", None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown job {name}")


def main() -> None:
    ap = argparse.ArgumentParser(prog="stallwise")
    sub = ap.add_subparsers(dest="cmd", required=True)
    w = sub.add_parser("write", help="run the writers into an output folder")
    w.add_argument("--data", required=True)
    w.add_argument("--out", required=True)
    w.add_argument("--only", choices=sorted(WRITERS))
    s = sub.add_parser("show", help="print the first rows of one job")
    s.add_argument("name")
    s.add_argument("--data", required=True)
    s.add_argument("--rows", type=int, default=20)
    args = ap.parse_args()
    spark = build_session()
    if args.cmd == "write":
        if args.only:
            WRITERS[args.only](spark, args.data, args.out)
        else:
            write_all(spark, args.data, args.out)
    else:
        find_job(args.name)(spark, args.data).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
