"""Command line: run the warehouse flow or one report over a folder of raw exports.

    python -m mercato pipeline --raw /data/raw --out /shared/wh/run-1 --database marketplace
    python -m mercato report top_sellers_by_revenue --raw /data/raw --out /shared/reports/top.parquet
    python -m mercato stored top_sellers --staged /shared/wh/run-1/staged --out /shared/reports/top.parquet --limit 20

Under spark-submit the session comes from the submit settings; ``build_session`` only
adds the recommended defaults that are not set yet.
"""

from __future__ import annotations

import argparse
import logging

from mercato.plans import analytics_jobs, approx_jobs, model_jobs, pipeline, report_jobs, star_jobs
from mercato.plans.stored_reports import STORED_REPORTS
from mercato.session import build_session

REPORT_MODULES = (star_jobs, report_jobs, analytics_jobs, approx_jobs, model_jobs)


def report_functions() -> dict:
    """Every job of (session, raw folder) by name."""
    out = {}
    for module in REPORT_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "root"):
                    out[name] = fn
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="mercato")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("pipeline", help="checks, star tables, rollup, staging, typed load, reconciliation")
    p.add_argument("--raw", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--database", required=True)
    p.add_argument("--strict", action="store_true", help="fail on duplicate or orphan keys")
    p.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of the raw exports")
    p.add_argument("--buckets", type=int, help="buckets of the loaded facts; by default from their size")
    r = sub.add_parser("report", help="run one report and write it as Parquet")
    r.add_argument("name", choices=sorted(report_functions()))
    r.add_argument("--raw", required=True)
    r.add_argument("--out", required=True)
    s = sub.add_parser("stored", help="run one report over the tables a pipeline run staged")
    s.add_argument("name", choices=sorted(STORED_REPORTS))
    s.add_argument("--staged", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--limit", type=int)
    for option in ("--sort_by", "--seller", "--state", "--first", "--last"):
        s.add_argument(option)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = build_session("mercato")
    if args.command == "pipeline":
        result = pipeline.run_pipeline(
            spark, args.raw, args.out, args.database, strict=args.strict, buckets=args.buckets, raw_format=args.format
        )
        result.show(truncate=False)
    elif args.command == "stored":
        options = {k: v for k, v in vars(args).items() if v is not None and k not in ("command", "name", "staged", "out")}
        STORED_REPORTS[args.name](spark, args.staged, **options).write.mode("overwrite").parquet(args.out)
    else:
        report_functions()[args.name](spark, args.raw).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
