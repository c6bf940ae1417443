"""Command line: run the segmentation jobs or any single query.

    python -m basketry segment  --tables DIR --out DIR
    python -m basketry segment  --landing DIR --out DIR
    python -m basketry features --tables DIR --out DIR
    python -m basketry ingest   --landing DIR --out DIR
    python -m basketry query NAME --tables DIR [--out DIR] [--show N]

``--master`` picks the Spark master (default: the session's own, or
``local[*]`` when run outside a cluster).  ``--checkpoint`` names the shared
folder for checkpoints and job outputs when the session has none.
"""

from __future__ import annotations

import argparse
import sys

from basketry import jobs, tables
from basketry.paths import join_path
from basketry.plans.ingest import run_ingest
from basketry.plans.segmentation import (
    run_customer_features, run_landing_segmentation, run_segmentation,
)
from basketry.session import build_session
from basketry.sources.files import read_dataset
from basketry.sources.landing import read_landing_folder
from basketry.sources.sinks import write_parquet


def _query_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    """Parses the command line and runs one job; returns the exit code."""
    parser = argparse.ArgumentParser(prog="basketry", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("segment", "features"):
        p = sub.add_parser(name)
        source = p.add_mutually_exclusive_group(required=True)
        source.add_argument("--tables", help="folder with invoice_lines.parquet")
        source.add_argument("--dataset", help="CSV, TSV, JSON, XLSX or ZIP files, or a folder of them")
        if name == "segment":
            source.add_argument("--landing", help="folder of files; unreadable ones are set aside")
        p.add_argument("--out", required=True)
    p = sub.add_parser("ingest")
    p.add_argument("--landing", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("query")
    p.add_argument("name", choices=_query_names())
    p.add_argument("--tables", required=True)
    p.add_argument("--out", default=None)
    p.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.checkpoint and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint)
    if args.command in ("segment", "features") and (args.dataset or args.tables):
        lines = (read_dataset(spark, args.dataset)[0] if args.dataset
                 else tables.invoice_lines(spark, args.tables))
    if args.command == "segment":
        out = (run_landing_segmentation(read_landing_folder(spark, args.landing), args.out)
               if args.landing else run_segmentation(lines, args.out))
        ratios = [round(r["ratio"], 4) for r in out.explained_variance.orderBy("component").collect()]
        print(f"customers: {out.customers.count()}; explained variance: {ratios}; "
              f"cluster sizes: {list(out.fit.sizes)}")
    elif args.command == "features":
        out = run_customer_features(lines, args.out)
        print(f"customers: {out.customers.count()}")
    elif args.command == "ingest":
        out = run_ingest(read_landing_folder(spark, args.landing), args.out)
        print(f"lines: {out.lines.count()}; rejected files: {out.rejected.count()}")
    else:
        df = getattr(jobs, args.name)(spark, args.tables)
        if args.out:
            write_parquet(df, join_path(args.out, f"{args.name}.parquet"))
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
