"""Run one job from the command line and write its result.

    python -m ledgerloom reports.market_share_report /data/cardspend /out/market_share
    python -m ledgerloom stats.describe_columns /data/cardspend /out/describe --format csv

The job is ``<module>.<function>`` under ``ledgerloom.plans`` (or
``streaming.changes.<function>``); it receives the session and the folder
holding the tables. ``--master`` defaults to ``local[*]``; pass the
cluster's master URL to run there.
"""

from __future__ import annotations

import argparse
import importlib

from ledgerloom.session import build_session


def resolve(spec: str):
    module, _, name = spec.rpartition(".")
    base = "ledgerloom." + module if module.startswith("streaming") else "ledgerloom.plans." + module
    fn = getattr(importlib.import_module(base), name, None)
    if fn is None or name.startswith("_"):
        raise SystemExit(f"unknown job {spec!r}")
    return fn


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m ledgerloom", description="Run one ledgerloom job.")
    p.add_argument("job", help="module.function, e.g. reports.market_share_report")
    p.add_argument("tables", help="folder holding <table>.parquet inputs")
    p.add_argument("output", help="folder to write the result to")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    p.add_argument("--master", default="local[*]")
    args = p.parse_args(argv)
    spark = build_session(args.master)
    df = resolve(args.job)(spark, args.tables)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)


if __name__ == "__main__":
    main()
