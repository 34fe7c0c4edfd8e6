"""Run one job from the command line and write what it returns.

    python -m duesrecon reconcile_payments --data /data/federation/2025 \\
        --output /data/reports/2025/result --as-of 2025-06-30

or, on a cluster, ``spark-submit --py-files duesrecon.zip duesrecon/__main__.py`` with the
same arguments.

Jobs that write their own outputs (quarantines, partitioned results, stream state) do so
under ``duesrecon.outputDir`` / ``duesrecon.streamDir`` as usual; ``--output`` receives the
DataFrame the job returns, as Parquet, replacing older content.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from duesrecon.plans import audits, clubs, delivery, dues, matching, merging, quarantine, reports, standardize
from duesrecon.sources.sinks import write_dataset
from duesrecon.streaming import jobs as streams
from duesrecon.streaming import ledger

MODULES = [standardize, quarantine, matching, reports, audits, delivery, clubs, merging, dues, ledger, streams]


def available_jobs() -> dict:
    """Public ``(spark, data_dir, ...)`` job functions by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (
                callable(fn)
                and not name.startswith("_")
                and getattr(fn, "__module__", "") == module.__name__
                and getattr(fn, "__annotations__", {}).get("return") == "DataFrame"
                and list(fn.__annotations__)[:2] == ["spark", "data_dir"]
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="duesrecon", description="Run a reconciliation job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--data", required=True, help="folder holding members, fees, payments (and workbooks)")
    parser.add_argument("--output", help="where to write the returned rows as Parquet")
    parser.add_argument("--as-of", help="reference date, ISO format")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"duesrecon-{args.job}").getOrCreate()
    if args.as_of:
        spark.conf.set("duesrecon.asOf", args.as_of)
    df = jobs[args.job](spark, args.data)
    if args.output:
        write_dataset(df, args.output)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
