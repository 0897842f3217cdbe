"""Command line: run the report export or one query over a delivery of Parquet tables.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/cp run_roadlens.py export SOURCE OUT
    spark-submit ... run_roadlens.py query top_speeding_makes SOURCE OUT

``export`` writes the ten reports (or ``--report`` ones) as one CSV file each under OUT.
``query`` writes the named query's result as Parquet to OUT, replacing it.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from roadlens.plans import (approximate, audits, cleaning, crash_analytics, current_tables, export, ml,
                            people_vehicles, places, prevention, protection, publishing, reports, steps, trends)
from roadlens.streaming import jobs as streams
from roadlens.streaming import monitoring

_MODULES = (reports, crash_analytics, people_vehicles, prevention, trends, places, protection, audits, cleaning, approximate,
            ml, current_tables, publishing, export, steps, streams, monitoring)


def job_names() -> dict:
    """Every ``*_job(spark, source_dir)`` function of the query modules, by query name."""
    out = {}
    for module in _MODULES:
        for attr in dir(module):
            fn = getattr(module, attr)
            if attr.endswith("_job") and callable(fn):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "source_dir"]:
                    out.setdefault(attr[:-4], fn)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadlens")
    sub = parser.add_subparsers(dest="command", required=True)
    exp = sub.add_parser("export", help="write the reports as one CSV file each")
    exp.add_argument("source")
    exp.add_argument("output")
    exp.add_argument("--report", action="append", help="a report name; repeat for several (default: all)")
    qry = sub.add_parser("query", help="write one query's result as Parquet")
    qry.add_argument("name", choices=sorted(job_names()))
    qry.add_argument("source")
    qry.add_argument("output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"roadlens-{args.command}").getOrCreate()
    if args.command == "export":
        try:
            statuses = export.report_export_job(spark, args.source, args.output, args.report)
        except export.ReportExportError as err:
            err.statuses.show(truncate=False)
            print(err, file=sys.stderr)
            return 1
        statuses.show(truncate=False)
        return 0
    job_names()[args.name](spark, args.source).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
