"""Run one job from the command line.

    python -m papertrail list
    python -m papertrail run citation_tiers --tables /data/tables --out /data/results/tiers

``--tables`` is a folder holding one Parquet file per raw table; the job's
result is written to ``--out`` (Parquet by default, or ``--format json`` /
``csv``; CSV needs a result without list columns).

    python -m papertrail from-files literature_report_from_xml --input /data/xml --out /data/results/report

starts from raw files instead and writes all of the job's outputs under
``--out``, its answer as ``result``. Start either with
``spark-submit`` to run on a cluster; the session's settings come from there.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from papertrail.plans import (
    annotation_jobs,
    assembly_jobs,
    bibliometric_jobs,
    file_jobs,
    graph_jobs,
    link_jobs,
    literature_jobs,
    medline_jobs,
)

FILE_JOBS = {
    "annotation_report_from_tsv": file_jobs.annotation_report_from_tsv,
    "assembly_selection_from_fasta": file_jobs.assembly_selection_from_fasta,
    "literature_report_from_xml": file_jobs.literature_report_from_xml,
}
JOB_MODULES = (
    annotation_jobs,
    assembly_jobs,
    bibliometric_jobs,
    graph_jobs,
    link_jobs,
    literature_jobs,
    medline_jobs,
)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job function of the form ``job(spark, folder)``, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="papertrail", description="Run a papertrail job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder with one Parquet file per raw table")
    run.add_argument("--out", required=True, help="where to write the result (must not exist)")
    run.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    files = sub.add_parser("from-files", help="run a job that starts from raw files")
    files.add_argument("job", choices=sorted(FILE_JOBS))
    files.add_argument("--input", required=True, help="folder with the raw files")
    files.add_argument("--out", required=True, help="where to write the outputs")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, job in sorted((available | FILE_JOBS).items()):
            doc = (inspect.getdoc(job) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.command == "from-files":
        spark = SparkSession.builder.appName(f"papertrail-{args.job}").getOrCreate()
        FILE_JOBS[args.job](spark, args.input, args.out).write.parquet(f"{args.out}/result")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"papertrail-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    writer = result.write
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
