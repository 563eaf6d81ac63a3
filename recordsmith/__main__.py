"""Command line: run one job over a folder of raw tables.

    python -m recordsmith load_applications s3://landing/2024-09-05
    python -m recordsmith clean_education_labels /data/raw --output /data/labels --format parquet
    python -m recordsmith merge_students_latest s3://landing/2024-09-06 --target s3://warehouse/students
    spark-submit --py-files recordsmith.zip recordsmith/__main__.py load_students /data/raw

Jobs that load a warehouse table write it themselves; `--output` additionally saves
the job's result (for example a report) with the given format.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from recordsmith.plans import (
    applications,
    bootcamps,
    careers,
    classifier,
    collections,
    dropout,
    dumps,
    education,
    export_formats,
    grades,
    identity,
    linkage,
    publication,
    reconciliation,
    reports,
    spellings,
    students,
)
from recordsmith.streaming import loads

MODULES = [applications, bootcamps, careers, classifier, collections, dropout, dumps, education, export_formats, grades,
           identity, linkage, publication, reconciliation, reports, spellings, students, loads]


def available_jobs() -> dict:
    """Every public function of the job modules that takes (spark, tables_dir) and
    returns a DataFrame."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            takes_tables = list(signature.parameters)[:2] == ["spark", "tables_dir"]
            returns_frame = "DataFrame" in str(signature.return_annotation)
            if fn.__module__ == module.__name__ and not name.startswith("_") and takes_tables and returns_frame:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="recordsmith", description="Run one recordsmith job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding the raw tables as Parquet")
    parser.add_argument("--output", help="also save the job's result here")
    parser.add_argument("--format", default="parquet", help="format of --output (parquet, csv, json, ...)")
    parser.add_argument("--target", help="table that the job loads; the same one for daily folders that belong together")
    args = parser.parse_args(argv)
    options = {"target": args.target} if args.target else {}
    if options and "target" not in inspect.signature(jobs[args.job]).parameters:
        parser.error(f"{args.job} has no target table")
    spark = SparkSession.builder.appName(f"recordsmith-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir, **options)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
