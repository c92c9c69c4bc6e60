"""Run one job over a folder of tables and write its result.

    python -m hirefunnel daily_job_funnel /data/tables /data/out/daily_job_funnel
    python -m hirefunnel --list

The folder holds ``tracking``, ``job``, ``master_publisher`` and
``fact_history`` as ``<name>.parquet``. The result is written as Parquet (or
``--format``) to the output path; jobs that maintain tables of their own
(warehouse loads, backfills, validation) also write under the session's
``spark.checkpoint.dir``.
"""

import argparse
import inspect

from hirefunnel.jobs import batch, loads, reports

MODULES = (batch, reports, loads)


def available_jobs() -> dict:
    """Every public job function: name -> callable taking (spark, folder)."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                out[name] = fn
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m hirefunnel", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="where to write the job's result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.tables or not args.output:
        parser.error("give the tables folder and an output path")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"hirefunnel-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    result.write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
