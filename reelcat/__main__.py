"""Run one job from the command line and write its result as Parquet.

    python -m reelcat JOB ROOT OUT [--master local[*]] [--conf key=value ...]

JOB is a job name of ``reelcat.plans.jobs`` (``python -m reelcat --list``
prints them), ROOT the folder holding the stored tables as
``<name>.parquet``, and OUT a folder that must not exist yet.  Under
spark-submit the master and settings come from spark-submit itself.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reelcat.plans import jobs


def job_names() -> list[str]:
    """Public functions of ``reelcat.plans.jobs`` taking ``(spark, root)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reelcat", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.root and args.out):
        parser.error("JOB, ROOT and OUT are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    from reelcat.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName(f"reelcat-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    settings = dict(RECOMMENDED_CONF)
    settings.update(item.split("=", 1) for item in args.conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    started_here = SparkSession.getActiveSession() is None
    spark = builder.getOrCreate()
    try:
        result = getattr(jobs, args.job)(spark, args.root)
        result.write.mode("errorifexists").parquet(args.out)
    finally:
        if started_here:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
