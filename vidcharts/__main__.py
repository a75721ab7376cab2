"""Run one job over a data folder from the command line.

    python -m vidcharts list
    python -m vidcharts run engagement_report /data/charts --out /data/out/engagement --format csv
    python -m vidcharts run channel_total_report /data/charts --show 20

Without ``--out`` or ``--show`` the job's result is counted.  On a cluster,
submit the same module with ``spark-submit`` and set ``spark.checkpoint.dir``
to a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from vidcharts.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vidcharts", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="folder to write the result to (replaced)")
    run.add_argument("--job-dir", help="folder for the files that the job itself writes, such as exported reports")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=0, help="print the first N rows")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.command == "list":
        for name, fn in sorted(found.items()):
            doc = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see 'python -m vidcharts list'")

    job = found[args.job]
    options = {}
    if args.job_dir:
        if "out_dir" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} writes no files of its own; use --out for its result")
        options["out_dir"] = args.job_dir

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"vidcharts-{args.job}").getOrCreate()
    result = job(spark, args.data_dir, **options)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
