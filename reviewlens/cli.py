"""Run one job from the command line and write or show its result.

    spark-submit --py-files reviewlens.zip reviewlens/cli.py JOB TABLES [--output PATH] [--format parquet]
    python -m reviewlens sentiment_counts /data/reviews --show 20

``JOB`` is the name of a job function in one of the job modules (for
example ``train_sentiment_model``, ``batch_score_reviews``,
``score_review_stream``); ``TABLES`` is the folder holding the review tables.
"""

from __future__ import annotations

import argparse
import importlib

JOB_MODULES = (
    "reviewlens.plans.dashboard_jobs",
    "reviewlens.plans.review_jobs",
    "reviewlens.plans.message_jobs",
    "reviewlens.plans.feature_jobs",
    "reviewlens.plans.model_jobs",
    "reviewlens.plans.stream_jobs",
    "reviewlens.plans.io_jobs",
)


def find_job(name: str):
    """The job function called ``name`` in the job modules."""
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == module_name:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    """Parses the command line, runs the job and shows or writes its result."""
    parser = argparse.ArgumentParser(prog="reviewlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, e.g. sentiment_counts")
    parser.add_argument("tables", help="folder holding review_records.parquet and the other tables")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"reviewlens-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.tables)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
