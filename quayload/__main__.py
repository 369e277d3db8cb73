"""Run load jobs from the command line: ``python -m quayload '<job argument>' ...``."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from quayload.plans.runner import run_jobs
from quayload.session import default_settings

# Settings passed to spark-submit override these defaults.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default encoding, this one has statistics, so time filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the jobs, print each result as a JSON line, and return 0 only if all jobs loaded."""
    parser = argparse.ArgumentParser(
        prog="quayload", description="Land sources as tables."
    )
    parser.add_argument(
        "jobs", nargs="+", help="a JSON job argument, or @FILE for one in a file"
    )
    parser.add_argument(
        "--at-once", type=int, default=1, help="how many jobs to run side by side"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayload").setLevel(logging.INFO)

    try:
        job_args = dict(
            _named(number, job) for number, job in enumerate(args.jobs, start=1)
        )
    except OSError as error:
        parser.error(str(error))
    with SparkSession.builder.getOrCreate() as spark, default_settings(
        spark, SESSION_DEFAULTS
    ):
        results = run_jobs(spark, job_args, args.at_once)
    for result in results:
        print(
            json.dumps(
                {
                    "job": result.job,
                    "outcome": result.outcome,
                    "message": result.message,
                }
            )
        )
    return 0 if all(result.outcome == "loaded" for result in results) else 1


def _named(number: int, job: str) -> tuple[str, str]:
    if job.startswith("@"):
        return job[1:], Path(job[1:]).read_text(encoding="utf-8")
    return str(number), job


if __name__ == "__main__":
    sys.exit(main())
