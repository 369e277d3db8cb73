"""Entry point for building plans from JSON job arguments and running them."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, when

from quayload.errors import InvalidJob
from quayload.plans.arguments import JobArguments
from quayload.plans.database import plan_database
from quayload.plans.files import plan_files
from quayload.plans.services import plan_service
from quayload.plans.topics import plan_topics
from quayload.session import run_in_parallel
from quayload.sinks.table import Table
from quayload.sources.rest import Fetcher

log = logging.getLogger(__name__)

# Supported source systems. The first five are shorthand for a file source in that format.
SOURCE_SYSTEMS = (
    "csv",
    "json",
    "avro",
    "parquet",
    "delta",
    "kafka",
    "jdbc",
    "api",
    "file",
)
# Supported runtimes. Storage is selected by URI scheme, so this only affects TLS for Kafka.
RUNTIMES = ("local", "aws", "azure", "gcp")


class Plan(Protocol):
    """A validated job, ready to run. ``table`` is None only for API jobs that just export CSV."""

    table: Table | None

    def run(self, spark: SparkSession) -> None: ...


@dataclass(frozen=True)
class JobResult:
    """A job's outcome: 'loaded', 'refused' before accessing data, or 'failed' during execution."""

    job: str
    outcome: str
    table: Table | None = None
    message: str | None = None


def plan_job(
    spark: SparkSession, argument: str, fetcher: Fetcher | None = None
) -> Plan:
    """Validate a job argument and its schema and mapping files, and return the plan.

    No data is read or written.

    Args:
        fetcher: Overrides the default HTTP client for API jobs.

    Raises:
        InvalidJob: If anything is missing, unknown or unsupported.
    """
    args = JobArguments(argument)
    runtime = args.choice("runtime", RUNTIMES, "local")
    match args.choice(
        "source_system", SOURCE_SYSTEMS, "api" if "api_url" in args else None
    ):
        case "jdbc":
            return plan_database(spark, args)
        case "kafka":
            return plan_topics(spark, args, runtime)
        case "api":
            return plan_service(spark, args, fetcher)
        case "file":
            return plan_files(spark, args, default_format=None)
        case file_format:
            return plan_files(spark, args, file_format)


def run_job(
    spark: SparkSession, argument: str, fetcher: Fetcher | None = None
) -> Table | None:
    """Run a job to completion and return its target table, if any.

    A streaming job with a processing-time trigger runs indefinitely.
    """
    plan = plan_job(spark, argument, fetcher)
    plan.run(spark)
    return plan.table


def run_jobs(
    spark: SparkSession, arguments: Mapping[str, str], at_once: int = 1
) -> list[JobResult]:
    """Run named jobs, up to ``at_once`` concurrently.

    Concurrent jobs must be independent. A failure in one job does not stop the others.
    """
    tasks = [
        partial(_try_run_job, spark, name, argument)
        for name, argument in arguments.items()
    ]
    return run_in_parallel(spark, tasks, at_once)


def build_job_report(spark: SparkSession, results: list[JobResult]) -> DataFrame:
    """Build a report with one row per job.

    The columns are ``job``, ``outcome``, ``table_rows`` (if loaded) and ``message`` (otherwise).
    """

    def summarize_result(result: JobResult) -> DataFrame:
        has_table = result.table is not None and result.table.exists(spark)
        table_df = result.table.read(spark) if has_table else spark.range(0)
        return table_df.agg(
            lit(result.job).alias("job"),
            lit(result.outcome).alias("outcome"),
            when(lit(result.outcome == "loaded"), count("*")).alias("table_rows"),
            lit(result.message).cast("string").alias("message"),
        )

    return reduce(DataFrame.union, map(summarize_result, results))


def _try_run_job(spark: SparkSession, name: str, argument: str) -> JobResult:
    try:
        return JobResult(name, "loaded", run_job(spark, argument))
    except InvalidJob as validation_error:
        log.warning("job %s was refused: %s", name, validation_error)
        return JobResult(name, "refused", message=str(validation_error))
    except Exception as error:
        log.exception("job %s failed", name)
        return JobResult(name, "failed", message=str(error).partition("\n")[0])
