"""Weather feed: recorded HTTP API requests and their responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, posexplode, when
from pyspark.sql.types import StructType

from quayload.feeds.inputs import (
    MID_MONTH,
    load_declared_schema,
    split_at_mid_month,
    input_path,
    mapping_file,
    read_input,
    schema_file,
)
from quayload.feeds.workspace import Workspace, build_job_argument
from quayload.functions.evaluation import pushdown_barrier
from quayload.functions.json_text import parse_object
from quayload.operators.calls import build_retry_report, is_successful
from quayload.operators.columns import clean_columns, union_with_label
from quayload.operators.documents import parse_documents
from quayload.operators.profile import profile_completeness
from quayload.plans.runner import plan_job, run_job
from quayload.plans.services import ServiceLoad
from quayload.session import run_in_parallel, empty_dataframe
from quayload.sinks.csv_export import read_csv_export
from quayload.sinks.keyed import KeyedTable
from quayload.sinks.table import Table
from quayload.sources.rest import Fetcher, replay_client

# Replays the recorded response for each request, so no network calls are made.
REPLAY_FETCHER = Fetcher(
    replay_client,
    context=("status", "body"),
    secret_params=("key",),
    exact_case=True,
    threads=1,
    retries=0,
)

ENDPOINTS = ("current", "history", "forecast", "search")
# For an unreliable service: each run attempts every pending request up to three times.
PERSISTENT_CURRENT_JOB = {
    "source_system": "api",
    "table_schema": schema_file("current"),
    "keep_columns": ["request_id"],
    "send_once": True,
    "retries": 2,
}

FORECAST_KEYS = ["postcode", "weather_date", "hour_start"]


def build_endpoint_job_argument(
    endpoint: str, schema: str, table: Table, predicate: str = "true", **settings
) -> str:
    """Build the argument for a job that loads an endpoint's calls matching ``predicate``."""
    return build_job_argument(
        table,
        source_system="api",
        filter=f"{_endpoint_filter(endpoint)} AND {predicate}",
        keep_columns=["call_id"],
        table_schema=schema_file(schema),
        column_mapping_path=mapping_file(schema),
        **settings,
    )


def ingest_api_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten current conditions and write them to a CSV export and a table."""
    return _land_and_export(spark, data_dir, "current")


def ingest_api_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write forecasts to a CSV export and a table, with one row per hour and alert."""
    return _land_and_export(spark, data_dir, "forecast").select(
        "call_id",
        "postcode",
        "weather_date",
        "hour_start",
        "temp_c",
        "sky_code",
        "alerts_event",
    )


def ingest_api_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill historical weather in two append runs, with one row per hour."""
    table = Workspace.new(spark).named_table("history")
    responses_path = input_path(data_dir, "api_calls")
    before_mid_month = f"called_at < TIMESTAMP '{MID_MONTH} 00:00:00Z'"
    for predicate in (before_mid_month, f"NOT {before_mid_month}"):
        run_job(
            spark,
            build_endpoint_job_argument(
                "history", "history", table, predicate, answers_path=responses_path
            ),
        )
    return table.read(spark).select(
        "call_id",
        "city",
        "postcode",
        "weather_date",
        "max_c",
        "hour_start",
        "temp_c",
        "sky",
    )


def ingest_api_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the API job end to end: send place searches, store the responses and load the places."""
    table = Workspace.new(spark).named_table("places")
    requests_path = input_path(data_dir, "api_calls")
    argument = build_endpoint_job_argument(
        "search", "place", table, requests_path=requests_path
    )
    return run_job(spark, argument, REPLAY_FETCHER).read(spark)


def ingest_api_csv_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch history, export the hourly rows to CSV without a table, and read the export back."""
    argument = build_job_argument(
        None,
        source_system="api",
        requests_path=input_path(data_dir, "api_calls"),
        filter=_endpoint_filter("history"),
        keep_columns=["call_id"],
        table_schema=schema_file("history"),
        column_mapping_path=mapping_file("history_export"),
        export_path=Workspace.new(spark).path("export"),
    )
    plan = plan_job(spark, argument, REPLAY_FETCHER)
    plan.run(spark)
    empty_df = empty_dataframe(spark, plan.schema).select(
        lit(0).cast("long").alias("call_id"), "*"
    )
    return clean_columns(
        read_csv_export(spark, plan.export_path, plan.shape.mapped(empty_df).schema)
    )


def ingest_api_without_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each endpoint with a schema inferred from its responses, and profile the columns."""
    workspace = Workspace.new(spark)

    def load_and_profile(endpoint: str) -> DataFrame:
        argument = build_job_argument(
            workspace.named_table(endpoint),
            source_system="api",
            answers_path=input_path(data_dir, "api_calls"),
            filter=_endpoint_filter(endpoint),
            keep_columns=["call_id"],
            generate_schema=True,
        )
        return profile_completeness(run_job(spark, argument).read(spark))

    profiles = run_in_parallel(
        spark, [partial(load_and_profile, endpoint) for endpoint in ENDPOINTS]
    )
    profile_df = union_with_label(
        "endpoint", dict(zip(ENDPOINTS, profiles, strict=True))
    )
    return profile_df.filter(col("column_name") != "call_id")


def summarize_request_outcomes(spark: SparkSession, load: ServiceLoad) -> DataFrame:
    """Return attempts, last status, first successful run and rows loaded per ``request_id``."""
    responses = load.answer_log(spark, "request_id bigint, attempts int, status int")
    outcomes = responses.groupBy("request_id").agg(
        F.max("attempts").alias("attempts"),
        max_by("status", "attempts").alias("status"),
        F.min(when(is_successful(), col("run_no"))).alias("settled_run"),
    )
    row_counts = (
        load.table.read(spark)
        .groupBy("request_id")
        .agg(count("*").alias("landed_rows"))
    )
    return outcomes.join(row_counts, "request_id", "left").fillna({"landed_rows": 0})


def fetch_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send all requests from the executors; store each response or failure without the API key."""
    requests = read_input(spark, data_dir, "api_calls")
    responses_path = Workspace.new(spark).path("answers")
    return REPLAY_FETCHER.fetch(requests, responses_path, keep=["call_id"]).drop(
        "url", "request_key", "attempts"
    )


def parse_api_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse search responses into one typed row per place, or a null row if unparseable."""
    bodies = _read_successful_calls(spark, data_dir, "search").select("call_id", "body")
    return parse_documents(
        bodies, "body", load_declared_schema(spark, "place"), keep_blank=True
    )


def api_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the calls without a usable response, each with its successful retry, if any."""
    return build_retry_report(read_input(spark, data_dir, "api_calls"))


def upsert_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert overlapping forecasts in two runs, keeping the latest for each postcode and hour.

    The table is partitioned by forecast date, so date-filtered reads resolve only those partitions.
    """
    table = Workspace.new(spark).table("forecasts", partition_by=("weather_date",))
    forecasts = KeyedTable(
        table, FORECAST_KEYS, ["called_at", "call_id", "day_no", "hour_no"]
    )
    schema = load_declared_schema(spark, "forecast")
    for calls in split_at_mid_month(
        _read_successful_calls(spark, data_dir, "forecast"), "called_at"
    ):
        forecasts.upsert(explode_forecast_hours(calls, schema))
    return forecasts.read(spark).select(
        *FORECAST_KEYS, "temp_c", "sky", "call_id", "called_at"
    )


def explode_forecast_hours(calls: DataFrame, schema: StructType) -> DataFrame:
    """Explode JSON object responses into hourly rows with array positions, dropping null keys."""
    payload = parse_object(col("body"), schema)["payload"]
    responses = calls.withColumn("payload", pushdown_barrier(payload))
    days = responses.select(
        "*", posexplode("payload.forecast.days").alias("day_no", "day")
    )
    hours = days.select("*", posexplode("day.hours").alias("hour_no", "hour"))
    return hours.select(
        col("payload.location.postcode"),
        col("day.date").alias("weather_date"),
        col("hour.time").alias("hour_start"),
        col("hour.temp_c"),
        col("hour.condition.text").alias("sky"),
        "call_id",
        "called_at",
        "day_no",
        "hour_no",
    ).dropna(subset=FORECAST_KEYS)


def _land_and_export(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    workspace = Workspace.new(spark)
    paths = {
        "answers_path": input_path(data_dir, "api_calls"),
        "export_path": workspace.path("export"),
    }
    argument = build_endpoint_job_argument(
        endpoint, endpoint, workspace.named_table(endpoint), **paths
    )
    return run_job(spark, argument).read(spark)


def _read_successful_calls(
    spark: SparkSession, data_dir: str, endpoint: str
) -> DataFrame:
    calls = read_input(spark, data_dir, "api_calls")
    return calls.filter(_endpoint_filter(endpoint)).filter(is_successful())


def _endpoint_filter(endpoint: str) -> str:
    return f"endswith(url, '/{endpoint}.json')"
