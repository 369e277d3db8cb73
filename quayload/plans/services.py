"""Load JSON responses from an HTTP service as flattened rows into a table, a CSV export or both."""

from __future__ import annotations

import logging
from contextlib import nullcontext
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, input_file_name, lit, substring
from pyspark.sql.types import StructType

from quayload.errors import InvalidJob, TableExists
from quayload.functions.names import column
from quayload.operators.calls import (
    SECRET_PARAMS,
    build_call_report,
    redact_url,
    require_success,
    is_successful,
)
from quayload.operators.columns import clean_columns
from quayload.operators.documents import is_json_records, parse_documents
from quayload.plans.arguments import JobArguments, resolve_secret
from quayload.plans.parts import (
    SHAPE_KEYS,
    RowTransform,
    load_declared_schema,
    apply_filter,
    parse_load_mode,
    resolve_target_table,
)
from quayload.session import cached
from quayload.sinks.csv_export import write_csv
from quayload.sinks.staging import Load, new_load_id
from quayload.sinks.table import SAVE_MODES, Table
from quayload.sources.inference import infer_schema
from quayload.sources.listing import path_relative_to
from quayload.sources.rest import Fetcher, HttpClient, read_stored_responses
from quayload.storage import Storage, join_path

log = logging.getLogger(__name__)

_SOURCE_KEYS = ("api_url", "requests_path", "answers_path")
SERVICE_KEYS = (
    *_SOURCE_KEYS,
    "params",
    "headers",
    "filter",
    "keep_columns",
    "generate_schema",
    "export_path",
    "strict",
    "send_once",
    "secret_params",
    "timeout_seconds",
    "retries",
    "retry_pause_ms",
    "fetch_tasks",
    "requests_per_task",
    "parse_tasks",
    "trigger_type",
    *SHAPE_KEYS,
)

# Each run's response directory is prefixed with the run number, zero-padded to this width.
_RUN_DIGITS = 8
_COMMITTED_MARKER = "_LANDED"


@dataclass(frozen=True)
class ApiSource:
    """A source of responses: a single request, a Parquet table of requests, or recorded responses.

    Attributes:
        path: Path of the Parquet table. If None, a single request is sent to ``url``.
        fetcher: Sends the requests. If None, the table already contains ``status`` and ``body``.
        filter: A Spark SQL predicate applied to the table.
        keep: Columns of the table to pass through to every response and output row.
        send_once: Skip requests that returned status 200 in any previous run.
    """

    path: str | None = None
    url: str | None = field(default=None, repr=False)
    fetcher: Fetcher | None = None
    filter: str | None = None
    keep: tuple[str, ...] = ()
    secret_params: tuple[str, ...] = SECRET_PARAMS
    send_once: bool = False

    def answers(self, spark: SparkSession, store_path: str, run_id: str) -> DataFrame:
        """Return a run's responses with redacted URLs, reusing those stored by failed attempts."""
        if self.path is None:
            calls_df = spark.createDataFrame(pa.table({"url": [self.url]}))
        else:
            calls_df = apply_filter(spark.read.parquet(self.path), self.filter)
        if self.fetcher is None:
            return calls_df.withColumn(
                "url", redact_url(col("url"), self.secret_params)
            )

        fetcher = replace(self.fetcher, secret_params=self.secret_params)
        run_dir = join_path(store_path, run_id)
        attempts = Storage(spark).children(run_dir, "try=*")
        path = join_path(run_dir, f"try={len(attempts) + 1}")
        fetched_df = fetcher.fetch(
            calls_df, path, self.keep, earlier=store_path if self.send_once else run_dir
        )
        if not attempts:
            return fetched_df
        success_df = read_stored_responses(spark, run_dir, fetched_df.schema).filter(
            is_successful()
        )
        if not self.send_once:
            success_df = success_df.join(
                fetcher.request_keys(calls_df, self.keep), "request_key", "left_semi"
            )
        return success_df.unionByName(fetched_df.filter(~is_successful()))


@dataclass(frozen=True)
class ServiceLoad:
    """Loads responses with status 200. With a declared schema, a malformed body yields a null row.

    Skipped calls are recorded in `failures`. A ``strict`` load fails on any non-200 status. Any
    load fails on one if it has no usable responses and would overwrite a table or an export. In
    both cases nothing is loaded. The CSV export uses the mapped column names, and the table uses
    the cleaned ones.

    Attributes:
        schema: Schema of a single response. If None, it is inferred from all of the run's responses.
        folder: Directory for the stored responses and the `failures` table.
        parse_tasks: Number of partitions to shuffle the bodies into before parsing. Useful when
            the input has too few files.
    """

    calls: ApiSource
    schema: StructType | None
    table: Table | None
    folder: str
    shape: RowTransform = RowTransform("always")
    mode: str = "append"
    export_path: str | None = None
    strict: bool = False
    parse_tasks: int | None = None

    @property
    def failures(self) -> Table:
        return Table(join_path(self.folder, "failed_calls"))

    @property
    def answer_store(self) -> str:
        return join_path(self.folder, "answers")

    def answer_log(self, spark: SparkSession, schema_ddl: str) -> DataFrame:
        """Read all stored responses with the given DDL schema, adding each one's ``run_no``."""
        root = Storage(spark).qualify(self.answer_store)
        responses_df = read_stored_responses(
            spark, root, StructType.fromDDL(schema_ddl)
        )
        run_number = substring(
            path_relative_to(root, input_file_name()), 1, _RUN_DIGITS
        )
        return responses_df.withColumn("run_no", run_number.cast("int"))

    def run(self, spark: SparkSession) -> None:
        if self.table and self.mode in ("ignore", "error") and self.table.exists(spark):
            if self.mode == "error":
                raise TableExists(f"there already is a table at {self.table.location}")
            return
        load = Load("service", self._open_run(spark))
        responses_df = self.calls.answers(spark, self.answer_store, load.id)
        is_usable = is_successful() & (
            is_json_records(col("body")) if self.schema is None else True
        )
        call_count, skipped_count = self._report_skipped(responses_df, is_usable, load)
        if skipped_count and (
            self.strict or (skipped_count == call_count and self._would_replace(spark))
        ):
            require_success(responses_df, self.calls.secret_params)

        self._land(self._mapped(responses_df.filter(is_usable)), load)
        if self.calls.fetcher:
            Storage(spark).write_text(
                join_path(self.answer_store, load.id, _COMMITTED_MARKER)
            )

    def _open_run(self, spark: SparkSession) -> str:
        """Return the last run's ID if that run is uncommitted, otherwise a new run ID."""
        storage = Storage(spark)
        last_run_id = max(storage.children(self.answer_store, "[0-9]*"), default=None)
        if last_run_id and not storage.exists(
            join_path(self.answer_store, last_run_id, _COMMITTED_MARKER)
        ):
            if (
                not self.table
                or self.table.recover(spark).get("service") != last_run_id
            ):
                return last_run_id
        run_number = int(last_run_id[:_RUN_DIGITS]) + 1 if last_run_id else 1
        return f"{run_number:0{_RUN_DIGITS}d}-{new_load_id()}"

    def _report_skipped(
        self, responses_df: DataFrame, is_usable: Column, load: Load
    ) -> tuple[int, int]:
        """Record skipped calls in `failures` and return the total and skipped call counts."""
        counts = Observation()
        flagged_df = responses_df.withColumn("_is_skipped", ~is_usable).observe(
            counts, count("*").alias("calls"), count_if("_is_skipped").alias("skipped")
        )
        report_df = build_call_report(flagged_df.filter("_is_skipped"), self.calls.keep)
        self.failures.write(report_df.withColumn("load_id", lit(load.id)))
        if skipped_count := counts.get["skipped"]:
            log.warning(
                "%d calls gave no rows; see %s", skipped_count, self.failures.location
            )
        return counts.get["calls"], skipped_count

    def _would_replace(self, spark: SparkSession) -> bool:
        if self.export_path and Storage(spark).exists(self.export_path):
            return True
        return (
            self.mode == "overwrite"
            and self.table is not None
            and self.table.exists(spark)
        )

    def _mapped(self, responses_df: DataFrame) -> DataFrame:
        bodies_df = responses_df.select(*map(column, self.calls.keep), "body")
        if self.parse_tasks:
            bodies_df = bodies_df.repartition(self.parse_tasks)
        schema = (
            infer_schema(bodies_df.select("body"))
            if self.schema is None
            else self.schema
        )
        return self.shape.mapped(
            parse_documents(bodies_df, "body", schema, keep_blank=True)
        )

    def _land(self, mapped_df: DataFrame, load: Load) -> None:
        """Write the export, then the table. Unlike an append, the export is safe to retry."""
        if not mapped_df.columns:
            return
        if self.table:
            self.table.require_accepted(clean_columns(mapped_df), self.mode)
        with cached(mapped_df) if self.table and self.export_path else nullcontext():
            if self.export_path:
                write_csv(mapped_df, self.export_path)
            if self.table:
                self.table.write(clean_columns(mapped_df), self.mode, load)


def plan_service(
    spark: SparkSession, args: JobArguments, fetcher: Fetcher | None
) -> ServiceLoad:
    """Build the plan for an API job. Only single-request jobs are strict by default."""
    args.allow_only(SERVICE_KEYS)
    if sum(key in args for key in _SOURCE_KEYS) != 1:
        raise InvalidJob(f"give exactly one of {', '.join(_SOURCE_KEYS)}")
    args.choice("src_sys_format", ["json"], "json")
    mode = parse_load_mode(args, SAVE_MODES)
    export_path = args.text("export_path")
    export_only = export_path and "table_location" not in args and "table" not in args
    table = None if export_only else resolve_target_table(spark, args)
    if table and export_path and Storage(spark).is_within(table.data_path, export_path):
        raise InvalidJob(
            "export_path is replaced by every run, so it cannot hold the table"
        )
    if args.flag("send_once") and (
        mode != "append" or export_path or "answers_path" in args
    ):
        raise InvalidJob(
            "send_once is for requests whose answers are appended to a table"
        )
    should_infer_schema = args.flag("generate_schema", "table_schema" not in args)
    if should_infer_schema and "table_schema" in args:
        raise InvalidJob("give table_schema or generate_schema, not both")
    return ServiceLoad(
        _build_api_source(args, fetcher),
        None if should_infer_schema else load_declared_schema(spark, args),
        table,
        table.location if table else export_path.rstrip("/") + "_calls",
        RowTransform.from_arguments(spark, args, "always"),
        mode,
        export_path,
        args.flag("strict", "api_url" in args),
        args.number("parse_tasks"),
    )


def _build_api_source(args: JobArguments, fetcher: Fetcher | None) -> ApiSource:
    """Build the API source, treating every parameter read from the environment as a secret."""
    if fetcher is None:
        fetcher = Fetcher(
            HttpClient(args.number("timeout_seconds", HttpClient.timeout_seconds))
        )
    params = args.mapping("params")
    keep_columns = args.names("keep_columns")
    env_params = [
        name for name, value in params.items() if resolve_secret(value) != value
    ]
    if unsafe_columns := {"params", "headers"}.intersection(
        map(str.lower, keep_columns)
    ):
        raise InvalidJob(
            f"keep_columns cannot land {min(unsafe_columns)}, which may hold a secret"
        )
    return ApiSource(
        path=args.text("answers_path") or args.text("requests_path"),
        url=args.text("api_url"),
        fetcher=None if "answers_path" in args else _configure_fetcher(fetcher, args),
        filter=args.text("filter"),
        keep=keep_columns,
        secret_params=(
            *fetcher.secret_params,
            *args.names("secret_params"),
            *env_params,
        ),
        send_once=args.flag("send_once"),
    )


def _configure_fetcher(fetcher: Fetcher, args: JobArguments) -> Fetcher:
    params = args.mapping("params")
    headers = args.mapping("headers")
    return replace(
        fetcher,
        params={
            **fetcher.params,
            **{name: resolve_secret(value) for name, value in params.items()},
        },
        headers={
            **fetcher.headers,
            **{name: resolve_secret(value) for name, value in headers.items()},
        },
        tasks=1 if "api_url" in args else args.number("fetch_tasks", fetcher.tasks),
        requests_per_task=args.number("requests_per_task", fetcher.requests_per_task),
        retries=args.number("retries", fetcher.retries, least=0),
        pause_seconds=args.number(
            "retry_pause_ms", 1000 * fetcher.pause_seconds, least=0
        )
        / 1000,
    )
