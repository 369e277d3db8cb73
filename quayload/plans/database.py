"""Load the result of a database query, in full or incrementally from a high-water mark."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from quayload.errors import InvalidJob
from quayload.operators.columns import clean_columns
from quayload.plans.arguments import JobArguments
from quayload.plans.parts import (
    INCREMENTAL_KEYS,
    parse_cursor_type,
    resolve_incremental_target,
    parse_load_mode,
    resolve_target_table,
)
from quayload.session import is_jvm_timezone_utc
from quayload.sinks.incremental import IncrementalTable
from quayload.sinks.table import Table
from quayload.sources.database import Database, QuerySource, SplitConfig

log = logging.getLogger(__name__)

DEFAULT_CONNECTIONS = 8

DATABASE_KEYS = (
    "jdbc_url",
    "driver",
    "driver_class_path",
    "user",
    "password",
    "query",
    "filter",
    "reader_options",
    "split_column",
    "split_tiebreak",
    "split_balanced",
    "split_query",
    "connections",
    *INCREMENTAL_KEYS,
)


@dataclass(frozen=True)
class DatabaseLoad:
    """Loads a query result into a table with normalized column names.

    The filter and the high-water mark predicate are pushed down to the database.
    """

    source: QuerySource
    table: Table
    mode: str = "append"
    increment: IncrementalTable | None = None

    def run(self, spark: SparkSession) -> None:
        if self.increment is None:
            self.table.write(clean_columns(self.source.read(spark)), self.mode)
            return
        target = self.increment
        target.require_fitting(self.source.schema(spark))
        watermark = target.mark(spark)
        log.info("loading %s from the mark %s", self.table.location, watermark.text)
        incremental_df = self.source.read_above(
            spark, target.cursor, watermark, target.lookback
        )
        target.append(clean_columns(incremental_df), watermark)


def plan_database(spark: SparkSession, args: JobArguments) -> DatabaseLoad:
    """Build the plan for a database job. Spark infers the SQL dialect from the JDBC URL."""
    args.allow_only(DATABASE_KEYS)
    is_ntz_cursor = parse_cursor_type(args) == "DATETIME"
    if is_ntz_cursor and not is_jvm_timezone_utc(spark):
        # Spark would apply a time zone shift to source values but not the watermark, skipping rows.
        raise InvalidJob(
            "a DATETIME cursor needs all JVMs to run with -Duser.timezone=UTC"
        )
    database = Database(
        args.required("jdbc_url"),
        args.text("driver"),
        args.secret("user"),
        args.secret("password"),
        {
            "preferTimestampNTZ": str(is_ntz_cursor).lower(),
            **args.mapping("reader_options"),
        },
    )
    source = QuerySource(
        database, args.required("query"), args.text("filter"), _parse_split(args)
    )
    table = resolve_target_table(spark, args)
    mode = parse_load_mode(args)
    return DatabaseLoad(
        source, table, mode, resolve_incremental_target(args, table, mode)
    )


def _parse_split(args: JobArguments) -> SplitConfig | None:
    if "split_column" not in args:
        return None
    return SplitConfig(
        args.text("split_column"),
        args.number("connections", DEFAULT_CONNECTIONS),
        args.flag("split_balanced", "split_tiebreak" in args),
        args.text("split_tiebreak"),
        args.text("split_query"),
    )
