"""Shared load plan components, built from job arguments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayload.errors import InvalidJob
from quayload.functions.names import clean_name
from quayload.operators.columns import clean_columns, map_columns
from quayload.operators.flatten import flatten, has_struct
from quayload.plans.arguments import JobArguments
from quayload.sinks.catalog import TableName
from quayload.sinks.incremental import IncrementalTable
from quayload.sinks.table import SAVE_MODES, Table
from quayload.sources.declarations import load_mapping, load_schema
from quayload.sources.formats import resolve_provider
from quayload.streaming.writer import AVAILABLE_NOW, Trigger

SHAPE_KEYS = ("flatten", "flatten_exclude", "column_mapping_path")
INCREMENTAL_KEYS = (
    "incremental_column",
    "inc_col_type",
    "lookback_hours",
    "key_columns",
)
TRIGGER_KEYS = ("trigger_type", "trigger_interval")

LOAD_MODES = (*SAVE_MODES, "incremental")
FLATTEN_RULES = ("auto", "always", "never")
TRIGGER_TYPES = ("availableNow", "processingTime")
DEFAULT_INTERVAL = "10 seconds"

# Supported SQL types for the cursor column: date/time types, then numeric and string types.
TIME_CURSOR_TYPES = ("DATE", "DATETIME", "TIMESTAMP")
OTHER_CURSOR_TYPES = (
    *("TINYINT", "SMALLINT", "MEDIUMINT", "INT", "INTEGER", "BIGINT", "LONG"),
    *("DECIMAL", "NUMERIC", "NUMBER", "DOUBLE"),
    *("CHAR", "VARCHAR", "STRING", "TEXT"),
)


@dataclass(frozen=True)
class RowTransform:
    """Flattens source rows, applies the column mapping, then normalizes column names.

    Attributes:
        flatten: 'always', 'never', or 'auto' to flatten only if a top-level column is a struct.
    """

    flatten: str = "never"
    exclude: tuple[str, ...] = ()
    mapping: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_arguments(
        cls, spark: SparkSession, args: JobArguments, default_flatten: str
    ) -> RowTransform:
        mapping_path = args.text("column_mapping_path")
        return cls(
            args.choice("flatten", FLATTEN_RULES, default_flatten),
            args.names("flatten_exclude"),
            load_mapping(spark, mapping_path) if mapping_path else {},
        )

    def mapped(self, df: DataFrame) -> DataFrame:
        """Apply flattening and the column mapping without normalizing column names."""
        if self.flatten == "always" or (
            self.flatten == "auto" and has_struct(df.schema)
        ):
            df = flatten(df, self.exclude)
        return map_columns(df, self.mapping) if self.mapping else df

    def apply(self, df: DataFrame) -> DataFrame:
        return clean_columns(self.mapped(df))


def resolve_target_table(spark: SparkSession, args: JobArguments) -> Table:
    """Return the target table. The catalog name ``default`` means the session's current catalog."""
    table_format = args.text("table_format", "parquet").lower()
    resolve_provider(spark, table_format)
    catalog = None if args.text("catalog") == "default" else args.text("catalog")
    name = (
        TableName(args.text("table"), args.text("db"), catalog)
        if "table" in args
        else None
    )
    return Table(
        args.required("table_location"), name, table_format, args.names("partition_by")
    )


def parse_load_mode(args: JobArguments, allowed: Sequence[str] = LOAD_MODES) -> str:
    """Parse the load mode. As in Spark, ``errorifexists`` is an alias for ``error``."""
    if args.text("outputmode", "").lower() == "errorifexists":
        return "error"
    return args.choice("outputmode", allowed, "append")


def load_declared_schema(spark: SparkSession, args: JobArguments) -> StructType:
    if "table_schema" not in args:
        raise InvalidJob("table_schema is required: this source needs a schema file")
    return load_schema(spark, args.text("table_schema"))


def parse_cursor_type(args: JobArguments) -> str | None:
    """Return the cursor's declared SQL type without length or precision, or None if unset."""
    if "inc_col_type" not in args:
        return None
    cursor_type = args.text("inc_col_type").partition("(")[0].strip().upper()
    if cursor_type not in (*TIME_CURSOR_TYPES, *OTHER_CURSOR_TYPES):
        raise InvalidJob(
            f"inc_col_type must be a SQL type, not {args.text('inc_col_type')!r}"
        )
    return cursor_type


def resolve_incremental_target(
    args: JobArguments, table: Table, mode: str
) -> IncrementalTable | None:
    """Return the incremental target table, or None if the load is not incremental.

    A load is incremental in 'incremental' mode, or in 'append' mode with a cursor column and type.
    """
    cursor_type = parse_cursor_type(args)
    has_cursor = "incremental_column" in args and cursor_type is not None
    if mode != "incremental" and not (mode == "append" and has_cursor):
        return None
    lookback_hours = args.number("lookback_hours", least=0)
    if lookback_hours is not None and cursor_type in OTHER_CURSOR_TYPES:
        raise InvalidJob(
            f"lookback_hours needs a date or time as cursor, not {cursor_type}"
        )
    return IncrementalTable(
        table,
        args.required("incremental_column"),
        lookback=None if lookback_hours is None else timedelta(hours=lookback_hours),
        keys=[clean_name(name) for name in args.names("key_columns")],
    )


def parse_stream_trigger(args: JobArguments) -> Trigger:
    if args.choice("trigger_type", TRIGGER_TYPES, "availableNow") == "availableNow":
        return AVAILABLE_NOW
    return Trigger(args.text("trigger_interval", DEFAULT_INTERVAL))


def apply_filter(df: DataFrame, condition: str | None) -> DataFrame:
    """Apply the job's Spark SQL filter expression, if any."""
    return df.filter(condition) if condition and condition.strip() else df
