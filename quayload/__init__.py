"""Ingest files, database queries, message topics and API responses into tables with Spark."""

from quayload.errors import (
    BadColumnNames,
    InvalidJob,
    LoadError,
    RequestFailed,
    ReusedName,
    SchemaMismatch,
    TableExists,
    UnfinishedLoad,
    UnsafeWrite,
)
from quayload.operators.columns import clean_columns, map_columns
from quayload.operators.flatten import flatten
from quayload.plans.runner import plan_job, run_job, run_jobs
from quayload.sinks.catalog import TableName
from quayload.sinks.incremental import IncrementalTable
from quayload.sinks.keyed import KeyedTable
from quayload.sinks.table import Table
from quayload.sources.files import FileSource

__all__ = [
    "BadColumnNames",
    "FileSource",
    "IncrementalTable",
    "InvalidJob",
    "KeyedTable",
    "LoadError",
    "RequestFailed",
    "ReusedName",
    "SchemaMismatch",
    "Table",
    "TableExists",
    "TableName",
    "UnfinishedLoad",
    "UnsafeWrite",
    "clean_columns",
    "flatten",
    "map_columns",
    "plan_job",
    "run_job",
    "run_jobs",
]
