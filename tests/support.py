"""Shared test helpers for Spark session setup, row comparison and test data creation."""

from __future__ import annotations

import itertools
import json
import os
import time
from collections import Counter
from collections.abc import Callable
from contextlib import AbstractContextManager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import DataType

from quayload.sources.topics import RECORD_SCHEMA
from quayload.storage import Storage

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)

# Tests run many tiny queries, so the optimising JIT compiler costs more than it saves.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def create_local_session(temp_dir: Path, cores: int = 4) -> SparkSession:
    """Create a local session with its checkpoint, warehouse and Derby files in ``temp_dir``."""
    java_options = f"{_FAST_STARTUP_JVM_OPTIONS} -Duser.timezone=UTC -Dderby.system.home={temp_dir}"
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.driver.extraJavaOptions", java_options)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def collect_sorted_rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted deterministically by their values."""
    table = df.toArrow() if isinstance(df, DataFrame) else df
    return sort_rows(
        zip(*[column.to_pylist() for column in table.columns], strict=True)
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, str(value)) for value in row])


def collect_sorted_values(df: DataFrame) -> list:
    """Collect the values of the first column, sorted with nulls last."""
    values = df.toArrow().column(0).to_pylist()
    return sorted(values, key=lambda value: (value is None, value))


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet files in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result.

    Row order is ignored, but duplicate counts must match.
    """
    actual = result_df.toArrow()
    expected = run_duckdb_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{actual.schema} is not {expected.schema}"
    actual_counts = Counter(collect_sorted_rows(actual))
    expected_counts = Counter(collect_sorted_rows(expected))
    extra = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert not extra and not missing, f"surplus rows: {extra}; lacking rows: {missing}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_plan_operators(df: DataFrame) -> Counter[str]:
    """Count physical plan operators by name, excluding those inside cached relations."""

    def get_operator_names(node) -> list[str]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_operator_names(node.initialPlan())
        children = map(node.children().apply, range(node.children().size()))
        return [
            node.nodeName(),
            *itertools.chain.from_iterable(map(get_operator_names, children)),
        ]

    return Counter(get_operator_names(df._jdf.queryExecution().executedPlan()))


def inject_task_failure(df: DataFrame, failing_id: int) -> DataFrame:
    """Return a DataFrame whose task fails on the row where ``id`` equals ``failing_id``."""
    failure = when(col("id") == failing_id, raise_error("made-up failure"))
    return df.withColumn("id", failure.otherwise(col("id")))


def fail_renames_after(max_renames: int) -> AbstractContextManager:
    """Return a context manager that makes ``Storage.rename`` fail after ``max_renames`` calls."""
    original_rename = Storage.rename
    attempts = itertools.count()

    def rename_or_fail(storage: Storage, source: str, destination: str) -> None:
        if next(attempts) >= max_renames:
            raise OSError("made-up outage")
        original_rename(storage, source, destination)

    return mock.patch.object(Storage, "rename", rename_or_fail)


def wait_until(predicate: Callable[[], bool], timeout_seconds: float = 60) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not predicate():
        assert (
            time.monotonic() < deadline
        ), f"still waiting after {timeout_seconds} seconds"
        time.sleep(0.1)


def write_files(directory: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    directory.mkdir(parents=True, exist_ok=True)
    return str(directory)


def list_data_files(directory: Path | str) -> list[Path]:
    """List data files recursively, skipping the hidden and metadata files Spark ignores."""
    paths = Path(directory).rglob("*")
    return sorted(path for path in paths if path.is_file() and path.name[0] not in "._")


def write_json(path: Path, content: object) -> str:
    path.write_text(json.dumps(content))
    return str(path)


def write_schema(directory: Path, ddl: str) -> str:
    return write_json(directory / "schema.json", DataType.fromDDL(ddl).jsonValue())


def make_kafka_record(
    value, offset=0, *, topic="t", partition=0, key=None, time="2025-03-01"
) -> tuple:
    """Build a Kafka record, encoding strings as UTF-8.

    Values other than str, bytes and None are serialised as JSON.
    """
    if not isinstance(value, (str, bytes, type(None))):
        value = json.dumps(value)
    key, value = (
        field.encode() if isinstance(field, str) else field for field in (key, value)
    )
    return key, value, topic, partition, offset, parse_utc(time), 0


def create_kafka_df(spark: SparkSession, records: list[tuple]) -> DataFrame:
    return spark.createDataFrame(records, RECORD_SCHEMA)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(data_type: pa.DataType) -> str:
        return "instant" if getattr(data_type, "tz", None) else str(data_type)

    return [(field.name, get_type_name(field.type)) for field in table.schema]
