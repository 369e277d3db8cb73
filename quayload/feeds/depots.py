"""Depot feeds: cold-store meter readings as JSON Lines, and unstructured logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, coalesce, col, lit, regexp_extract

from quayload.feeds.inputs import schema_file

METER_JOB = {
    "source_system": "file",
    "src_sys_format": "json",
    "multi_line": False,
    "table_schema": schema_file("meter"),
}
INCREMENTAL_METER_JOB = {
    **METER_JOB,
    "outputmode": "incremental",
    "incremental_column": "read_at",
}
LOG_JOB = {"source_system": "file", "src_sys_format": "text"}

# Inbox file names are prefixed with their delivery id.
FILE_ID_PATTERN = r"^(-?\d+)_"


def format_meter_readings(readings: DataFrame) -> DataFrame:
    """Format ``volts`` as a comma-separated string, for tools that do not support arrays."""
    return readings.withColumn(
        "volts", array_join(col("volts").cast("array<string>"), ",")
    )


def reconcile_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the loaded line count and current location of each file.

    ``lines`` must have a ``file_id`` column; ``files`` must have ``name`` and ``place`` columns.
    """
    line_counts = lines.groupBy(col("file_id").cast("bigint").alias("file_id")).count()
    file_id = regexp_extract("name", FILE_ID_PATTERN, 1).cast("bigint")
    return (
        files.withColumn("file_id", file_id)
        .join(line_counts, "file_id", "full")
        .select("file_id", coalesce("count", lit(0)).alias("landed_lines"), "place")
    )
