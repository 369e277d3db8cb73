"""Tariff feed: pipe-delimited files with header drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayload.feeds.inputs import (
    load_declared_schema,
    mapping_file,
    read_input,
    read_input,
    schema_file,
)
from quayload.feeds.workspace import Workspace
from quayload.operators.columns import clean_columns
from quayload.operators.headers import align_by_header, audit_headers, infer_field_types

DELIMITER = "|"

TARIFF_JOB = {
    "source_system": "file",
    "src_sys_format": "csv",
    "header": True,
    "delimiter": DELIMITER,
    "table_schema": schema_file("tariff"),
    "column_mapping_path": mapping_file("tariff"),
}


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each input header field, its cleaned name and whether that name is valid for a load."""
    return audit_headers(read_input(spark, data_dir, "tariff_files"), DELIMITER)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field types of each header layout, as a starting point for a schema file."""
    return infer_field_types(read_input(spark, data_dir, "tariff_files"), DELIMITER)


def align_drifting_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all layouts into one table by header name, including the optional fuel surcharge."""
    files = read_input(spark, data_dir, "tariff_files").select(
        "file_id", "file_content"
    )
    schema = load_declared_schema(spark, "tariff").add("Fuel %", "double")
    table = Workspace.new(spark).table("tariffs")
    table.write(clean_columns(align_by_header(files, schema, DELIMITER)))
    return table.read(spark)
