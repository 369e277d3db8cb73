"""Export DataFrames as CSV that other tools can read losslessly."""

from __future__ import annotations

from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from quayload.errors import UnsafeWrite
from quayload.functions.names import column
from quayload.storage import Storage, holds_data

ROWS_PER_FILE = 2_000_000

# Spark writes timestamps with millisecond precision by default.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# RFC 4180 quoting, for reading and writing. By default Spark escapes with a backslash, trims
# whitespace on write and normalises line endings inside quoted fields on read.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **MICROSECOND_TIMESTAMP_OPTIONS,
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Overwrite a directory with UTF-8 CSV files, each with a header, written by the executors.

    Nulls are written as empty fields and nested values as JSON strings. Rows per file are capped,
    because multiline CSV is not splittable and each file must be read by a single task.

    Raises:
        UnsafeWrite: If the directory contains anything other than a previous export.
    """
    for name in filter(holds_data, Storage(df.sparkSession).children(path)):
        if not fnmatch(name, "part-*.csv"):
            raise UnsafeWrite(f"an export would replace {path}, which holds {name}")
    nested_types = (ArrayType, MapType, StructType)
    json_columns = {
        field.name: to_json(column(field.name))
        for field in df.schema
        if isinstance(field.dataType, nested_types)
    }
    writer = df.withColumns(json_columns).write.options(**LOSSLESS_CSV_OPTIONS)
    if len(df.columns) == 1:
        # A single empty field would produce a blank line, which readers skip.
        writer = writer.option("nullValue", '""')
    writer.option("maxRecordsPerFile", rows_per_file).csv(path, mode="overwrite")


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by `write_csv`. Empty strings are read as null."""
    return spark.read.schema(schema).options(**LOSSLESS_CSV_OPTIONS).csv(path)
