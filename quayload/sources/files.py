"""Batch and streaming readers for files in any installed format."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    timestamp_millis,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from quayload.functions.delimited import (
    CSV_DIALECT,
    float_fields,
    floats_as_text,
    parse_float,
)
from quayload.functions.json_text import (
    CORRUPT_RECORD_COLUMN,
    is_json_object,
    with_corrupt_record_field,
)
from quayload.functions.names import column
from quayload.functions.times import STRICT_DATE_OPTIONS
from quayload.operators.documents import parse_documents
from quayload.sources.archive import build_file_manifest, strip_claim_prefix
from quayload.sources.formats import ANY_FILE_AGE, Reader, resolve_provider
from quayload.sources.listing import (
    infer_partition_types,
    extract_partition_value,
    list_input_files,
    open_as_binary,
    open_files,
    path_relative_to,
    root_folder,
    percent_decode,
)

_URI_COLUMN = "_file_uri"
_DEFAULT_OPTIONS = {
    "csv": CSV_DIALECT,
    "json": {"multiLine": "true", **STRICT_DATE_OPTIONS},
}


@dataclass(frozen=True)
class FileSource:
    """A source that recursively reads a file, directory or glob.

    Each ``name=value`` directory adds a partition column, using the type declared in the schema
    if there is one. As in Spark, files and directories starting with ``.`` or ``_`` are ignored.

    Attributes:
        schema: The declared schema. If omitted, CSV and JSON types are inferred and
            self-describing formats use their embedded schema. Text always has a single
            ``value`` column.
        options: Spark reader options. JSON is read as one document per file unless
            ``multiLine`` is false. ``mode`` works as in Spark; by default a missing or mistyped
            value nulls only that field, and a malformed JSON document or line yields one null row.
        name_columns: Columns to add, each mapped to a regex whose first capture group is
            extracted from the file name.
        path_column: Optional column for the file's path relative to the root.
        number_column: Optional column for a record's 1-based position in its JSON document.
    """

    path: str
    format: str
    schema: StructType | None = None
    options: Mapping[str, object] = field(default_factory=dict)
    name_columns: Mapping[str, str] = field(default_factory=dict)
    path_column: str | None = None
    number_column: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the existing files as a batch."""
        if self.format == "delta":
            return self._open(spark, spark.read, None).drop(_URI_COLUMN)
        root = root_folder(spark, self.path)
        df = self._load(spark, spark.read, self.schema)
        partition_types = infer_partition_types(
            _select_relative_paths(list_input_files(df), root)
        )
        if (data_schema := _drop_fields(self.schema, partition_types)) != self.schema:
            df = self._load(spark, spark.read, data_schema)
        return self._with_origin(df, _relative_file_path(root), partition_types)

    def read_if_any(self, spark: SparkSession) -> DataFrame | None:
        """Like `read`, but return None if the schema must be inferred and there are no files."""
        if (
            self.schema is None
            and self.format != "text"
            and self.files(spark).isEmpty()
        ):
            return None
        return self.read(spark)

    def files(self, spark: SparkSession, df: DataFrame | None = None) -> DataFrame:
        """List file paths relative to the root in a ``name`` column.

        If ``df``, a result of `read`, is given, list its input files instead of the current ones.
        """
        files_df = list_input_files(self._as_binary(spark) if df is None else df)
        return _select_relative_paths(files_df, root_folder(spark, self.path))

    def versions(self, spark: SparkSession) -> DataFrame:
        """Return `files` with ``length`` and ``modified`` columns, both null for empty files."""
        files_df = self._as_binary(spark)
        name = path_relative_to(root_folder(spark, self.path), col("path")).alias(
            "name"
        )
        non_empty_df = files_df.select(
            name, "length", col("modificationTime").alias("modified")
        )
        return self.files(spark, files_df).join(non_empty_df, "name", "left")

    def stream(
        self, spark: SparkSession, claimed: bool = False, **options: object
    ) -> DataFrame:
        """Stream files as they arrive, regardless of age. Spark reads each path only once.

        Partition columns are discovered only at startup. If ``claimed`` is set, the claim prefix
        is stripped so that files are reported under their original names.
        """
        partition_types = infer_partition_types(self.files(spark))
        schema = (
            self.schema or self._open(spark, spark.read, None).drop(_URI_COLUMN).schema
        )
        reader = spark.readStream.options(**ANY_FILE_AGE, **options)
        df = self._load(spark, reader, _drop_fields(schema, partition_types))
        path = _relative_file_path(root_folder(spark, self.path))
        return self._with_origin(
            df, strip_claim_prefix(path) if claimed else path, partition_types
        )

    @property
    def _settings(self) -> dict[str, str]:
        defaults = {
            **_DEFAULT_OPTIONS.get(self.format, {}),
            "inferSchema": self.schema is None,
        }
        merged = {
            **defaults,
            **self.options,
            "recursiveFileLookup": self.format != "delta",
        }
        return {
            key.lower(): str(value).lower() if isinstance(value, bool) else str(value)
            for key, value in merged.items()
        }

    def _as_binary(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("binaryFile").options(**self._settings)
        return open_files(spark, reader, self.path)

    def _load(
        self, spark: SparkSession, reader: Reader, schema: StructType | None
    ) -> DataFrame:
        options = self._settings
        is_permissive = (
            schema and options.get("mode", "permissive").lower() == "permissive"
        )
        if is_permissive and self.format == "csv":
            return self._csv_lines(spark, reader, schema)
        if is_permissive and self.format == "json" and "encoding" not in options:
            if options["multiline"].lower() == "true":
                return self._json_documents(spark, reader, schema)
            return self._json_lines(spark, reader, schema)
        return self._open(spark, reader, schema)

    def _open(
        self, spark: SparkSession, reader: Reader, schema: StructType | None
    ) -> DataFrame:
        reader = reader.format(resolve_provider(spark, self.format)).options(
            **self._settings
        )
        if schema and self.format != "text":
            reader = reader.schema(schema)
        return _with_uri(open_files(spark, reader, self.path))

    def _csv_lines(
        self, spark: SparkSession, reader: Reader, schema: StructType
    ) -> DataFrame:
        df = self._open(spark, reader, floats_as_text(schema))
        floats = float_fields(schema).items()
        return df.withColumns(
            {name: parse_float(column(name), dtype) for name, dtype in floats}
        )

    def _json_documents(
        self, spark: SparkSession, reader: Reader, schema: StructType
    ) -> DataFrame:
        """Read each file as text and parse it as one JSON document.

        Spark's multi-line reader can silently return partial results for a malformed file.
        """
        options = self._settings
        number_col = self.number_column
        reader = reader.format("text").options(**options, wholetext=True)
        files_df = _with_uri(open_files(spark, reader, self.path))
        return parse_documents(
            files_df, "value", schema, number_column=number_col, options=options
        )

    def _json_lines(
        self, spark: SparkSession, reader: Reader, schema: StructType
    ) -> DataFrame:
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT_RECORD_COLUMN)
        df = self._open(spark, reader, with_corrupt_record_field(schema))
        is_malformed = col(CORRUPT_RECORD_COLUMN).isNotNull() & ~is_json_object(
            col(CORRUPT_RECORD_COLUMN)
        )
        values = {
            name: when(~col(CORRUPT_RECORD_COLUMN), column(name))
            for name in schema.names
        }
        return (
            df.withColumn(CORRUPT_RECORD_COLUMN, is_malformed)
            .withColumns(values)
            .drop(CORRUPT_RECORD_COLUMN)
        )

    def _with_origin(
        self, df: DataFrame, path: Column, partition_types: Mapping[str, str]
    ) -> DataFrame:
        declared_types = {f.name: f.dataType for f in self.schema or []}
        new_columns = {
            name: extract_partition_value(path, lit(name)).try_cast(
                declared_types.get(name, dtype)
            )
            for name, dtype in partition_types.items()
        }
        for col_name, pattern in self.name_columns.items():
            new_columns[col_name] = nullif(
                regexp_extract(_file_name(path), pattern, 1), lit("")
            )
        if self.path_column:
            new_columns[self.path_column] = path
        return df.withColumns(new_columns).drop(_URI_COLUMN)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read whole files, one row per file.

    Returns ``file_id``, ``file_name``, ``arrived_at`` and ``file_content``, for operators that
    need a file's header, line numbers or checksum. The ID is a hash of the path and modification
    time, so a reused file name gets a new ID.
    """
    root = root_folder(spark, path)
    files_df = open_as_binary(spark, path)
    non_empty_df = files_df.select(
        path_relative_to(root, col("path")), "modificationTime", "content"
    )
    # Spark returns no rows for empty files, so add them from the manifest.
    empty_files_df = build_file_manifest(
        _select_relative_paths(list_input_files(files_df), root), root
    ).filter("size = 0")
    empty_files_df = empty_files_df.select(
        "name", timestamp_millis(expr("modified_ns div 1000000")), lit(b"")
    )
    all_files_df = non_empty_df.union(empty_files_df).toDF(
        "name", "arrived_at", "content"
    )
    return all_files_df.select(
        xxhash64(lit(root), "name", "arrived_at").alias("file_id"),
        _file_name(col("name")).alias("file_name"),
        "arrived_at",
        col("content").cast("string").alias("file_content"),
    )


def _with_uri(df: DataFrame) -> DataFrame:
    return df.withColumn(_URI_COLUMN, col("_metadata.file_path"))


def _relative_file_path(root: str) -> Column:
    return path_relative_to(root, percent_decode(col(_URI_COLUMN)))


def _select_relative_paths(files_df: DataFrame, root: str) -> DataFrame:
    return files_df.select(path_relative_to(root, col("path")).alias("name"))


def _file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def _drop_fields(
    schema: StructType | None, names: Mapping[str, str]
) -> StructType | None:
    return schema and StructType([f for f in schema if f.name not in names])
