"""Storage layout metadata for a table."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql.types import StructField, StructType

from quayload.errors import SchemaMismatch
from quayload.sinks.csv_export import (
    LOSSLESS_CSV_OPTIONS,
    MICROSECOND_TIMESTAMP_OPTIONS,
)

# Formats stored as plain files in a directory. Others, such as Delta, have a transaction log.
PLAIN_FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet", "text")


def format_options(table_format: str) -> dict[str, str]:
    """Return the options used to write, read and register tables of the given format."""
    return {"csv": LOSSLESS_CSV_OPTIONS, "json": MICROSECOND_TIMESTAMP_OPTIONS}.get(
        table_format, {}
    )


@dataclass(frozen=True)
class TableLayout:
    """A table's format, schema and partition columns.

    Stored in a sidecar file, because plain data files record neither the partition column types
    nor the schema of an empty table.
    """

    format: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, table_format: str, schema: StructType, partition_by: tuple[str, ...]
    ) -> TableLayout:
        """Build the layout as Spark reads it back: all fields nullable, partition columns last."""
        if missing := [name for name in partition_by if name not in schema.names]:
            raise SchemaMismatch(f"the rows lack the partition column {missing[0]!r}")
        names = [name for name in schema.names if name not in partition_by] + list(
            partition_by
        )
        fields = [StructField(name, schema[name].dataType) for name in names]
        return cls(table_format, StructType(fields).toNullable(), partition_by)

    @classmethod
    def from_json(cls, text: str) -> TableLayout:
        metadata = json.loads(text)
        schema = StructType.fromJson(metadata["schema"])
        return cls(metadata["format"], schema, tuple(metadata["partition_by"]))

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()})

    @property
    def is_plain_files(self) -> bool:
        return self.format in PLAIN_FILE_FORMATS
