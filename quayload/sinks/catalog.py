"""Catalog entries for target tables. Names are always qualified; the session never runs ``USE``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from quayload.errors import UnsafeWrite
from quayload.functions.names import quote
from quayload.sinks.layout import TableLayout, format_options
from quayload.sources.formats import resolve_provider
from quayload.storage import NULL_PARTITION_VALUE, Storage


@dataclass(frozen=True)
class TableName:
    """A table identifier. Parts set to None default to the session's current catalog or database."""

    table: str
    database: str | None = None
    catalog: str | None = None

    def __str__(self) -> str:
        return ".".join(filter(None, [self._namespace, quote(self.table)]))

    @property
    def _namespace(self) -> str:
        database = self.database or (self.catalog and "default")
        return ".".join(quote(part) for part in (self.catalog, database) if part)

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(str(self))

    def refresh(self, spark: SparkSession) -> None:
        """Invalidate the session's cached file listing for this table."""
        spark.catalog.refreshTable(str(self))

    def read(self, spark: SparkSession) -> DataFrame:
        """Refresh and read the table, including rows written directly to its location."""
        self.refresh(spark)
        return spark.table(str(self))

    def create_database(self, spark: SparkSession, location: str | None = None) -> None:
        """Create the database if it does not exist, by default in the warehouse directory."""
        if self._namespace and not spark.catalog.databaseExists(self._namespace):
            location_clause = " LOCATION :path" if location else ""
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self._namespace}{location_clause}",
                {"path": location},
            )

    def location(self, spark: SparkSession) -> str | None:
        """Return the table's storage location, or None if it is a view or does not exist."""
        return self._details(spark).get("Location") if self.exists(spark) else None

    def is_at(self, spark: SparkSession, path: str) -> bool:
        storage = Storage(spark)
        location = self.location(spark)
        return location is not None and storage.qualify(location) == storage.qualify(
            path
        )

    def require_free_or_at(self, spark: SparkSession, path: str) -> None:
        """Raise `UnsafeWrite` if the name is already registered for data at another location."""
        if self.exists(spark) and not self.is_at(spark, path):
            raise UnsafeWrite(f"the name {self} is taken by data that is not at {path}")

    def register(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        """Register an external table at ``path``, or refresh the table if it already exists."""
        if self.exists(spark):
            self.refresh(spark)
            return
        self.create_database(spark)
        statement = f"CREATE TABLE {self} {_definition(spark, layout)} LOCATION :path"
        options = format_options(layout.format)
        spark.sql(statement, {"path": Storage(spark).qualify(path), **options})
        self.sync_partitions(spark, layout)

    def sync_partitions(self, spark: SparkSession, layout: TableLayout) -> None:
        """Sync the catalog's partitions with storage. This requires listing the whole table."""
        if layout.is_plain_files and layout.partition_by:
            spark.sql(f"REPAIR TABLE {self} SYNC PARTITIONS")

    def add_partitions(
        self, spark: SparkSession, partition_dirs: Sequence[str]
    ) -> None:
        """Register partitions from directory paths such as ``day=2025-03-01/depot=7``."""
        if partition_dirs:
            clauses = " ".join(map(_partition_clause, partition_dirs))
            spark.sql(f"ALTER TABLE {self} ADD IF NOT EXISTS {clauses}")

    def drop(self, spark: SparkSession) -> None:
        """Drop the catalog entry only. Reject managed tables, whose data would also be deleted."""
        if self.exists(spark):
            if self._details(spark).get("Type") != "EXTERNAL":
                raise UnsafeWrite(f"dropping {self} would delete its data")
            spark.sql(f"DROP TABLE {self}")

    def _details(self, spark: SparkSession) -> dict[str, str]:
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {self}").collect()
        return {row.col_name: row.data_type for row in rows}


def _partition_clause(folder: str) -> str:
    def format_assignment(segment: str) -> str:
        name, value = map(unquote, segment.split("=", 1))
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{")
        return f"{quote(name)} = " + (
            "NULL" if value == NULL_PARTITION_VALUE else f"'{escaped}'"
        )

    return f"PARTITION ({', '.join(map(format_assignment, folder.split('/')))})"


def _definition(spark: SparkSession, layout: TableLayout) -> str:
    """Build the ``CREATE TABLE`` definition, with a named parameter for each format option."""
    using_clause = f"USING {resolve_provider(spark, layout.format)}"
    if not layout.is_plain_files:
        return using_clause
    clauses = [f"({layout.schema.toDDL()})", using_clause]
    if options := format_options(layout.format):
        options_sql = ", ".join(f"{quote(key)} = :{key}" for key in options)
        clauses.append(f"OPTIONS ({options_sql})")
    if layout.partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quote, layout.partition_by))})")
    return " ".join(clauses)
