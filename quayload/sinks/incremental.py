"""Incrementally load new rows into a table from any batch source.

The watermark is computed from the table on every run and never stored, so it always matches the
data. Appends are atomic, so a failed run cannot leave a watermark that skips rows.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quayload.errors import InvalidJob
from quayload.functions.names import column, find_column
from quayload.operators.marks import Watermark
from quayload.operators.versions import anti_join_on_keys
from quayload.session import empty_dataframe
from quayload.sinks.catalog import TableName
from quayload.sinks.staging import Load
from quayload.sinks.table import Table

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class IncrementalTable:
    """A table loaded by appending source rows above its watermark (its maximum cursor value).

    Without a lookback, a load misses rows whose cursor is null or is at or below the watermark.
    Deletes are not captured. A row whose cursor advances is appended as a second version.

    Attributes:
        lookback: For late-arriving data: also reread this far below the watermark, and insert
            rows whose key is not yet in the table. Intended for immutable rows.
        keys: The columns that identify a row; required with a lookback.
    """

    table: Table
    cursor: str
    lookback: timedelta | int | None = None
    keys: Sequence[str] = ()

    def __post_init__(self):
        if self.lookback is not None and not self.keys:
            raise InvalidJob(
                "a lookback needs key columns to recognise rows that have landed"
            )

    def load(
        self, source_df: DataFrame, where: str | None = None, load: Load | None = None
    ) -> Watermark:
        """Append the source's new rows and return the watermark that the run started from.

        ``where`` is an additional SQL filter, ignored if None or blank.
        """
        self.require_fitting(source_df.schema)
        watermark = self.mark(source_df.sparkSession)
        if where and where.strip():
            source_df = source_df.filter(where)
        self.append(
            source_df.filter(self.is_due(source_df.columns, watermark)), watermark, load
        )
        return watermark

    def mark(self, spark: SparkSession) -> Watermark:
        """Return the watermark, which is empty if the table is missing or has no cursor values."""
        self.table.recover(spark)
        return (
            Watermark.of(self.table.read(spark), self.cursor)
            if self.table.exists(spark)
            else Watermark()
        )

    def require_fitting(self, schema: StructType) -> None:
        """Validate the lookback against the cursor's data type, even before a watermark exists."""
        cursor_field = schema[find_column(schema.names, self.cursor)]
        compatible_types = (
            _TIME_TYPES if isinstance(self.lookback, timedelta) else NumericType
        )
        if self.lookback is not None and not isinstance(
            cursor_field.dataType, compatible_types
        ):
            raise InvalidJob(
                f"a lookback of {self.lookback} does not fit {cursor_field.simpleString()}"
            )

    def is_due(self, columns: Sequence[str], watermark: Watermark) -> Column:
        """Return the predicate that selects the rows to read, given the watermark and lookback."""
        cursor = column(find_column(columns, self.cursor))
        if self.lookback is None:
            return watermark.is_below(cursor)
        return watermark.reaches_back_to(cursor, self.lookback)

    def append(
        self, df: DataFrame, watermark: Watermark, load: Load | None = None
    ) -> None:
        """Append an incremental batch, checking for existing keys only in the lookback window."""
        if self.lookback is not None and watermark.text is not None:
            existing_df = self.table.read(df.sparkSession)
            df = anti_join_on_keys(
                df,
                existing_df.filter(self.is_due(existing_df.columns, watermark)),
                self.keys,
            )
        self.table.write(df, "append", load or Load("incremental"))


def read_watermarks(
    spark: SparkSession, table: Table | TableName, cursor_schema: StructType
) -> DataFrame:
    """Return one row with the maximum of each cursor column, or nulls if the table is missing.

    The table may be given by location or by name. Like `Table.read`, this rejects a table with a
    partially committed load.
    """
    if isinstance(table, Table):
        table.require_whole(spark)
    elif data_path := table.location(spark):
        Table(posixpath.dirname(data_path)).require_whole(spark)
    df = (
        table.read(spark)
        if table.exists(spark)
        else empty_dataframe(spark, cursor_schema)
    )
    return df.agg(*[F.max(column(name)).alias(name) for name in cursor_schema.names])
