"""Track high watermarks (the largest cursor value loaded) and find rows incremental loads miss."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, lit, when
from pyspark.sql.types import DataType, NullType, TimestampType

from quayload.functions.names import column, find_column
from quayload.operators.versions import compare_snapshots, get_latest_per_key

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX"


@dataclass(frozen=True)
class Watermark:
    """A typed cursor value. If ``text`` is None, the watermark is unset and imposes no lower bound.

    The value is stored as text because a Python datetime would pass through the local time zone.
    It is cast back to a literal, which Spark pushes down to Parquet scans and database queries.
    """

    text: str | None = None
    data_type: DataType = NullType()

    @classmethod
    def of(cls, df: DataFrame, cursor: str) -> Watermark:
        """Build a watermark from a column's non-null maximum. Accepts its raw or cleaned name."""
        name = find_column(df.columns, cursor)
        data_type = df.schema[name].dataType
        return cls(
            df.agg(format_watermark(F.max(column(name)), data_type)).first()[0],
            data_type,
        )

    @property
    def value(self) -> Column:
        return lit(self.text).cast(self.data_type)

    def is_below(self, cursor: Column) -> Column:
        """Return whether the watermark is strictly below ``cursor``. Null cursors never match."""
        return cursor.isNotNull() if self.text is None else cursor > self.value

    def reaches_back_to(self, cursor: Column, lookback: timedelta | int) -> Column:
        """Return whether ``cursor`` is at or above the watermark minus ``lookback``."""
        if self.text is None:
            return cursor.isNotNull()
        return cursor >= self.less(lookback)

    def less(self, lookback: timedelta | int) -> Column:
        return (self.value - lit(lookback)).cast(self.data_type)


def format_watermark(value: Column, data_type: DataType) -> Column:
    """Format a cursor value as the text stored in a `Watermark`."""
    is_timestamp = isinstance(data_type, TimestampType)
    return (
        date_format(value, _TIMESTAMP_FORMAT) if is_timestamp else value.cast("string")
    )


def reconcile(
    versions_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    cursor: str,
    watermark: Watermark,
) -> DataFrame:
    """Return one row per key whose latest loaded version differs from the source.

    ``problem`` is 'missing', 'stale' or 'deleted'. ``cause`` explains why the load starting from
    ``watermark`` skipped the source row: 'null_cursor', 'tie' or 'below_mark'. It is
    'above_mark' for a row that has changed since that load, and null for a deleted row.
    """
    changes_df = compare_snapshots(
        get_latest_per_key(versions_df, keys, [cursor]), source_df, keys
    )
    change_type = col("change_type")
    source_cursor = col("new")[cursor]
    problem = when(change_type == "insert", "missing").when(
        change_type == "update", "stale"
    )
    cause = (
        when(source_cursor.isNull(), "null_cursor")
        .when(watermark.is_below(source_cursor), "above_mark")
        .when(source_cursor == watermark.value, "tie")
        .otherwise("below_mark")
    )
    return changes_df.select(
        *map(column, keys),
        problem.otherwise("deleted").alias("problem"),
        when(change_type != "delete", cause).alias("cause"),
        source_cursor.alias("source_update"),
        col("old")[cursor].alias("target_update"),
    )
