"""Read the result of a SQL query over JDBC, optionally using parallel connections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quayload.functions.names import column, find_column
from quayload.operators.marks import Watermark, format_watermark
from quayload.session import empty_dataframe
from quayload.sources.dialect import Dialect
from quayload.sources.ranges import RangeColumn, balanced_ranges, equal_width_ranges

FILTER_PLACEHOLDER = "{filter}"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. Fields that may contain credentials are excluded from ``repr``."""

    url: str = field(repr=False)
    driver: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def properties(self) -> dict[str, str]:
        """Spark's JDBC options. Without a fetch size, some drivers buffer the whole result set."""
        settings = {"driver": self.driver, "user": self.user, "password": self.password}
        provided_settings = {
            key: value for key, value in settings.items() if value is not None
        }
        return {"fetchsize": "10000", **provided_settings, **self.options}


@dataclass(frozen=True)
class SplitConfig:
    """Partitioning settings for a parallel JDBC read. Column names use the database's syntax.

    Attributes:
        column: The numeric, date or timestamp column to range-partition on; ideally indexed.
        connections: The maximum number of concurrent connections.
        balanced: Partition by quantiles rather than into equal-width ranges. This costs one
            parallel scan of the partition column.
        tiebreak: A second such column, like the primary key, used to split skewed values.
        bounds_query: A cheaper query returning those columns, used to compute partition bounds.
            This avoids rerunning a large join on the database.
    """

    column: str
    connections: int
    balanced: bool = False
    tiebreak: str | None = None
    bounds_query: str | None = None


@dataclass(frozen=True)
class QuerySource:
    """A query in the database's own dialect, with an optional filter.

    The filter applies to the result's columns. If the query contains `FILTER_PLACEHOLDER`, the
    filter is substituted there instead and can reference any column of the query's tables.
    """

    database: Database
    query: str
    filter: str | None = None
    split: SplitConfig | None = None

    @property
    def relation(self) -> str:
        """The filtered query as a derived table. Nesting makes any ``WHERE`` or ``OR`` safe."""
        condition = (self.filter or "").strip()
        if FILTER_PLACEHOLDER in self.query:
            return _as_subquery(
                self.query.replace(FILTER_PLACEHOLDER, f"({condition or '1 = 1'}\n)")
            )
        if condition:
            return f"(SELECT * FROM {_as_subquery(self.query)} WHERE {condition}\n) filtered_rows"
        return _as_subquery(self.query)

    def schema(self, spark: SparkSession) -> StructType:
        """Return the result schema reported by the database, without reading any rows."""
        return self._open(spark, self.relation).schema

    def read(self, spark: SparkSession, condition: Column | None = None) -> DataFrame:
        """Read the rows matching ``condition``, which Spark pushes down to the database."""
        condition = lit(True) if condition is None else condition
        if not self._is_split:
            return self._open(spark, self.relation).filter(condition)
        key = RangeColumn.find(self.schema(spark), self.split.column)
        bounds_df = self._summary(
            spark, self._planning_relation, _min_max_expressions(key)
        )
        return self._in_ranges(
            spark, key, bounds_df.select(_min_max_ordinals(key)).first(), condition
        )

    def read_above(
        self,
        spark: SparkSession,
        cursor: str,
        watermark: Watermark,
        lookback: timedelta | int | None = None,
    ) -> DataFrame:
        """Read rows above the watermark, or at most ``lookback`` below it, up to the max cursor.

        A single query fetches the max cursor and the partition key bounds of the pending rows.
        Partitions are read at different times, so without a shared upper bound a later read could
        advance the watermark past rows committed in the meantime to an already-read partition.
        If there are no pending rows, no partitions are read.
        """
        schema = self.schema(spark)
        dialect = Dialect(spark, self.database.url)
        name = find_column(schema.names, cursor)
        cursor_col = column(name)
        data_type = schema[name].dataType
        quoted_name = dialect.quote(name)
        condition = watermark.is_below(cursor_col)
        condition_sql = f"{quoted_name} IS NOT NULL"
        if watermark.text is not None and lookback is None:
            condition_sql = f"{quoted_name} > {dialect.literal(watermark)}"
        elif watermark.text is not None:
            lower_bound = Watermark.of(
                spark.range(1).select(watermark.less(lookback).alias(name)), name
            )
            condition = cursor_col >= lower_bound.value
            condition_sql = f"{quoted_name} >= {dialect.literal(lower_bound)}"

        key = RangeColumn.find(schema, self.split.column) if self._is_split else None
        aggregates = {
            "top": f"MAX({quoted_name})",
            **(_min_max_expressions(key) if key else {}),
        }
        bounds_df = self._summary(
            spark, f"{self.relation} WHERE {condition_sql}", aggregates
        )
        bound_cols = [
            format_watermark(col("top"), data_type),
            *(_min_max_ordinals(key) if key else []),
        ]
        max_cursor, *key_bounds = bounds_df.select(bound_cols).first()
        if max_cursor is None:
            return empty_dataframe(spark, schema)
        condition &= cursor_col <= Watermark(max_cursor, data_type).value
        if key is None:
            return self._open(spark, self.relation).filter(condition)
        return self._in_ranges(spark, key, key_bounds, condition)

    @property
    def _is_split(self) -> bool:
        return self.split is not None and self.split.connections > 1

    @property
    def _planning_relation(self) -> str:
        return (
            _as_subquery(self.split.bounds_query)
            if self.split.bounds_query
            else self.relation
        )

    def _in_ranges(
        self,
        spark: SparkSession,
        key: RangeColumn,
        key_bounds: Sequence[int | None],
        condition: Column,
    ) -> DataFrame:
        split = self.split
        bounds = [bound for bound in key_bounds if bound is not None]

        def read_partitions(
            relation: str, predicates: list[str], row_filter: Column
        ) -> DataFrame:
            return (
                self._open(spark, relation, predicates)
                .filter(row_filter)
                .coalesce(split.connections)
            )

        predicates = equal_width_ranges(key, bounds, split.connections)
        if split.balanced:
            # The bounds query may lack the condition's columns, so use the key bounds as a proxy.
            bounded_predicates = [
                f"({predicate}) AND {key.within(bounds)}" for predicate in predicates
            ]
            row_filter = lit(True) if split.bounds_query else condition
            keys_df = read_partitions(
                self._planning_relation, bounded_predicates, row_filter
            )
            tiebreak = (
                RangeColumn.find(keys_df.schema, split.tiebreak)
                if split.tiebreak
                else None
            )
            predicates = balanced_ranges(keys_df, key, split.connections, tiebreak)
        return read_partitions(self.relation, predicates, condition)

    def _summary(
        self, spark: SparkSession, relation: str, aggregates: Mapping[str, str]
    ) -> DataFrame:
        """Compute the named aggregates in the database and return them as a single row."""
        select_list = ", ".join(
            f"{sql} AS figure_{name}" for name, sql in aggregates.items()
        )
        return self._open(
            spark, f"(SELECT {select_list} FROM {relation}) figures"
        ).toDF(*aggregates)

    def _open(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        url = self.database.url
        properties = self.database.properties
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties)


def _as_subquery(query: str) -> str:
    return f"({query.strip().rstrip(';')}\n) source_rows"


def _min_max_expressions(key: RangeColumn) -> dict[str, str]:
    return {"low": f"MIN({key.sql})", "high": f"MAX({key.sql})"}


def _min_max_ordinals(key: RangeColumn) -> list[Column]:
    return [replace(key, name=name).ordinal for name in _min_max_expressions(key)]
