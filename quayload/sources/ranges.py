"""Range-partition a JDBC read by a column, with one partition per connection.

Each partition is a SQL predicate. The predicates are mutually exclusive and exhaustive, so rows
inserted after the bounds were computed are neither missed nor duplicated.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, unix_date, unix_micros
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quayload.errors import InvalidJob
from quayload.functions.names import column, find_column
from quayload.operators.profile import quantile_bounds

_EPOCH = datetime(1970, 1, 1)
_TIEBREAK_QUANTILES = 256


@dataclass(frozen=True)
class RangeColumn:
    """A numeric, date or timestamp partition column, mapped internally to integer ordinals."""

    sql: str
    name: str
    data_type: DataType

    @classmethod
    def find(cls, schema: StructType, identifier: str) -> RangeColumn:
        """Resolve a SQL identifier to a column in the result schema."""
        field = schema[find_column(schema.names, identifier)]
        if not isinstance(
            field.dataType, (NumericType, DateType, TimestampType, TimestampNTZType)
        ):
            raise InvalidJob(
                f"cannot split by {identifier}, which is not a number, date or time"
            )
        return cls(identifier, field.name, field.dataType)

    @property
    def ordinal(self) -> Column:
        value = column(self.name)
        if isinstance(self.data_type, NumericType):
            return value.try_cast("bigint")
        if isinstance(self.data_type, DateType):
            return unix_date(value)
        return unix_micros(value.cast("timestamp"))

    def literal(self, ordinal: int) -> str:
        """Format an ordinal as a SQL literal.

        Dates and timestamps use JDBC escape syntax, which every dialect accepts.
        """
        if isinstance(self.data_type, NumericType):
            return str(ordinal)
        if isinstance(self.data_type, DateType):
            return f"{{d '{_EPOCH.date() + timedelta(days=ordinal)}'}}"
        return f"{{ts '{_EPOCH + timedelta(microseconds=ordinal)}'}}"

    def holds(self, ordinal: int | None) -> str:
        return (
            f"{self.sql} IS NULL"
            if ordinal is None
            else f"{self.sql} = {self.literal(ordinal)}"
        )

    def within(self, min_max: list[int]) -> str:
        """Build a predicate matching nulls and values between the given min and max, inclusive."""
        low, high = (self.literal(func(min_max, default=0)) for func in (min, max))
        return f"({self.sql} BETWEEN {low} AND {high} OR {self.holds(None)})"

    def cut_after(self, bounds: Iterable[int]) -> list[str]:
        """Build predicates that partition all non-null values at these inclusive upper bounds."""
        name = self.sql
        literals = [self.literal(bound) for bound in sorted(set(bounds))]
        if not literals:
            return [f"{name} IS NOT NULL"]
        inner_ranges = [
            f"{name} > {low} AND {name} <= {high}" for low, high in pairwise(literals)
        ]
        return [f"{name} <= {literals[0]}", *inner_ranges, f"{name} > {literals[-1]}"]


def equal_width_ranges(
    key: RangeColumn, min_max: list[int], num_partitions: int
) -> list[str]:
    """Build equal-width range predicates from the min and max, if any, plus one for nulls."""
    low = min(min_max, default=0)
    high = max(min_max, default=0)
    bounds = [
        low + (high - low) * i // num_partitions for i in range(1, num_partitions)
    ]
    return [*key.cut_after(bounds), key.holds(None)]


def balanced_ranges(
    df: DataFrame,
    key: RangeColumn,
    num_partitions: int,
    tiebreak: RangeColumn | None = None,
) -> list[str]:
    """Build range predicates with roughly equal row counts, using one pass over the key.

    A hot key that spans several partitions, including null, gets its own predicate. If
    ``tiebreak`` is given, a second pass splits each hot key further by that column.
    """
    null_fraction = avg(key.ordinal.isNull().cast("int"))
    bounds, null_fraction = df.agg(
        quantile_bounds(key.ordinal, num_partitions), null_fraction
    ).first()
    partition_counts = {
        **Counter(bounds),
        None: round(num_partitions * (null_fraction or 0)),
    }
    hot_keys = {value: count for value, count in partition_counts.items() if count > 1}
    bounds_by_key = (
        _tiebreak_bounds(df, key, tiebreak, hot_keys) if tiebreak and hot_keys else {}
    )

    non_null_hot_keys = sorted(value for value in hot_keys if value is not None)
    exclusions = "".join(
        f" AND NOT ({key.holds(value)})" for value in non_null_hot_keys
    )
    predicates = [predicate + exclusions for predicate in key.cut_after(bounds or [])]
    for value in [*non_null_hot_keys, None]:
        if value in bounds_by_key:
            first, *rest = tiebreak.cut_after(bounds_by_key[value])
            subranges = [f"({first} OR {tiebreak.holds(None)})", *rest]
            predicates += [
                f"{key.holds(value)} AND {subrange}" for subrange in subranges
            ]
        else:
            predicates.append(key.holds(value))
    return predicates


def _tiebreak_bounds(
    df: DataFrame,
    key: RangeColumn,
    tiebreak: RangeColumn,
    hot_keys: Mapping[int | None, int],
) -> dict[int | None, list[int]]:
    """Compute tiebreak bounds that split each hot key into the number of partitions it spans."""
    is_hot_key = key.ordinal.isin([value for value in hot_keys if value is not None])
    if None in hot_keys:
        is_hot_key |= key.ordinal.isNull()
    quantiles = quantile_bounds(tiebreak.ordinal, _TIEBREAK_QUANTILES)
    return {
        value: [
            bounds[len(bounds) * i // hot_keys[value]]
            for i in range(1, hot_keys[value])
        ]
        for value, bounds in df.filter(is_hot_key)
        .groupBy(key.ordinal)
        .agg(quantiles)
        .collect()
        if bounds
    }
