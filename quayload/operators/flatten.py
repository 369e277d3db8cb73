"""Flatten nested columns without a shuffle."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, explode_outer, greatest, lit
from pyspark.sql.types import ArrayType, DataType, StructType

from quayload.functions.names import column, validate_column_names


class _NestedField(NamedTuple):
    """A field at any nesting depth, with its path, column expression and data type."""

    path: tuple[str, ...]
    value: Column
    data_type: DataType

    @property
    def dotted(self) -> str:
        return ".".join(self.path)

    def fields(self) -> list[_NestedField]:
        return [
            _NestedField(
                (*self.path, field.name), self.value[field.name], field.dataType
            )
            for field in self.data_type.fields
        ]


def flatten(
    df: DataFrame, exclude: Iterable[str] = (), arrays: bool = True
) -> DataFrame:
    """Expand structs into ``parent_child`` columns and explode arrays into one row per element.

    Columns are ordered breadth-first. Sibling arrays produce a cross product. A null or empty
    array is treated as one null element, so no rows are lost. Maps are not flattened.

    Args:
        exclude: Case-insensitive dotted paths of structs and arrays to leave nested.
        arrays: If false, arrays are not exploded and the row count does not change.

    Raises:
        BadColumnNames: If two fields would get the same column name.
    """
    excluded = {path.lower() for path in exclude}
    level = [
        _NestedField((field.name,), column(field.name), field.dataType)
        for field in df.schema
    ]
    leaves: list[_NestedField] = []
    while level:
        next_level: list[_NestedField] = []
        for node in level:
            should_expand = node.dotted.lower() not in excluded
            if should_expand and arrays:
                df, node = _explode(df, node)
            if should_expand and isinstance(node.data_type, StructType):
                next_level += node.fields()
            else:
                leaves.append(node)
        level = next_level

    names = ["_".join(leaf.path) for leaf in leaves]
    validate_column_names(names, [leaf.dotted for leaf in leaves])
    return df.select(
        [leaf.value.alias(name) for leaf, name in zip(leaves, names, strict=True)]
    )


def has_struct(schema: StructType) -> bool:
    """Return whether any top-level field is a struct. If so, JSON loads flatten by default."""
    return StructType in {type(field.dataType) for field in schema}


def flat_row_count(value: Column, data_type: DataType) -> Column:
    """Count the rows that `flatten` would produce for a value, without exploding it."""
    one = lit(1).cast("bigint")
    if isinstance(data_type, StructType):
        factors = [
            flat_row_count(value[field.name], field.dataType)
            for field in data_type
            if isinstance(field.dataType, (StructType, ArrayType))
        ]
        return reduce(operator.mul, factors, one)
    if isinstance(data_type, ArrayType):
        return greatest(total_flat_rows(value, data_type.elementType), one)
    return one


def total_flat_rows(values: Column, element_type: DataType) -> Column:
    """Sum `flat_row_count` over an array. Returns 0 for an empty array and null for a null one."""
    zero = lit(0).cast("bigint")
    return aggregate(
        values, zero, lambda total, item: total + flat_row_count(item, element_type)
    )


def _explode(df: DataFrame, node: _NestedField) -> tuple[DataFrame, _NestedField]:
    """Explode a field to its innermost elements. Catalyst prunes the intermediate array columns."""
    while isinstance(node.data_type, ArrayType):
        name = f"_flatten_element_{len(df.columns)}"
        df = df.select("*", explode_outer(node.value).alias(name))
        node = _NestedField(node.path, col(name), node.data_type.elementType)
    return df, node
