"""Normalize nested rows into parent and child tables, avoiding cross products of sibling arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode
from pyspark.sql.types import ArrayType, StructType

from quayload.functions.names import clean_name, column
from quayload.operators.columns import clean_columns
from quayload.operators.flatten import flatten


def split_into_child_tables(
    df: DataFrame, keys: Sequence[str]
) -> dict[tuple[str, ...], DataFrame]:
    """Return flat tables with cleaned column names, keyed by array path (``()`` for the parent).

    A child table has one row per element, including null elements. Each row holds the parent's
    keys, the 1-based position as ``<array>_no``, and either the element's struct fields or its
    value as ``<array>_value``. Null and empty arrays produce no rows. Maps are not flattened.
    """
    flat_df, keys = clean_columns(flatten(df, arrays=False)), [
        clean_name(key) for key in keys
    ]
    arrays = [
        field for field in flat_df.schema if isinstance(field.dataType, ArrayType)
    ]
    tables = {(): flat_df.drop(*[array.name for array in arrays])}
    for array in arrays:
        position_col = f"{array.name}_no"
        exploded = posexplode(column(array.name)).alias("_position", "_element")
        is_struct = isinstance(array.dataType.elementType, StructType)
        elements_df = flat_df.select(*map(column, keys), exploded).select(
            *map(column, keys),
            (col("_position") + 1).alias(position_col),
            "_element.*" if is_struct else col("_element").alias(f"{array.name}_value"),
        )
        for path, child_df in split_into_child_tables(
            elements_df, [*keys, position_col]
        ).items():
            tables[(array.name, *path)] = child_df
    return tables
