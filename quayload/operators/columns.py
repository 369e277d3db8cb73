"""Rename columns, align them to a table schema and union DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import NullType, StructType

from quayload.errors import SchemaMismatch
from quayload.functions.names import clean_name, column, validate_column_names


def map_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename flattened columns using a mapping of new names to dotted paths.

    Matching is case-insensitive and treats dots as underscores. All renames happen at once, so two
    columns can swap names. Unknown paths are ignored; a path mapped twice takes the first name.
    """
    new_names: dict[str, str] = {}
    for name, path in mapping.items():
        new_names.setdefault(path.replace(".", "_").lower(), name)
    lookup_keys = [name.replace(".", "_").lower() for name in df.columns]
    return _rename_columns(df, list(map(new_names.get, lookup_keys, df.columns)))


def clean_columns(df: DataFrame) -> DataFrame:
    """Apply `clean_name` to every column, raising if a cleaned name is empty or duplicated."""
    return _rename_columns(df, [clean_name(name) for name in df.columns])


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns in schema order, matching by name and filling missing ones with null.

    Raises:
        SchemaMismatch: If a column is not in the schema or its type differs.
    """
    target_types = {
        field.name.lower(): field.dataType.simpleString() for field in schema
    }
    exprs = {}
    for field in df.schema:
        expected = target_types.get(field.name.lower())
        actual = field.dataType.simpleString()
        if expected is None:
            raise SchemaMismatch(f"the table has no column {field.name!r}")
        if actual == expected:
            exprs[field.name.lower()] = column(field.name)
        elif not isinstance(field.dataType, NullType):
            raise SchemaMismatch(
                f"column {field.name!r} is {actual}, but {expected} in the table"
            )
    for field in schema:
        if field.name.lower() not in exprs:
            exprs[field.name.lower()] = lit(None).cast(field.dataType)
    return df.select([exprs[name.lower()].alias(name) for name in schema.names])


def union_with_label(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames by name, adding each one's mapping key as a leading ``label_col`` column.

    Missing columns are filled with null.
    """
    labelled_dfs = [
        df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


def _rename_columns(df: DataFrame, names: list[str]) -> DataFrame:
    validate_column_names(names, df.columns)
    return df.toDF(*names)
