"""Infer a unified schema for JSON documents delivered without a schema file."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, schema_of_variant_agg
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from quayload.functions.json_text import parse_records
from quayload.session import new_session_with_settings, small_file_settings

# Spark's variant schemas are almost DDL. Map these type names, skipping quoted and unquoted
# field names.
_DDL_WORDS = {
    "OBJECT": "STRUCT",
    "VARIANT": "STRING",
    "VOID": "STRING",
    "DECIMAL": "DOUBLE",
}
_NAME_OR_WORD = re.compile(r"`[^`]*`|\w+:|(OBJECT|VARIANT|VOID|DECIMAL)(?:\([\d,]+\))?")


def infer_document_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the record schema of files that each contain a JSON object or an array of objects.

    Every file is scanned; empty and malformed files are skipped. Integers become ``bigint`` and
    other numbers ``double``. Fields with mixed types or only nulls become ``string``. Unlike in
    Spark's JSON schema inference, empty strings count as strings, so every observed value can be
    loaded with the resulting schema. Keys are case-sensitive.
    """
    session = new_session_with_settings(spark, {"spark.sql.caseSensitive": "true"})
    with small_file_settings(session):
        return infer_schema(
            session.read.text(path, wholetext=True, recursiveFileLookup=True)
        )


def infer_schema(documents_df: DataFrame) -> StructType:
    """Infer the record schema of a single column of JSON documents.

    Follows the rules of `infer_document_schema`, but uses the session's case sensitivity.
    """
    record_col = explode(parse_records(col("text"), VariantType())).alias("record")
    records_df = documents_df.toDF("text").select(record_col)
    objects_df = records_df.filter(col("record").try_cast("struct<>").isNotNull())
    variant_schema = objects_df.agg(schema_of_variant_agg("record")).first()[0]
    ddl = _NAME_OR_WORD.sub(
        lambda match: _DDL_WORDS.get(match[1], match[0]), variant_schema
    )
    schema = _drop_empty_structs(DataType.fromDDL(ddl))
    return schema if isinstance(schema, StructType) else StructType()


def list_leaf_fields(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return the output of `iter_schema_leaves` as a DataFrame of ``path`` and ``data_type``."""
    leaves = [
        {"path": path, "data_type": data_type}
        for path, data_type in iter_schema_leaves(schema)
    ]
    arrow_schema = pa.schema({"path": pa.string(), "data_type": pa.string()})
    return spark.createDataFrame(pa.Table.from_pylist(leaves, arrow_schema))


def iter_schema_leaves(
    data_type: DataType, path: str | None = None
) -> Iterator[tuple[str, str]]:
    """Yield the path and type of each leaf field, such as ``("parcels[].qty", "bigint")``."""
    if isinstance(data_type, StructType):
        for field in data_type:
            field_path = field.name if path is None else f"{path}.{field.name}"
            yield from iter_schema_leaves(field.dataType, field_path)
    elif isinstance(data_type, ArrayType):
        yield from iter_schema_leaves(data_type.elementType, f"{path}[]")
    else:
        yield path, data_type.simpleString()


def _drop_empty_structs(data_type: DataType) -> DataType | None:
    """Recursively drop structs with no fields, which no file format can store."""
    if isinstance(data_type, ArrayType):
        element_type = _drop_empty_structs(data_type.elementType)
        return None if element_type is None else ArrayType(element_type)
    if isinstance(data_type, StructType):
        dtypes = {
            field.name: _drop_empty_structs(field.dataType) for field in data_type
        }
        fields = [
            StructField(name, dtype)
            for name, dtype in dtypes.items()
            if dtype is not None
        ]
        return StructType(fields) if fields else None
    return data_type
