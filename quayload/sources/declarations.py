"""Load schema and column mapping files from any Spark-accessible storage."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from quayload.errors import InvalidJob
from quayload.storage import Storage


def load_schema(spark: SparkSession, path: str) -> StructType:
    """Read a schema in Spark's JSON format. All fields are made nullable, as input can be dirty."""
    schema_json = _read_json_object(spark, path, "schema")
    try:
        schema = StructType.fromJson(schema_json)
    except (AttributeError, KeyError, TypeError, ValueError) as error:
        raise InvalidJob(
            f"the schema file {path} holds no Spark schema: {error!r}"
        ) from error
    if not schema.fields:
        raise InvalidJob(f"the schema file {path} declares no field")
    return schema.toNullable()


def save_schema(spark: SparkSession, schema: StructType, path: str) -> None:
    """Write a schema to a JSON file, e.g. to save an inferred schema after reviewing it."""
    Storage(spark).write_text(
        path, json.dumps(schema.jsonValue(), indent=2, ensure_ascii=False)
    )


def load_mapping(spark: SparkSession, path: str) -> dict[str, str]:
    """Read a JSON object that maps target column names to dotted source paths."""
    mapping = _read_json_object(spark, path, "mapping")
    if not all(isinstance(source_path, str) for source_path in mapping.values()):
        raise InvalidJob(f"the mapping file {path} must map new names to dotted paths")
    return mapping


def _read_json_object(spark: SparkSession, path: str, kind: str) -> dict:
    storage = Storage(spark)
    if not storage.exists(path):
        raise InvalidJob(f"the {kind} file {path} does not exist")
    try:
        content = json.loads(storage.read_text(path))
    except ValueError as error:
        raise InvalidJob(f"the {kind} file {path} is not JSON: {error}") from error
    if not isinstance(content, dict):
        raise InvalidJob(f"the {kind} file {path} must hold a JSON object")
    return content
