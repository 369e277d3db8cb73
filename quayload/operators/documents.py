"""Parse JSON documents, such as files and API responses, that hold a record or array of records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    lit,
    octet_length,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import StructType

from quayload.functions.json_text import parse_records
from quayload.functions.names import column
from quayload.operators.flatten import total_flat_rows


def parse_documents(
    df: DataFrame,
    text_column: str,
    schema: StructType,
    *,
    keep_broken: bool = True,
    keep_blank: bool = False,
    number_column: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace a column of JSON documents with the schema's fields, one row per record.

    Fields not in the schema are dropped. A missing value or type mismatch nulls only that field,
    and ``[]`` produces no rows.

    Args:
        keep_broken: Emit one row of nulls for text that is not a well-formed object or array.
        keep_blank: Emit one row of nulls for null, empty or whitespace-only text.
        number_column: Name of a column to add with each record's 1-based position in its document.
        options: Additional options for Spark's JSON parser.
    """
    text = column(text_column)
    should_keep = when(_is_blank(text), keep_blank).otherwise(keep_broken)
    placeholder = when(should_keep, array(lit(None).cast(schema)))
    records = coalesce(parse_records(text, schema, options), placeholder)
    parsed_df = df.select("*", posexplode(records).alias("_position", "_record"))
    output_cols = [
        "_record.*" if name == text_column else column(name) for name in df.columns
    ]
    position_cols = (
        [(col("_position") + 1).alias(number_column)] if number_column else []
    )
    return parsed_df.select(*output_cols, *position_cols)


def is_json_records(text: Column) -> Column:
    """Return whether the text is a well-formed JSON object or an array containing only objects."""
    records = parse_records(text, StructType())
    return coalesce(forall(records, lambda record: record.isNotNull()), lit(False))


def audit_documents(df: DataFrame, text_column: str, schema: StructType) -> DataFrame:
    """Replace a column of JSON documents with per-document load statistics, without flattening.

    Adds ``byte_count``; ``state``, which is 'empty', 'ok' (an object or an array of objects) or
    'broken'; ``record_count``; and ``flat_rows``, the row count that full flattening would produce.
    """
    text = column(text_column)
    records = col("_records")
    is_valid = coalesce(forall(records, lambda record: record.isNotNull()), lit(False))
    is_blank = _is_blank(text)
    flat_rows = (
        when(is_valid, total_flat_rows(records, schema)).when(is_blank, 0).otherwise(1)
    )
    return df.withColumn("_records", parse_records(text, schema)).select(
        *[column(name) for name in df.columns if name != text_column],
        octet_length(text).cast("bigint").alias("byte_count"),
        when(is_valid, "ok").when(is_blank, "empty").otherwise("broken").alias("state"),
        when(is_valid, size(records)).otherwise(0).cast("bigint").alias("record_count"),
        flat_rows.alias("flat_rows"),
    )


def _is_blank(text: Column) -> Column:
    return text.isNull() | ~text.rlike(r"\S")
