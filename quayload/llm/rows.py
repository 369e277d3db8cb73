"""Join keys, temporary column names and row numbers for rows whose ids may be null or duplicated."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    from_json,
    lit,
    row_number,
    sha2,
    substring,
    unhex,
)


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Return a 128-bit hash key that identifies a document by its id and text."""
    hash_input = concat(text_or_empty("doc_id"), lit(" "), text_or_empty())
    return unhex(substring(sha2(hash_input, 256), 1, 32))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``key``, ``doc_id`` and the UTF-8 bytes of ``text``."""
    return docs.select(row_key().alias("key"), doc_id(), text_bytes().alias("text"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def join_result_column(
    docs: DataFrame, results: DataFrame, result_col: str
) -> DataFrame:
    """Add or replace a column from ``results``, which must have at most one row per `row_key`."""
    join_key = unique_column_name(docs, "key")
    lookup = results.select(col("key").alias(join_key), result_col)
    return (
        docs.withColumn(join_key, row_key())
        .drop(result_col)
        .join(lookup, join_key, "left")
        .drop(join_key)
    )


def literal(value: object, schema: str) -> Column:
    """Build an array literal from JSON. ``F.lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), schema)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[int]], names: Sequence[str]
) -> DataFrame:
    """Create a small DataFrame of integers. Unlike ``createDataFrame``, it starts no Python worker."""
    exploded = spark.range(0, 1, 1, 1).select(
        explode(literal(rows, "array<array<long>>"))
    )
    return exploded.select(
        [col("col")[index].alias(name) for index, name in enumerate(names)]
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    group_col: str,
    bucket: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a zero-based row number within each ``group_col``, ordered by ``bucket`` and ``order_by``.

    A task sorts only one bucket of a group and adds the row counts of the preceding buckets, so a
    group may be of any size. The input is read twice and must be deterministic.
    """
    bucket_col = unique_column_name(df, "stripe")
    offset_col = unique_column_name(df, "before")
    bucketed = df.withColumn(bucket_col, bucket)
    bucket_size = count("*")
    preceding_count = (
        F.sum(bucket_size).over(Window.partitionBy(group_col).orderBy(bucket_col))
        - bucket_size
    )
    offsets = bucketed.groupBy(group_col, bucket_col).agg(
        preceding_count.alias(offset_col)
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(group_col, bucket_col).orderBy(*order_by))
        - 1
    )
    numbered = bucketed.join(offsets, [group_col, bucket_col]).withColumn(
        output_col, col(offset_col) + index_in_bucket
    )
    return numbered.drop(bucket_col, offset_col)
