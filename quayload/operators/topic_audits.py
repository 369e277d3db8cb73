"""Audit Kafka topics for missing offsets, late records and schema drift.

Input DataFrames use the schema of Spark's Kafka source. Topics have few partitions and keys can be
heavily skewed, so no step shuffles an entire Kafka partition or key to a single task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    bit_count,
    bit_or,
    btrim,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    length,
    lit,
    shiftleft,
    shiftright,
    size,
    split,
    unix_micros,
)
from pyspark.sql.types import StructType

from quayload.functions.json_text import (
    json_type_name,
    parse_variant_map,
    try_decode_utf8,
)
from quayload.operators.running import with_preceding_max

# A block spans 2**16 consecutive offsets or bitmap words, which bounds the window partition size.
BLOCK_BITS = 16
_WORD_BITS = 6


def audit_offsets(df: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Return the record count, offset range and gap statistics for each topic and partition.

    Offsets are packed into 64-bit bitmap words before the shuffle. Each word describes a span of
    offsets. Adjacent spans are merged within each block first, then across blocks.
    """
    block = shiftright("first_offset", _WORD_BITS + block_bits)
    spans_df = _merge_spans(_merge_spans(_build_bitmap_spans(df), block), lit(0))
    offset_diff = col("last_offset") - col("first_offset")
    return spans_df.withColumn("missing_offsets", offset_diff - col("record_count") + 1)


def lateness_by_key(df: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Return the number of out-of-order records and the maximum delay for each topic and key.

    A record's delay is measured against the maximum timestamp at earlier offsets with the same
    partition and key. Null keys are grouped together.
    """
    micros = unix_micros("timestamp").alias("micros")
    running_max_df = with_preceding_max(
        df.select("topic", "partition", "key", "offset", micros),
        "latest_before",
        col("micros"),
        keys=["topic", "partition", "key"],
        order=col("offset"),
        block=shiftright("offset", block_bits),
    )
    delay = greatest(col("latest_before") - col("micros"), lit(0))
    return running_max_df.groupBy("topic", F.hex("key").alias("key_hex")).agg(
        count("*").alias("record_count"),
        count_if(delay > 0).alias("late_count"),
        F.max(delay).alias("max_delay_us"),
    )


def audit_field_drift(df: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Return record counts and first/last seen times per topic, top-level field and JSON type.

    ``declared`` is false for fields missing from the topic's schema, which a load silently drops.
    Messages that are not JSON objects are skipped.
    """
    fields = explode(parse_variant_map(try_decode_utf8(col("value")))).alias(
        "field_name", "member"
    )
    is_declared = lit(False)
    for topic, schema in schemas.items():
        is_declared |= (col("topic") == topic) & col("field_name").isin(schema.names)
    return (
        df.select("topic", "timestamp", fields)
        .groupBy(
            "topic", "field_name", json_type_name(col("member")).alias("json_kind")
        )
        .agg(
            count("*").alias("record_count"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .withColumn("declared", is_declared)
    )


def _build_bitmap_spans(df: DataFrame) -> DataFrame:
    """Build one span per 64-offset bitmap. Each run of zeros between set bits is a gap."""
    base_offset = shiftleft(shiftright("offset", _WORD_BITS), _WORD_BITS)
    bit_index = (col("offset") - base_offset).cast("int")
    word = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index))
    bitmaps_df = df.groupBy("topic", "partition", base_offset.alias("base")).agg(
        word.alias("word")
    )
    bits = F.bin("word")
    trimmed_bits = btrim(bits, lit("0"))
    gaps = array_remove(split(trimmed_bits, "1"), "")
    return bitmaps_df.select(
        "topic",
        "partition",
        bit_count("word").alias("record_count"),
        (col("base") + (length(bits) - length(trimmed_bits))).alias("first_offset"),
        (col("base") + (length(bits) - 1)).alias("last_offset"),
        size(gaps).alias("gap_count"),
        coalesce(length(array_max(gaps)), lit(0)).alias("largest_gap"),
    )


def _merge_spans(spans_df: DataFrame, block: Column) -> DataFrame:
    """Merge the spans in each block into one, counting gaps both within and between spans."""
    group_cols = ["topic", "partition", "block"]
    prev_end = lag("last_offset").over(
        Window.partitionBy(*group_cols).orderBy("first_offset")
    )
    return (
        spans_df.withColumn("block", block)
        .withColumn("gap_before", coalesce(col("first_offset") - prev_end - 1, lit(0)))
        .groupBy(*group_cols)
        .agg(
            F.sum("record_count").alias("record_count"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gap_count") + count_if(col("gap_before") > 0)).alias("gap_count"),
            F.max(greatest("largest_gap", "gap_before")).alias("largest_gap"),
        )
        .drop("block")
    )
