"""Decode JSON messages from Kafka records in streaming or batch queries.

Records have the columns of Spark's Kafka source: ``key``, ``value``, ``topic``, ``partition``,
``offset`` and ``timestamp``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, octet_length, when
from pyspark.sql.types import StructType

from quayload.functions.json_text import NOT_AN_OBJECT, parse_object, try_decode_utf8
from quayload.functions.times import utc_date
from quayload.operators.columns import clean_columns

NO_VALUE = "no_value"
RECORD_DATE = "record_date"


def validate_messages(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each message against the schema, adding ``payload`` and a ``fault`` error code.

    For invalid messages, ``fault`` is 'no_value', 'not_an_object' or 'bad_field'. The columns come
    from a generator expression, so a downstream filter on them does not parse the JSON again.
    """
    parse_result = parse_object(try_decode_utf8(col("value")), schema)
    error_code = when(octet_length("value") > 0, col("fault")).otherwise(NO_VALUE)
    return records_df.select("*", inline(array(parse_result))).withColumn(
        "fault", error_code
    )


def landed_rows(
    validated_df: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Select the payload, lineage and ``keep`` columns of validated messages, with cleaned names.

    ``row_insert_ts`` is the record timestamp, not the load time, so replays produce the same rows.
    """
    lineage = [
        col("topic").alias("kafka_topic"),
        col("timestamp").alias("row_insert_ts"),
    ]
    return clean_columns(validated_df.select("payload.*", *lineage, *keep))


def decode_messages(
    records_df: DataFrame, schema: StructType, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Decode each record into one table row, without filtering or flattening.

    A missing value or type mismatch nulls only that field. If a message is not a JSON object, all
    payload columns are null.
    """
    return landed_rows(validate_messages(records_df, schema), keep)


def record_date() -> Column:
    """Return the record's UTC date, which can be used to partition the target table."""
    return utc_date(col("timestamp")).alias(RECORD_DATE)


def dead_letters(validated_df: DataFrame) -> DataFrame:
    """Return the raw messages that failed validation, with their Kafka metadata and a reason."""
    raw_cols = ["topic", "partition", "offset", "timestamp", "key", "value"]
    return validated_df.filter(col("fault").isNotNull()).select(
        *raw_cols, col("fault").alias("reason")
    )


def decode_keyed_changes(
    records_df: DataFrame, schema: StructType, key_name: str
) -> DataFrame:
    """Decode a changelog topic in which a message upserts its key and a null value is a tombstone.

    Returns table rows plus the key, ``partition``, ``offset`` and ``is_deleted``. Records with a
    null or unreadable key, or an unreadable value, carry no usable change and are dropped.
    """
    key = try_decode_utf8(col("key"))
    is_deleted = col("value").isNull()
    validated_df = validate_messages(records_df.filter(key.isNotNull()), schema)
    is_unreadable = coalesce(col("fault").isin(NO_VALUE, NOT_AN_OBJECT), lit(False))
    extra_cols = [
        key.alias(key_name),
        "partition",
        "offset",
        is_deleted.alias("is_deleted"),
    ]
    return landed_rows(validated_df.filter(is_deleted | ~is_unreadable), extra_cols)
