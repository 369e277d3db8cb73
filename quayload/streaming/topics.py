"""Streaming writers that route, deduplicate, upsert or aggregate Kafka topic records.

Each writer starts a single query that reads the source once, and returns the running query.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayload.errors import InvalidJob
from quayload.functions.names import column
from quayload.functions.times import utc_date, utc_hour
from quayload.operators.messages import (
    validate_messages,
    dead_letters,
    decode_messages,
    decode_keyed_changes,
    landed_rows,
)
from quayload.operators.versions import get_latest_per_key
from quayload.session import cached, default_settings, run_in_parallel
from quayload.sinks.keyed import KeyedTable, filter_new_rows
from quayload.sinks.staging import Load
from quayload.sinks.table import Table
from quayload.streaming.writer import (
    AVAILABLE_NOW,
    Trigger,
    stream_over_table,
    write_batches,
)

# Columns that order the changes for each key in the `KeyedTable` passed to `upsert_states`.
OFFSET_ORDER = ("offset", "partition")
# Each state store partition writes files every batch, and the hourly state is small, so use few.
_VOLUME_STATE_PARTITIONS = 4


@dataclass(frozen=True)
class Route:
    """A group of topics that share a message schema and a target table."""

    topics: Sequence[str]
    schema: StructType
    table: Table


def route_topics(
    records: DataFrame,
    routes: Sequence[Route],
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Write each route's topics to its target table. Topics without a route are ignored."""
    tables = [route.table for route in routes]
    if len({table.location for table in tables}) < len(tables):
        raise InvalidJob("each route needs a table of its own")

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        def write_route(route: Route) -> None:
            decoded_df = decode_messages(
                batch_df.filter(col("topic").isin(*route.topics)), route.schema
            )
            route.table.write(decoded_df, load=load)

        with cached(batch_df):
            run_in_parallel(
                batch_df.sparkSession, [partial(write_route, route) for route in routes]
            )

    is_routed = col("topic").isin([topic for route in routes for topic in route.topics])
    routed_df = records.filter(is_routed).select("topic", "timestamp", "value")
    return write_batches(routed_df, tables, write_batch, trigger, checkpoint=checkpoint)


def route_dead_letters(
    records: DataFrame,
    schema: StructType,
    table: Table,
    dead_letter_table: Table,
    trigger: Trigger = AVAILABLE_NOW,
    keep: Sequence[Column] = (),
) -> StreamingQuery:
    """Write schema-valid messages to ``table`` and the rest, raw, to the dead-letter table."""

    def write_batch(validated_df: DataFrame, load: Load) -> None:
        with cached(validated_df):
            valid_df = landed_rows(validated_df.filter(col("fault").isNull()), keep)
            writes = [
                partial(table.write, valid_df, load=load),
                partial(dead_letter_table.write, dead_letters(validated_df), load=load),
            ]
            # Write sequentially: concurrent writes would both decode partitions not yet cached.
            run_in_parallel(validated_df.sparkSession, writes, limit=1)

    tables = [table, dead_letter_table]
    return write_batches(
        validate_messages(records, schema), tables, write_batch, trigger
    )


def deduplicate_events(
    records: DataFrame,
    schema: StructType,
    table: Table,
    *,
    id_column: str,
    time_column: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Write each event once, dropping byte-identical duplicates however late they arrive.

    A watermark would miss late duplicates, and without one the state is unbounded. Batches are
    therefore deduplicated against the target table, which gains a ``message_digest`` column and is
    partitioned by ``has_id`` and ``event_date``. Duplicates share an event time, so a batch scans
    only the partitions for its own event dates. Messages without an id cannot be identified as
    duplicates: they skip the lookup and are always written, to partitions that no batch scans.
    """
    table = replace(table, partition_by=("has_id", "event_date"))
    keys = ["message_digest"]
    earliest_first = [-unix_micros("row_insert_ts")]
    has_id = column(id_column).isNotNull()
    partition_columns = {"has_id": has_id, "event_date": utc_date(column(time_column))}

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        keyed_df = _assign_fallback_keys(batch_df, has_id)
        events_df = get_latest_per_key(
            keyed_df, keys, earliest_first, count_as="_arrivals"
        ).withColumns(partition_columns)
        # Interval triggers produce small batches, where fewer tasks save more than avoiding a shuffle.
        with cached(events_df, keep_partitions=not trigger.interval):
            new_df = filter_new_rows(events_df, table, keys, is_sought=col("has_id"))
            table.write(_restore_original_keys(new_df), load=load)

    digest = _digest(col("value")).alias("message_digest")
    position = struct("partition", "offset").alias("_position")
    decoded_df = decode_messages(records, schema, keep=[digest, position])
    return write_batches(decoded_df, [table], write_batch, trigger)


def upsert_states(
    records: DataFrame,
    schema: StructType,
    state_table: KeyedTable,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert a changelog topic into a table whose single key column holds the record key.

    The highest offset wins, regardless of timestamp. Deleted keys remain as tombstones flagged
    ``is_deleted`` so that a stale update cannot restore them; `read_current_states` excludes them.
    """
    (key_column,) = state_table.keys
    if tuple(state_table.newest_by) != OFFSET_ORDER:
        raise InvalidJob(f"a table of states must be newest by {OFFSET_ORDER}")

    def upsert_batch(batch_df: DataFrame, _: Load) -> None:
        state_table.upsert(batch_df)

    changes_df = decode_keyed_changes(records, schema, key_column)
    return write_batches(changes_df, [state_table.table], upsert_batch, trigger)


def read_current_states(spark: SparkSession, state_table: KeyedTable) -> DataFrame:
    """Return the latest row for each key written by `upsert_states`, excluding deleted keys."""
    return state_table.read(spark).filter(~col("is_deleted")).drop("is_deleted")


def track_hourly_volume(
    records: DataFrame, table: Table, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain a table of record, null-value and byte counts per topic and UTC hour.

    There is no watermark. The state is one small row per topic and hour, regardless of volume.
    """
    volume_df = records.groupBy(
        "topic", utc_hour(col("timestamp")).alias("hour_start")
    ).agg(
        count("*").alias("record_count"),
        count_if(col("value").isNull()).alias("null_values"),
        F.sum(coalesce(octet_length("value"), lit(0))).alias("value_bytes"),
    )
    with default_settings(
        records.sparkSession, {"spark.sql.shuffle.partitions": _VOLUME_STATE_PARTITIONS}
    ):
        return stream_over_table(volume_df, table, trigger)


def _digest(data: Column) -> Column:
    return unhex(sha2(data, 256))


def _assign_fallback_keys(df: DataFrame, has_id: Column) -> DataFrame:
    """Key rows without an id by a full-record digest, saving the original in ``_own_digest``.

    Identical payloads then do not count as duplicates, so these rows need no separate pass.
    """
    digest = col("message_digest")
    record_json = to_json(
        struct("kafka_topic", "_position", unix_micros("row_insert_ts"), digest)
    )
    # The final literal is never used. It makes Spark treat the key as non-nullable.
    key = coalesce(when(has_id, digest), _digest(record_json), lit(b""))
    keyed_df = df.withColumns(
        {"message_digest": key, "_own_digest": when(~has_id, digest)}
    )
    return keyed_df.drop("_position")


def _restore_original_keys(events_df: DataFrame) -> DataFrame:
    """Undo `_assign_fallback_keys`, emitting each record without an id once per source delivery."""
    has_id = col("has_id")
    digest = when(has_id, col("message_digest")).otherwise(col("_own_digest"))
    repeat_count = when(has_id, 1).otherwise(col("_arrivals"))
    exploded_df = events_df.withColumn(
        "_arrivals", explode(sequence(lit(1), repeat_count))
    )
    return exploded_df.withColumn("message_digest", digest).drop(
        "_own_digest", "_arrivals"
    )
