"""Ingest JSON Kafka topics as a checkpointed stream, or rebuild their table in a single batch."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayload.errors import InvalidJob, UnsafeWrite
from quayload.functions.times import parse_utc_timestamp
from quayload.operators.messages import RECORD_DATE, decode_messages, record_date
from quayload.plans.arguments import JobArguments
from quayload.plans.parts import (
    TRIGGER_KEYS,
    load_declared_schema,
    parse_stream_trigger,
    resolve_target_table,
)
from quayload.sinks.table import Table
from quayload.sources.formats import resolve_provider
from quayload.sources.topics import Broker, SavedTopics, TlsConfig
from quayload.streaming.topics import route_dead_letters
from quayload.streaming.writer import AVAILABLE_NOW, Trigger, stream_to_table

MESSAGE_FORMATS = ("json",)
LOCAL_BROKER = "localhost:9092"

TOPIC_KEYS = (
    "subscribe_topic",
    "bootstrap_servers",
    "consumer_group_id",
    "truststore",
    "truststore_password",
    "keystore",
    "keystore_password",
    "saved_records_path",
    "reader_options",
    "keep_offsets",
    "dead_letter_location",
    *TRIGGER_KEYS,
)


@dataclass(frozen=True)
class TopicTable:
    """A table with one row per Kafka record. Streams, backfills and reloads share the same decoding.

    Attributes:
        table: The target table. If it is partitioned by ``record_date``, that column is added.
        keep_offsets: Also write the ``msg_partition`` and ``msg_offset`` columns.
    """

    table: Table
    schema: StructType
    keep_offsets: bool = False

    def decode(self, records_df: DataFrame) -> DataFrame:
        return decode_messages(records_df, self.schema, self._kept_columns())

    def follow(
        self,
        records_df: DataFrame,
        trigger: Trigger = AVAILABLE_NOW,
        dead_letters: Table | None = None,
    ) -> StreamingQuery:
        """Append a stream. Malformed messages decode to nulls, or go to ``dead_letters`` if set."""
        if dead_letters is None:
            return stream_to_table(self.decode(records_df), self.table, trigger)
        extra_columns = self._kept_columns()
        return route_dead_letters(
            records_df, self.schema, self.table, dead_letters, trigger, extra_columns
        )

    def rebuild(self, records_df: DataFrame) -> None:
        """Overwrite the table from retained records, for example to apply a wider schema."""
        self.table.write(self.decode(records_df), "overwrite")

    def reload_day(self, records_df: DataFrame, day: date) -> None:
        """Overwrite the partitions for one UTC day.

        The input must include all of that day's records. Records from other days are not decoded.

        Raises:
            UnsafeWrite: If the table has rows for the day but the input has none, as happens once
                the broker's retention period has passed.
        """
        if RECORD_DATE not in self.table.partition_by:
            raise InvalidJob(
                f"only a table partitioned by {RECORD_DATE} can reload a day"
            )
        start, end = (
            parse_utc_timestamp(str(bound)) for bound in (day, day + timedelta(days=1))
        )
        day_df = records_df.filter(
            (col("timestamp") >= start) & (col("timestamp") < end)
        )
        spark = records_df.sparkSession
        self.table.recover(spark)
        if day_df.isEmpty() and self.table.exists(spark):
            if not self.table.read(spark).filter(col(RECORD_DATE) == day).isEmpty():
                raise UnsafeWrite(
                    f"there are no records by which to replace the rows of {day}"
                )
        self.table.replace_partitions(self.decode(day_df))

    def _kept_columns(self) -> list[Column]:
        columns = []
        if self.keep_offsets:
            columns += [
                col("partition").alias("msg_partition"),
                col("offset").alias("msg_offset"),
            ]
        if RECORD_DATE in self.table.partition_by:
            columns.append(record_date())
        return columns


@dataclass(frozen=True)
class TopicStream:
    """Consumes topics from the earliest offset, or resumes from its checkpoint."""

    source: Broker | SavedTopics
    target: TopicTable
    trigger: Trigger = AVAILABLE_NOW
    dead_letters: Table | None = None

    @property
    def table(self) -> Table:
        return self.target.table

    def start(self, spark: SparkSession) -> StreamingQuery:
        return self.target.follow(
            self.source.stream(spark), self.trigger, self.dead_letters
        )

    def run(self, spark: SparkSession) -> None:
        self.start(spark).awaitTermination()
        self.table.refresh(spark)

    def catch_up(self, spark: SparkSession) -> None:
        """Process all available records using the job's trigger, then stop."""
        query = self.start(spark)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        self.table.refresh(spark)


def plan_topics(spark: SparkSession, args: JobArguments, runtime: str) -> TopicStream:
    """Build the plan for a topic job. The query is stateless, so ``update`` acts like ``append``."""
    args.allow_only(TOPIC_KEYS)
    args.choice("src_sys_format", MESSAGE_FORMATS, "json")
    args.choice("outputmode", ["append", "update"], "append")
    trigger = parse_stream_trigger(args)
    source = parse_subscription(args, runtime)
    if "saved_records_path" in args:
        source = SavedTopics(
            args.text("saved_records_path"), source.topics, source.options
        )
    else:
        resolve_provider(spark, "kafka")
    table = resolve_target_table(spark, args)
    target = TopicTable(
        table, load_declared_schema(spark, args), args.flag("keep_offsets")
    )
    location = args.text("dead_letter_location")
    dead_letters = Table(location, format=table.format) if location else None
    return TopicStream(source, target, trigger, dead_letters)


def parse_subscription(args: JobArguments, runtime: str) -> Broker:
    """Parse the job's broker and topics. TLS is required unless the runtime is local."""
    topics = args.names("subscribe_topic")
    is_local = runtime == "local"
    if not topics:
        raise InvalidJob("subscribe_topic is required")
    if not is_local:
        args.required("bootstrap_servers")
    return Broker(
        args.text("bootstrap_servers", LOCAL_BROKER),
        topics,
        args.text("consumer_group_id"),
        None if is_local and "truststore" not in args else _parse_tls_config(args),
        args.mapping("reader_options"),
    )


def _parse_tls_config(args: JobArguments) -> TlsConfig:
    return TlsConfig(
        args.required("truststore"),
        args.secret("truststore_password"),
        args.text("keystore"),
        args.secret("keystore_password"),
    )
