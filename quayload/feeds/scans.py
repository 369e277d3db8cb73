"""Scan and shipment state feeds: three Kafka topics of JSON messages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    pmod,
)

from quayload.feeds.inputs import load_declared_schema, read_input, schema_file
from quayload.feeds.workspace import Workspace
from quayload.functions.times import utc_date
from quayload.operators.columns import union_with_label
from quayload.operators.flatten import flatten
from quayload.operators.messages import RECORD_DATE, decode_messages
from quayload.operators.profile import profile_columns
from quayload.operators.topic_audits import (
    audit_offsets,
    audit_field_drift,
    lateness_by_key,
)
from quayload.plans.topics import TopicTable
from quayload.session import checkpoint_dataframe
from quayload.sinks.compaction import TARGET_FILE_BYTES, compact, file_counts
from quayload.sources.listing import extract_partition_value

PARCEL_SCANS = "parcel_scans"
SCAN_TOPICS = (PARCEL_SCANS, "return_scans")
STATE_TOPIC = "shipment_states"

SCAN_JOB = {
    "source_system": "kafka",
    "src_sys_format": "json",
    "subscribe_topic": PARCEL_SCANS,
    "table_schema": schema_file("scan"),
}
LIVE_SCAN_JOB = {
    **SCAN_JOB,
    "consumer_group_id": "parcel_scans_landing",
    "trigger_type": "processingTime",
    "trigger_interval": "10 seconds",
}
STATE_JOB = {
    **SCAN_JOB,
    "subscribe_topic": STATE_TOPIC,
    "table_schema": schema_file("state"),
}

# Maps raw input column names to the names used by Spark's Kafka source.
_KAFKA_COLUMN_MAPPING = {
    "msg_key": "key",
    "msg_value": "value",
    "msg_partition": "partition",
    "msg_offset": "offset",
    "msg_ts": "timestamp",
    "msg_ts_type": "timestampType",
}


def read_records(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    """Read the retained records of the given topics (default: all), ready for decoding."""
    records = read_input(spark, data_dir, "topic_records").withColumnsRenamed(
        _KAFKA_COLUMN_MAPPING
    )
    return records.filter(col("topic").isin(*topics)) if topics else records


def decode_topic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the scan table with a wider schema to backfill fields that producers added later."""
    table = Workspace.new(spark).table("scans")
    scans = TopicTable(
        table, load_declared_schema(spark, "scan_wide"), keep_offsets=True
    )
    scans.rebuild(read_records(spark, data_dir, *SCAN_TOPICS))
    lineage = ["kafka_topic", "msg_partition", "msg_offset", "row_insert_ts"]
    return flatten(
        table.read(spark).select(*lineage, "event_id", "scanned_at", "app_build", "geo")
    )


def reload_topic_day(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 20)
) -> DataFrame:
    """Load parcel scans by day, backfill ``app_build`` for one day, and return daily counts."""
    table = Workspace.new(spark).table("scans", partition_by=(RECORD_DATE,))
    records = read_records(spark, data_dir, PARCEL_SCANS)
    initial_df = TopicTable(table, load_declared_schema(spark, "scan")).decode(records)
    table.write(initial_df.withColumn("app_build", lit(None).cast("int")))
    TopicTable(
        table, load_declared_schema(spark, "scan").add("app_build", "integer")
    ).reload_day(records, day)
    count_exprs = [
        count("*").alias("row_count"),
        count("app_build").alias("rows_with_build"),
    ]
    return table.read(spark).groupBy(RECORD_DATE).agg(*count_exprs)


def compact_landed_table(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = 8,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append raw records to daily partitions in batches, compact them, and return daily stats."""
    table = Workspace.new(spark).named_table("records", partition_by=(RECORD_DATE,))
    records = read_input(spark, data_dir, "topic_records")
    dated_records = records.withColumn(RECORD_DATE, utc_date(col("msg_ts")))
    for batch_index in range(num_batches):
        table.write(
            dated_records.filter(pmod("msg_offset", lit(num_batches)) == batch_index)
        )

    def get_daily_file_counts(counts: DataFrame, alias: str) -> DataFrame:
        day = (
            extract_partition_value(col("folder"), lit(RECORD_DATE))
            .cast("date")
            .alias(RECORD_DATE)
        )
        return counts.select(day, col("files").alias(alias))

    counts = checkpoint_dataframe(file_counts(spark, table))
    before_df = get_daily_file_counts(counts, "files_before")
    compact(spark, table, target_bytes, counts)
    after_df = get_daily_file_counts(
        checkpoint_dataframe(file_counts(spark, table)), "files_after"
    )
    daily_stats = (
        table.name.read(spark)
        .groupBy(RECORD_DATE)
        .agg(
            count("*").alias("row_count"),
            count_distinct("topic", "msg_partition", "msg_offset").alias(
                "distinct_records"
            ),
            F.sum(coalesce(octet_length("msg_value"), lit(0))).alias("value_bytes"),
            F.max("msg_ts").alias("last_ts"),
        )
    )
    return daily_stats.join(before_df, RECORD_DATE).join(after_df, RECORD_DATE)


def profile_landed_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and approximate distinct counts for each parcel scan payload column."""
    scans = decode_messages(
        read_records(spark, data_dir, PARCEL_SCANS), load_declared_schema(spark, "scan")
    )
    return profile_columns(scans.drop("kafka_topic", "row_insert_ts"))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in each topic, including undeclared fields."""
    schemas = dict.fromkeys(SCAN_TOPICS, load_declared_schema(spark, "scan"))
    schemas[STATE_TOPIC] = load_declared_schema(spark, "state")
    return audit_field_drift(read_records(spark, data_dir), schemas)


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset range and gaps for each topic partition."""
    records = read_records(spark, data_dir)
    return audit_offsets(records).withColumnRenamed("partition", "msg_partition")


def topic_lateness_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order records for each topic and key."""
    return lateness_by_key(read_records(spark, data_dir))


def flatten_scans(scans: DataFrame) -> DataFrame:
    """Flatten the ``device`` struct into top-level columns, preserving column order."""
    device_columns = [
        col("device")[name].alias(f"device_{name}") for name in ("id", "battery")
    ]
    index = scans.columns.index("device")
    return scans.select(
        *scans.columns[:index], *device_columns, *scans.columns[index + 1 :]
    )


def summarize_daily_scans(scans: DataFrame) -> DataFrame:
    """Return the row count, non-null event id count and latest timestamp per topic and UTC day."""
    day = utc_date(col("row_insert_ts")).alias(RECORD_DATE)
    return scans.groupBy("kafka_topic", day).agg(
        count("*").alias("landed_rows"),
        count("event_id").alias("rows_with_id"),
        F.max("row_insert_ts").alias("last_ts"),
    )


def count_by_label(scans: DataFrame, states: DataFrame) -> DataFrame:
    """Return the row count and time range of each scan type and state, per table and topic."""
    lineage = ["kafka_topic", "row_insert_ts"]
    dfs_by_table = {
        "scans": scans.select(*lineage, col("scantype").alias("label")),
        "states": states.select(*lineage, col("state").alias("label")),
    }
    return (
        union_with_label("target_table", dfs_by_table)
        .groupBy("target_table", "kafka_topic", "label")
        .agg(
            count("*").alias("row_count"),
            F.min("row_insert_ts").alias("first_ts"),
            F.max("row_insert_ts").alias("last_ts"),
        )
    )


def summarize_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Return each dead letter's partition, offset, timestamp, rejection reason and payload size."""
    return dead_letters.select(
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("msg_ts"),
        "reason",
        octet_length("value").alias("value_bytes"),
    )
